"""Reference SQL (DuckDB dialect) for the dashboard jobs at their default parameters.

Each constant states what one job returns, written directly against the
tables as views named ``products``, ``stock_history`` and ``price_history``;
the tests run both and compare the rows.
"""

# Matching sales joined to their product, with revenue at the current price.
_SALES = """
  SELECT s.product_id, s.date, s.stock_decreased AS units, p.category, p.name, p.price,
         s.stock_decreased * p.price AS revenue
  FROM stock_history s JOIN products p ON s.product_id = p.product_id
  WHERE s.stock_decreased > 0
"""

TOTAL_PRODUCTS = "SELECT count(*)::BIGINT AS total_products FROM products"

TOTAL_REVENUE = f"SELECT coalesce(sum(revenue), 0)::BIGINT AS total_revenue FROM ({_SALES})"

TOTAL_SOLD = f"SELECT coalesce(sum(units), 0)::BIGINT AS total_sold FROM ({_SALES})"

TOTAL_STOCK = "SELECT coalesce(sum(stock_quantity), 0)::BIGINT AS total_stock FROM products"

CATEGORIES = """
  SELECT category, (row_number() OVER (ORDER BY category COLLATE "C"))::INT AS position,
         (count(*) OVER ())::BIGINT AS n_categories
  FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
"""

REVENUE_BY_CATEGORY_WEEK = f"""
  SELECT strftime(date, '%Y') || '-W' || strftime(date, '%U') AS period, category,
         coalesce(sum(revenue), 0)::BIGINT AS revenue
  FROM ({_SALES}) WHERE CAST(date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  GROUP BY 1, 2
"""

_MONTHLY = f"""
  SELECT strftime(date, '%Y-%m') AS period, category, coalesce(sum(revenue), 0)::BIGINT AS revenue
  FROM ({_SALES}) WHERE CAST(date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  GROUP BY 1, 2
"""

TOP_CATEGORIES_OTHER = f"""
  WITH m AS ({_MONTHLY}),
  top AS (SELECT category FROM m WHERE category IS NOT NULL GROUP BY category
          ORDER BY sum(revenue) DESC, category COLLATE "C" LIMIT 5)
  SELECT period, CASE WHEN category IN (SELECT category FROM top) THEN category ELSE 'Khác' END AS category,
         sum(revenue)::BIGINT AS revenue
  FROM m GROUP BY 1, 2
"""

PEAK_MONTH = f"""
  SELECT period, sum(revenue)::BIGINT AS revenue FROM ({_MONTHLY})
  GROUP BY period ORDER BY revenue DESC, period LIMIT 1
"""

SALES_TREND_MONTHLY = f"""
  WITH cal AS (
    SELECT DISTINCT strftime(d, '%Y-%m') AS period
    FROM generate_series(DATE '2025-03-05', DATE '2025-05-20', INTERVAL 1 DAY) t(d)
    WHERE CAST(d AS DATE) = last_day(CAST(d AS DATE))),
  s AS (SELECT strftime(date, '%Y-%m') AS period, sum(revenue) AS revenue FROM ({_SALES})
        WHERE CAST(date AS DATE) BETWEEN DATE '2025-03-05' AND DATE '2025-05-20' GROUP BY 1)
  SELECT cal.period, coalesce(s.revenue, 0)::BIGINT AS revenue FROM cal LEFT JOIN s USING (period)
"""

_PER_PRODUCT_SALES = """
  SELECT p.product_id, p.name, p.price, count(s.product_id) AS sale_rows,
         coalesce(sum(s.stock_decreased), 0) AS units
  FROM products p LEFT JOIN stock_history s ON s.product_id = p.product_id AND s.stock_decreased > 0
  GROUP BY 1, 2, 3
"""

BEST_SELLERS = f"""
  SELECT (row_number() OVER (ORDER BY units DESC, product_id COLLATE "C"))::INT AS rank, product_id, name,
         units::BIGINT AS units, units > 0 AS sold
  FROM ({_PER_PRODUCT_SALES}) ORDER BY units DESC, product_id COLLATE "C" LIMIT 10
"""

SLOW_SELLERS = f"""
  WITH c AS (SELECT * FROM ({_PER_PRODUCT_SALES}) WHERE sale_rows BETWEEN 1 AND 10),
  r AS (SELECT *, row_number() OVER (PARTITION BY sale_rows ORDER BY product_id COLLATE "C") AS rn FROM c)
  SELECT (row_number() OVER (ORDER BY rn > 1, sale_rows, product_id COLLATE "C"))::INT AS rank,
         product_id, name, sale_rows::BIGINT AS sale_rows
  FROM r ORDER BY rn > 1, sale_rows, product_id COLLATE "C" LIMIT 10
"""

SALES_SUMMARY = """
  SELECT p.product_id, p.name, coalesce(sum(s.stock_decreased), 0)::BIGINT AS units,
         coalesce(coalesce(sum(s.stock_decreased), 0) * p.price, 0)::BIGINT AS revenue,
         count(DISTINCT CAST(s.date AS DATE))::BIGINT AS selling_days
  FROM products p LEFT JOIN stock_history s ON s.product_id = p.product_id AND s.stock_decreased > 0
  GROUP BY p.product_id, p.name, p.price
"""

CATEGORY_ANALYSIS = """
  SELECT p.category, count(*)::BIGINT AS product_count, count(DISTINCT p.product_id)::BIGINT AS distinct_products,
         coalesce(sum(s.stock_decreased * p.price), 0)::BIGINT AS revenue,
         coalesce(sum(s.stock_decreased), 0)::BIGINT AS units
  FROM products p LEFT JOIN stock_history s ON s.product_id = p.product_id AND s.stock_decreased > 0
  WHERE p.category IS NOT NULL GROUP BY p.category
"""

CATEGORY_OVERVIEW = f"""
  SELECT count(*)::BIGINT AS n_categories, coalesce(sum(revenue), 0)::BIGINT AS total_revenue,
         (sum(revenue)::DOUBLE / nullif(count(*), 0)) AS mean_revenue
  FROM ({CATEGORY_ANALYSIS})
"""

INVENTORY_KPIS = """
  SELECT count(*) FILTER (WHERE stock_quantity = 0)::BIGINT AS out_of_stock,
         count(*) FILTER (WHERE stock_quantity <= 50 AND stock_quantity <> 0)::BIGINT AS low_stock,
         count(*) FILTER (WHERE stock_quantity IS NULL OR stock_quantity > 50)::BIGINT AS good_stock
  FROM products
"""

_STATUS = """CASE WHEN stock_quantity = 0 THEN 'Hết hàng' WHEN stock_quantity <= 10 THEN 'Sắp hết'
                  WHEN stock_quantity <= 50 THEN 'Tồn kho thấp' ELSE 'Tồn kho tốt' END"""

INVENTORY_STATUS = f"SELECT product_id, name, stock_quantity, price, category, {_STATUS} AS status FROM products"

CATEGORY_INVENTORY_STATUS = f"""
  SELECT category, count(*) FILTER (WHERE st = 'Hết hàng')::BIGINT AS out_of_stock,
         count(*) FILTER (WHERE st = 'Sắp hết')::BIGINT AS nearly_out,
         count(*) FILTER (WHERE st = 'Tồn kho thấp')::BIGINT AS low_stock,
         count(*) FILTER (WHERE st = 'Tồn kho tốt')::BIGINT AS good_stock, count(*)::BIGINT AS products
  FROM (SELECT category, {_STATUS} AS st FROM products) GROUP BY category
"""

STOCK_HISTORY_LISTING = """
  SELECT s.id, s.product_id, p.name, p.category, s.date, s.stock_increased, s.stock_decreased, s.note
  FROM stock_history s JOIN products p ON s.product_id = p.product_id
"""

PRICE_HISTORY_LISTING = """
  SELECT h.id, h.product_id, p.name, p.category, h.date, h.price, h.original_price
  FROM price_history h JOIN products p ON h.product_id = p.product_id
"""

RECENT_PRICES = """
  SELECT (row_number() OVER (ORDER BY h.date DESC, h.id DESC))::INT AS rank, h.id, h.product_id,
         coalesce(p.name, 'Product ' || h.product_id) AS name, h.date, h.price, h.original_price
  FROM price_history h LEFT JOIN products p ON h.product_id = p.product_id
  ORDER BY h.date DESC, h.id DESC LIMIT 20
"""

RECENT_STOCK_CHANGES = """
  SELECT (row_number() OVER (ORDER BY s.date DESC, s.id DESC))::INT AS rank, s.id, s.product_id, p.name, s.date,
         s.stock_increased, s.stock_decreased
  FROM stock_history s JOIN products p ON s.product_id = p.product_id
  WHERE s.stock_increased > 0 OR s.stock_decreased > 0
  ORDER BY s.date DESC, s.id DESC LIMIT 20
"""

PRICE_CHANGE_ACTIVITY = """
  SELECT h.product_id, coalesce(max(p.name), 'Product ' || h.product_id) AS name, count(*)::BIGINT AS change_count,
         min(h.date) AS first_date, max(h.date) AS last_date
  FROM price_history h LEFT JOIN products p ON h.product_id = p.product_id
  WHERE CAST(h.date AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
  GROUP BY h.product_id
"""

STOCK_CHANGE_ACTIVITY = """
  SELECT s.product_id, coalesce(max(p.name), 'Product ' || s.product_id) AS name, count(*)::BIGINT AS change_count,
         count(*) FILTER (WHERE s.stock_increased > 0)::BIGINT AS restock_rows,
         count(*) FILTER (WHERE s.stock_decreased > 0)::BIGINT AS sale_rows,
         min(s.date) AS first_date, max(s.date) AS last_date
  FROM stock_history s LEFT JOIN products p ON s.product_id = p.product_id
  WHERE CAST(s.date AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
    AND (s.stock_increased > 0 OR s.stock_decreased > 0)
  GROUP BY s.product_id
"""

SALES_KPIS = f"""
  SELECT (SELECT count(*) FROM products)::BIGINT AS total_products,
         (SELECT coalesce(sum(revenue), 0) FROM ({_SALES}))::BIGINT AS total_revenue,
         (SELECT coalesce(sum(units), 0) FROM ({_SALES}))::BIGINT AS total_sold,
         (SELECT count(DISTINCT category) FROM products)::BIGINT AS n_categories,
         (SELECT count(*) FROM products) > 0 AND (SELECT coalesce(sum(units), 0) FROM ({_SALES})) = 0 AS no_sales
"""

REVENUE_BY_PRICE_BAND = f"""
  SELECT category, CASE WHEN price < 31500 THEN 'low' WHEN price <= 75000 THEN 'medium' ELSE 'high' END AS band,
         coalesce(sum(revenue), 0)::BIGINT AS revenue, coalesce(sum(units), 0)::BIGINT AS units
  FROM ({_SALES})
  WHERE price IS NOT NULL AND CAST(date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  GROUP BY 1, 2
"""

TABLE_COUNTS = """
  SELECT 'product' AS table_name, count(*)::BIGINT AS row_count FROM products
  UNION ALL SELECT 'stock_history', count(*)::BIGINT FROM stock_history
  UNION ALL SELECT 'price_history', count(*)::BIGINT FROM price_history
"""

PRICE_HISTORY_PROFILE = """
  SELECT count(*)::BIGINT AS row_count, min(date) AS first_date, max(date) AS last_date,
         count(DISTINCT product_id)::BIGINT AS products
  FROM price_history WHERE CAST(date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""

CHANGE_FINGERPRINT = """
  WITH f AS (
    SELECT (SELECT count(*) FROM products)::BIGINT AS product_rows,
           coalesce((SELECT CAST(floor(epoch(max(updated_at))) AS BIGINT) FROM products), 0) AS product_newest,
           (SELECT count(*) FROM stock_history)::BIGINT AS stock_rows,
           coalesce((SELECT CAST(floor(epoch(max(date))) AS BIGINT) FROM stock_history), 0) AS stock_newest)
  SELECT md5('(' || product_rows || ', ' || product_newest || ')(' || stock_rows || ', ' || stock_newest || ')')
         AS fingerprint, product_rows, product_newest, stock_rows, stock_newest
  FROM f
"""

LIST_PRODUCTS = "SELECT product_id, name, category, price, stock_quantity, promotion, date FROM products"

SEARCH_SUA_TUOI = """
  SELECT product_id, name, category, price FROM products
  WHERE replace(strip_accents(lower(nfc_normalize(name))), 'đ', 'd') LIKE '%sua tuoi%'
"""

ORPHAN_HISTORY_ROWS = """
  SELECT 'stock_history' AS table_name, product_id, count(*)::BIGINT AS rows, min(date) AS first_date,
         max(date) AS last_date
  FROM stock_history WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
  UNION ALL
  SELECT 'price_history', product_id, count(*)::BIGINT, min(date), max(date)
  FROM price_history WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
"""

REVENUE_AT_SALE_PRICE = """
  WITH s AS (SELECT h.id, h.date, h.stock_decreased AS units, p.category, p.price,
                    (SELECT arg_max(r.price, {'day': CAST(r.date AS DATE), 'id': r.id}) FROM price_history r
                     WHERE r.product_id = h.product_id AND r.price IS NOT NULL
                           AND CAST(r.date AS DATE) <= CAST(h.date AS DATE)) AS recorded
             FROM stock_history h JOIN products p ON p.product_id = h.product_id WHERE h.stock_decreased > 0)
  SELECT strftime(date, '%Y-%m') AS month, category, sum(units)::BIGINT AS units,
         coalesce(sum(units) FILTER (WHERE recorded IS NOT NULL), 0)::BIGINT AS recorded_units,
         sum(units * coalesce(recorded, price))::BIGINT AS revenue, sum(units * price)::BIGINT AS revenue_current
  FROM s GROUP BY 1, 2
"""
