"""Reference SQL (DuckDB dialect) for the poll-feed jobs at their default parameters.

The poll feed is the view ``observations``; copies of one poll are merged
field by field (largest non-null value) before anything is ordered.
"""

POLLS = """
  SELECT product_id, seq, observed_at, max(category) AS category, max(name) AS name, max(price) AS price,
         max(original_price) AS original_price, max(stock_quantity) AS stock_quantity,
         max(total_sold) AS total_sold, max(promotion) AS promotion, max(description) AS description
  FROM observations GROUP BY product_id, seq, observed_at
"""

DAILY_SALES = f"""
  WITH p AS ({POLLS}),
  l AS (SELECT *, CAST(observed_at AS DATE) AS d,
               greatest(total_sold - lag(total_sold) OVER (PARTITION BY product_id ORDER BY observed_at, seq), 0)
               AS step
        FROM p)
  SELECT product_id, d AS date, last(total_sold ORDER BY observed_at, seq)::BIGINT AS total_sold,
         coalesce(sum(step), 0)::BIGINT AS sold_in_date
  FROM l GROUP BY product_id, d
"""

DAILY_STOCK_MOVEMENTS = f"""
  WITH p AS ({POLLS}),
  l AS (SELECT *, CAST(observed_at AS DATE) AS d,
               stock_quantity - lag(stock_quantity) OVER (
                 PARTITION BY product_id, CAST(observed_at AS DATE) ORDER BY observed_at, seq) AS step
        FROM p)
  SELECT product_id, d AS date, last(stock_quantity ORDER BY observed_at, seq)::BIGINT AS stock_quantity,
         coalesce(sum(greatest(step, 0)), 0)::BIGINT AS stock_increased,
         coalesce(sum(greatest(-step, 0)), 0)::BIGINT AS stock_decreased
  FROM l GROUP BY product_id, d
"""

DAILY_PRICES = f"""
  SELECT product_id, CAST(observed_at AS DATE) AS date, last(price ORDER BY observed_at, seq) AS price,
         last(original_price ORDER BY observed_at, seq) AS original_price
  FROM ({POLLS}) GROUP BY 1, 2
"""

DAILY_STOCK_SNAPSHOT = f"""
  SELECT product_id, CAST(observed_at AS DATE) AS date, last(stock_quantity ORDER BY observed_at, seq) AS stock_quantity
  FROM ({POLLS}) GROUP BY 1, 2
"""

LATEST_PRODUCTS = f"""
  SELECT product_id, observed_at, seq, category, name, price, original_price, stock_quantity, total_sold,
         promotion, description
  FROM ({POLLS}) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1
"""

BACKFILL_MAY_FIRST_WEEK = f"""
  SELECT l.product_id, CAST(d.d AS DATE) AS date, l.price, l.original_price, l.stock_quantity
  FROM ({LATEST_PRODUCTS}) l
  CROSS JOIN generate_series(DATE '2025-05-01', DATE '2025-05-07', INTERVAL 1 DAY) d(d)
"""

STOCK_DAY_CHANGES = """
  WITH k AS (SELECT product_id, date, stock_quantity,
                    lag(stock_quantity) OVER (PARTITION BY product_id ORDER BY date) AS prev
             FROM stock_snapshot WHERE date >= DATE '2025-05-24')
  SELECT product_id, date, stock_quantity, stock_quantity - prev AS change,
         CASE WHEN stock_quantity - prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0
              ELSE (stock_quantity - prev)::DOUBLE / prev * 100 END AS pct,
         CASE WHEN stock_quantity - prev IS NULL THEN NULL ELSE greatest(stock_quantity - prev, 0) END AS increased,
         CASE WHEN stock_quantity - prev IS NULL THEN NULL ELSE greatest(prev - stock_quantity, 0) END AS decreased
  FROM k
"""

STOCK_CONSISTENCY = f"""
  WITH cur AS (SELECT product_id, stock_quantity AS current_stock FROM ({LATEST_PRODUCTS})),
  snap AS (SELECT product_id, date AS snapshot_date, stock_quantity AS snapshot_stock FROM stock_snapshot
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC) = 1)
  SELECT coalesce(cur.product_id, snap.product_id) AS product_id, current_stock, snapshot_date, snapshot_stock,
         CASE WHEN cur.product_id IS NULL THEN false WHEN snap.product_id IS NULL THEN true
              ELSE current_stock IS NOT DISTINCT FROM snapshot_stock END AS consistent
  FROM cur FULL JOIN snap ON cur.product_id = snap.product_id
"""

UPSERT_DAILY = f"""
  WITH u AS ({DAILY_STOCK_SNAPSHOT})
  SELECT coalesce(s.product_id, u.product_id) AS product_id, coalesce(s.date, u.date) AS date, s.id,
         CASE WHEN u.product_id IS NOT NULL THEN u.stock_quantity ELSE s.stock_quantity END AS stock_quantity,
         CASE WHEN u.product_id IS NOT NULL THEN TIMESTAMP '2025-06-01 00:00:00' ELSE s.created_at END AS created_at,
         CASE WHEN s.product_id IS NULL THEN 'inserted' WHEN u.product_id IS NULL THEN 'kept'
              WHEN u.stock_quantity IS NOT DISTINCT FROM s.stock_quantity THEN 'unchanged' ELSE 'updated' END
         AS action
  FROM stock_snapshot s FULL JOIN u ON s.product_id = u.product_id AND s.date = u.date
"""

PRICE_CHANGES = f"""
  WITH d AS ({DAILY_PRICES}),
  l AS (SELECT *, lag(date) OVER w AS previous_date, lag(price) OVER w AS previous_price,
               lag(original_price) OVER w AS previous_original_price
        FROM d WINDOW w AS (PARTITION BY product_id ORDER BY date))
  SELECT product_id, date, previous_date, previous_price, price, previous_original_price, original_price,
         CASE WHEN previous_price <> 0 THEN (price - previous_price) * 100.0 / previous_price END AS price_change_pct
  FROM l
  WHERE previous_date IS NOT NULL AND (price IS DISTINCT FROM previous_price
                                       OR original_price IS DISTINCT FROM previous_original_price)
"""

STOCKOUT_DAYS = """
  SELECT product_id, strftime(date, '%Y-%m') AS month, count(*)::BIGINT AS recorded_days,
         count(*) FILTER (WHERE stock_quantity = 0)::BIGINT AS stockout_days,
         (count(*) FILTER (WHERE stock_quantity = 0))::DOUBLE / count(*) AS stockout_share
  FROM stock_snapshot GROUP BY 1, 2
"""

PRODUCT_DOCUMENTS = f"""
  WITH l AS ({LATEST_PRODUCTS}), s AS ({DAILY_SALES}), m AS ({DAILY_STOCK_MOVEMENTS}), p AS ({DAILY_PRICES}),
  a AS (SELECT s.product_id,
               list({{'date': s.date, 'total_sold': s.total_sold, 'sold_in_date': s.sold_in_date}} ORDER BY s.date)
               AS sales_history,
               list({{'date': m.date, 'stock_quantity': m.stock_quantity, 'stock_increased': m.stock_increased,
                      'stock_decreased': m.stock_decreased}} ORDER BY m.date) AS stock_history,
               list({{'date': p.date, 'price': p.price, 'original_price': p.original_price}} ORDER BY p.date)
               AS price_history
        FROM s JOIN m USING (product_id, date) JOIN p USING (product_id, date) GROUP BY s.product_id)
  SELECT l.product_id, category, name, price, original_price, stock_quantity, total_sold, promotion, description,
         CAST(observed_at AS DATE) AS date, sales_history, stock_history, price_history
  FROM l JOIN a USING (product_id)
"""

POLL_PRICE_CHANGES = f"""
  WITH l AS (SELECT *, lag(seq) OVER w AS previous_seq, lag(price) OVER w AS previous_price,
                    lag(original_price) OVER w AS previous_original_price
             FROM ({POLLS}) WINDOW w AS (PARTITION BY product_id ORDER BY observed_at, seq))
  SELECT product_id, observed_at, seq, previous_price, price, previous_original_price, original_price
  FROM l
  WHERE previous_seq IS NOT NULL AND (price IS DISTINCT FROM previous_price
                                      OR original_price IS DISTINCT FROM previous_original_price)
"""

PRODUCT_VERSIONS = f"""
  WITH p AS ({POLLS}),
  c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(category) OVER w IS NOT DISTINCT FROM category
                            AND lag(name) OVER w IS NOT DISTINCT FROM name
                            AND lag(promotion) OVER w IS NOT DISTINCT FROM promotion THEN 0 ELSE 1 END AS changed
        FROM p WINDOW w AS (PARTITION BY product_id ORDER BY observed_at, seq)),
  v AS (SELECT *, sum(changed) OVER (PARTITION BY product_id ORDER BY observed_at, seq)::BIGINT AS version FROM c)
  SELECT product_id, version, any_value(category) AS category, any_value(name) AS name,
         any_value(promotion) AS promotion, min(observed_at) AS valid_from,
         lead(min(observed_at)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*)::BIGINT AS polls
  FROM v GROUP BY product_id, version
"""

DISCOUNT_CHECK = f"""
  WITH d AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS previous_price
             FROM ({DAILY_PRICES})),
  r AS (SELECT d.*, (SELECT min(o.price) FROM observations o
                     WHERE o.product_id = d.product_id AND CAST(o.observed_at AS DATE) < d.date
                           AND CAST(o.observed_at AS DATE) >= d.date - 30) AS lowest_before
        FROM d WHERE price < original_price AND price < previous_price)
  SELECT product_id, date, price, original_price, lowest_before,
         (original_price - price)::DOUBLE / nullif(original_price, 0) * 100 AS claimed_pct,
         (lowest_before - price)::DOUBLE / nullif(lowest_before, 0) * 100 AS real_pct
  FROM r
"""

PROMOTION_LIFT = f"""
  WITH p AS (SELECT product_id, CAST(observed_at AS DATE) AS date,
                    arg_max({{'promotion': promotion}}, {{'at': observed_at, 'seq': seq}}).promotion AS promotion
             FROM ({POLLS}) GROUP BY 1, 2),
  d AS (SELECT s.product_id, sold_in_date,
               CASE WHEN promotion NOT IN ('', 'Không có khuyến mãi') THEN promotion END AS promotion
        FROM ({DAILY_SALES}) s JOIN p ON p.product_id = s.product_id AND p.date = s.date),
  plain AS (SELECT product_id, avg(sold_in_date) AS mean FROM d WHERE promotion IS NULL GROUP BY 1)
  SELECT promotion, count(DISTINCT product_id)::BIGINT AS variants, count(*)::BIGINT AS days,
         sum(sold_in_date)::BIGINT AS units, sum(mean) AS expected_units,
         sum(sold_in_date) / nullif(sum(mean), 0) AS lift
  FROM d JOIN plain USING (product_id) WHERE promotion IS NOT NULL GROUP BY promotion
"""
