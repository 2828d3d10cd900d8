"""Reference SQL (DuckDB dialect) for the analyses of losses, price levels, late polls and the assortment."""

from shelfwise.plans.catalogue_sql import FLATTEN_VARIANTS, TRIAGE_PAGES
from shelfwise.plans.history_sql import (
    DAILY_PRICES, DAILY_SALES, DAILY_STOCK_MOVEMENTS, DAILY_STOCK_SNAPSHOT, LATEST_PRODUCTS, POLLS,
)
from shelfwise.plans.migration_sql import WAREHOUSE_EXPORT

_STEPS = f"""
  SELECT *, observed_at - lag(observed_at) OVER w AS length, lag(stock_quantity) OVER w AS stock_before,
         total_sold - lag(total_sold) OVER w AS sold, lag(stock_quantity) OVER w - stock_quantity AS fall
  FROM ({POLLS}) WINDOW w AS (PARTITION BY product_id ORDER BY observed_at, seq)
"""

LOST_SALES = f"""
  WITH t AS (SELECT product_id, stock_before <= 0 AS empty, epoch_us(length) AS length, greatest(sold, 0) AS sold
             FROM ({_STEPS}) WHERE length IS NOT NULL),
  v AS (SELECT product_id, sum(length) FILTER (WHERE empty) / 86400e6 AS empty_days,
               sum(sold) FILTER (WHERE NOT empty) / nullif(sum(length) FILTER (WHERE NOT empty) / 86400e6, 0) AS daily_rate,
               sum(sold) FILTER (WHERE empty) AS sold_empty FROM t GROUP BY 1),
  l AS (SELECT *, CASE WHEN daily_rate IS NOT NULL THEN greatest(daily_rate * empty_days - sold_empty, 0) END AS lost_units
        FROM v WHERE empty_days > 0)
  SELECT product_id, empty_days, daily_rate, lost_units, lost_units * price AS lost_revenue
  FROM l JOIN ({LATEST_PRODUCTS}) USING (product_id)
"""

STOCK_BALANCE = f"""
  WITH s AS (SELECT product_id, strftime(date, '%Y-%m') AS month, sum(sold_in_date)::BIGINT AS sold FROM ({DAILY_SALES}) GROUP BY 1, 2),
  m AS (SELECT product_id, strftime(date, '%Y-%m') AS month, sum(stock_decreased)::BIGINT AS reported
        FROM ({DAILY_STOCK_MOVEMENTS}) GROUP BY 1, 2),
  l AS (SELECT product_id, strftime(observed_at, '%Y-%m') AS month,
               coalesce(sum(fall - sold) FILTER (WHERE fall >= 0 AND sold >= 0), 0)::BIGINT AS unsold_loss FROM ({_STEPS}) GROUP BY 1, 2)
  SELECT * FROM s JOIN m USING (product_id, month) JOIN l USING (product_id, month)
"""

LATE_POLL_CORRECTIONS = f"""
  WITH p AS (SELECT product_id, seq, observed_at, CAST(observed_at AS DATE) AS date, CAST(min(received_at) AS DATE) AS received,
                    max(price) AS price, max(stock_quantity) AS stock, max(total_sold) AS counter
             FROM observations GROUP BY product_id, seq, observed_at),
  days AS (SELECT product_id, date AS day, count(*) FILTER (WHERE received > date)::BIGINT AS late_polls FROM p GROUP BY 1, 2),
  known AS (SELECT p.*, day, greatest(counter - lag(counter) OVER (PARTITION BY p.product_id, day ORDER BY observed_at, seq), 0) AS sold
            FROM days JOIN p ON p.product_id = days.product_id AND date <= day AND received <= day),
  published AS (SELECT product_id, day, coalesce(sum(sold), 0)::BIGINT AS sold, last(stock ORDER BY observed_at, seq) AS stock,
                       last(price ORDER BY observed_at, seq) AS price FROM known WHERE date = day GROUP BY 1, 2),
  final AS (SELECT s.product_id, s.date, sold_in_date AS sold, k.stock_quantity AS stock, r.price
            FROM ({DAILY_SALES}) s JOIN ({DAILY_STOCK_SNAPSHOT}) k USING (product_id, date) JOIN ({DAILY_PRICES}) r USING (product_id, date))
  SELECT f.product_id, f.date, late_polls, b.sold AS published_sold, f.sold, b.stock AS published_stock, f.stock,
         b.price AS published_price, f.price
  FROM final f JOIN days ON days.product_id = f.product_id AND days.day = f.date
       LEFT JOIN published b ON b.product_id = f.product_id AND b.day = f.date
  WHERE b.sold IS DISTINCT FROM f.sold OR b.stock IS DISTINCT FROM f.stock OR b.price IS DISTINCT FROM f.price
"""

PRICE_INDEX = f"""
  WITH p AS (SELECT product_id, CAST(date_trunc('week', date) AS DATE) AS week, avg(price) AS price
             FROM ({DAILY_PRICES}) WHERE price > 0 GROUP BY 1, 2),
  c AS (SELECT product_id, CAST(date_trunc('week', observed_at) AS DATE) AS week, category FROM ({POLLS})
        QUALIFY row_number() OVER (PARTITION BY product_id, date_trunc('week', observed_at) ORDER BY observed_at DESC, seq DESC) = 1),
  w AS (SELECT * FROM p JOIN c USING (product_id, week)),
  k AS (SELECT category, week, lag(week) OVER (PARTITION BY category ORDER BY week) AS previous
        FROM (SELECT DISTINCT category, week FROM w)),
  s AS (SELECT k.category, k.week, count(b.price)::BIGINT AS matched, avg(ln(a.price / b.price)) AS step
        FROM k JOIN w a ON a.category IS NOT DISTINCT FROM k.category AND a.week = k.week
             LEFT JOIN w b ON b.product_id = a.product_id AND b.category IS NOT DISTINCT FROM k.category AND b.week = k.previous
        GROUP BY 1, 2)
  SELECT category, week, matched, exp(step) AS change,
         100 * exp(sum(coalesce(step, 0)) OVER (PARTITION BY category ORDER BY week)) AS index
  FROM s
"""

PRICE_ELASTICITY = f"""
  WITH d AS (SELECT s.product_id, date_trunc('week', s.date) AS week, sum(sold_in_date) AS units, avg(price) AS price,
                    min(stock_quantity) AS least_stock
             FROM ({DAILY_SALES}) s JOIN ({DAILY_PRICES}) p USING (product_id, date) JOIN ({DAILY_STOCK_SNAPSHOT}) k USING (product_id, date)
             GROUP BY 1, 2 HAVING sum(sold_in_date) > 0 AND avg(price) > 0 AND min(stock_quantity) > 0),
  m AS (SELECT product_id, ln(price) - avg(ln(price)) OVER w AS x, ln(units) - avg(ln(units)) OVER w AS y
        FROM d WINDOW w AS (PARTITION BY product_id)),
  s AS (SELECT category, count(DISTINCT product_id)::BIGINT AS variants, count(*)::BIGINT AS weeks, sum(x * x) AS xx, sum(x * y) AS xy, sum(y * y) AS yy
        FROM m JOIN ({LATEST_PRODUCTS}) USING (product_id) GROUP BY category)
  SELECT category, variants, weeks, CASE WHEN xx > 1e-12 THEN xy / xx END AS elasticity,
         CASE WHEN xx > 1e-12 AND yy > 1e-12 THEN xy * xy / (xx * yy) END AS explained
  FROM s
"""

_GAP = r"[\s\pZ]"
_UNIT = "(kg|g|ml|lít|l)"

# Boundaries are matched as characters, so white space is doubled to serve two neighbouring matches.
UNIT_PRICES = rf"""
  WITH n AS (SELECT product_id, category, price,
                    '  ' || regexp_replace(lower(nfc_normalize(name)), '{_GAP}', '  ', 'g') || ' ' AS name FROM ({LATEST_PRODUCTS})),
  t AS (SELECT *, regexp_extract_all(name, '[^\pN.,]([0-9]+([.,][0-9]+)?){_GAP}*{_UNIT}[^\pL\pM\pN]', 1) AS numbers,
               regexp_extract_all(name, '[^\pN.,]([0-9]+([.,][0-9]+)?){_GAP}*{_UNIT}[^\pL\pM\pN]', 3) AS units,
               list_filter(regexp_extract_all(name, '[^\pL\pM\pN](lốc|thùng){_GAP}+([0-9]+([.,][0-9]+)?{_GAP}*[\pL\pM\pN]*)', 2),
                           lambda x: NOT regexp_matches(x, '^[0-9]+[.,]') AND NOT regexp_matches(x, '{_GAP}*{_UNIT}$')
                                     AND NOT regexp_matches(x, '^0+([^0-9]|$)')) AS packs
        FROM n),
  s AS (SELECT *, unnest(numbers) AS number, unnest(units) AS u, unnest(range(len(numbers))) AS place FROM t),
  f AS (SELECT * FROM s WHERE replace(number, ',', '.')::DOUBLE > 0
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY place) = 1),
  q AS (SELECT product_id, category, price, CASE WHEN u IN ('kg', 'g') THEN 'kg' ELSE 'l' END AS unit,
               regexp_replace(number, '[.,]', '')::BIGINT * coalesce(regexp_extract(packs[1], '^[0-9]+')::BIGINT, 1) AS quantity,
               (CASE WHEN u IN ('g', 'ml') THEN 1000 ELSE 1 END) * (10 ** len(regexp_extract(number, '[.,]([0-9]+)', 1)))::BIGINT AS per_unit
        FROM f),
  r AS (SELECT product_id, category, unit, quantity::DOUBLE / per_unit AS amount, (price * per_unit)::DOUBLE / quantity AS unit_price FROM q)
  SELECT *, rank() OVER (PARTITION BY category, unit ORDER BY unit_price)::BIGINT AS rank FROM r
"""

DELISTED_PRODUCTS = f"""
  WITH crawls AS (SELECT crawl_id, row_number() OVER (ORDER BY min(fetched_at), crawl_id) AS place, min(fetched_at) AS started
                  FROM listing_pages GROUP BY crawl_id),
  covers AS (SELECT crawl_id, slug FROM ({TRIAGE_PAGES}) WHERE status IN ('ok', 'empty') AND NOT superseded GROUP BY 1, 2
             HAVING min(page) = 1 AND max(page) = count(DISTINCT page) AND max(page) = max(page) FILTER (WHERE status = 'empty')),
  listed AS (SELECT product_id AS original_id, max(place) AS place FROM ({FLATTEN_VARIANTS}) JOIN crawls USING (crawl_id) GROUP BY 1),
  k AS (SELECT p.product_id, original_id, category, started AS last_listed,
               (SELECT count(*) FROM covers JOIN crawls c USING (crawl_id)
                WHERE slug = p.category AND c.place > coalesce(l.place, 0))::BIGINT AS missed_crawls
        FROM products p LEFT JOIN listed l USING (original_id) LEFT JOIN crawls ON crawls.place = l.place)
  SELECT *, missed_crawls > 0 AS delisted FROM k
"""

SUBSTITUTES = r"""
  WITH w AS (SELECT *, list_distinct(regexp_extract_all(lower(nfc_normalize(name)), '[\pL\pN]+')) AS words FROM products),
  c AS (SELECT * FROM w WHERE stock_quantity > 0
        QUALIFY row_number() OVER (PARTITION BY category, original_id ORDER BY product_id) = 1),
  s AS (SELECT w.product_id, c.product_id AS substitute_id, len(list_intersect(w.words, c.words)) AS shared,
               len(w.words) + len(c.words) - len(list_intersect(w.words, c.words)) AS total, abs(w.price - c.price) AS apart
        FROM w JOIN c ON c.category = w.category AND c.original_id <> w.original_id WHERE w.stock_quantity = 0)
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY shared / total DESC, apart, substitute_id)::INT AS rank,
         substitute_id, shared / total AS similarity
  FROM s WHERE shared > 0 QUALIFY rank <= 3
"""

_POLLED = f"""
  WITH s AS (SELECT product_id, list({{'date': date, 'sold_in_date': sold_in_date::DOUBLE}} ORDER BY date) AS sales_history
             FROM ({DAILY_SALES}) GROUP BY 1),
  m AS (SELECT product_id, list({{'date': date, 'stock_increased': stock_increased::DOUBLE, 'stock_decreased': stock_decreased::DOUBLE}}
                                ORDER BY date) AS stock_history FROM ({DAILY_STOCK_MOVEMENTS}) GROUP BY 1),
  p AS (SELECT product_id, list({{'date': date, 'price': price::DOUBLE, 'original_price': original_price::DOUBLE}} ORDER BY date) AS price_history
        FROM ({DAILY_PRICES}) GROUP BY 1)
  SELECT product_id AS id, replace(name, '''', ' ') AS name, stock_quantity::DOUBLE AS stock_quantity, total_sold::DOUBLE AS total_sold,
         price::DOUBLE AS price, original_price::DOUBLE AS original_price, replace(promotion, '''', ' ') AS promotion,
         replace(description, '''', ' ') AS description, CAST(observed_at AS DATE) AS date, sales_history, stock_history, price_history
  FROM ({LATEST_PRODUCTS}) JOIN s USING (product_id) JOIN m USING (product_id) JOIN p USING (product_id)
"""


def _one_entry_per_date(history: str) -> str:
    return f"""
      SELECT id, list(e ORDER BY e.date) AS {history} FROM (
        SELECT id, side, e, place FROM (SELECT id, side, unnest({history}) AS e, unnest(range(len({history}))) AS place FROM sides)
        WHERE e.date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, e.date ORDER BY side DESC, place DESC) = 1)
      GROUP BY id"""


CONSOLIDATE_WAREHOUSE = f"""
  WITH sides AS (
    SELECT *, 0 AS side FROM warehouse_products UNION ALL BY NAME SELECT *, 1 AS side FROM ({WAREHOUSE_EXPORT})
    UNION ALL BY NAME SELECT *, 2 AS side FROM ({_POLLED})),
  newest AS (SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, side DESC) = 1)
  SELECT n.id, name, stock_quantity, total_sold, price, original_price, promotion, description, date,
         coalesce(s.sales_history, []) AS sales_history, coalesce(m.stock_history, []) AS stock_history,
         coalesce(p.price_history, []) AS price_history
  FROM newest n LEFT JOIN ({_one_entry_per_date('sales_history')}) s USING (id)
       LEFT JOIN ({_one_entry_per_date('stock_history')}) m USING (id) LEFT JOIN ({_one_entry_per_date('price_history')}) p USING (id)
"""
