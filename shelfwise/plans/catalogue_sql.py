"""Reference SQL (DuckDB dialect) for the category-list and document-number jobs."""

_HTTPS_LINES = """
  SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS url FROM category_urls
"""

CATEGORY_SLUGS = f"""
  SELECT url, string_split(regexp_replace(regexp_extract(url, '^https://[^/?#]*([^?#]*)', 1), '^/+|/+$', '', 'g'),
                           '/')[-1] AS slug
  FROM ({_HTTPS_LINES}) WHERE starts_with(url, 'https://')
"""

CATEGORY_SLUGS_SPLIT = f"""
  SELECT url, string_split(url, '/')[-1] AS slug FROM ({_HTTPS_LINES}) WHERE starts_with(url, 'https://')
"""


def _clean(col: str) -> str:
    """A dirty number text as a whole number in [0, 2^63-1] (half-even rounding of the first number)."""
    first = (f"nullif(regexp_extract(regexp_replace(replace({col}, ',', '.'), '[\\s VNDUS$€¥₫]', '', 'g'), "
             f"'-?[0-9]+\\.?[0-9]*'), '')")
    value = f"round_even(CAST({first} AS DOUBLE), 0)"
    return (f"CASE WHEN {col} IS NULL OR {first} IS NULL OR {value} <= 0 THEN 0 "
            f"WHEN {value} >= 9223372036854775807 THEN 9223372036854775807 "
            f"ELSE CAST({value} AS BIGINT) END")


CLEAN_NUMBERS = f"""
  SELECT _id AS mongo_id, {_clean('stock_quantity')} AS stock_quantity, {_clean('total_sold')} AS total_sold,
         {_clean('price')} AS price, {_clean('original_price')} AS original_price
  FROM product_docs
"""

# Landed listing pages: parse, triage (retries supersede, an empty page ends the category).
_PARSED = """
  SELECT fetch_id, crawl_id, slug, page, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
  FROM listing_pages
"""

_STATUS = f"""
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json'
                 WHEN json_extract(j, '$.errors') IS NOT NULL
                      OR coalesce(json_type(j, '$.data.listingProductsBySlug.data'), '') <> 'ARRAY' THEN 'error'
                 WHEN json_array_length(j, '$.data.listingProductsBySlug.data') = 0 THEN 'empty'
                 ELSE 'ok' END AS st
  FROM ({_PARSED})
"""

_TRIAGED = f"""
  SELECT fetch_id, crawl_id, slug, page, fetched_at, j,
         CASE WHEN st IN ('ok', 'empty')
                   AND page > min(page) FILTER (WHERE st = 'empty') OVER (PARTITION BY crawl_id, slug)
              THEN 'after_end' ELSE st END AS status,
         coalesce(st IN ('ok', 'empty') AND max(fetch_id) FILTER (WHERE st IN ('ok', 'empty'))
                  OVER (PARTITION BY crawl_id, slug, page) > fetch_id, false) AS superseded
  FROM ({_STATUS})
"""

TRIAGE_PAGES = f"SELECT fetch_id, crawl_id, slug, page, status, superseded FROM ({_TRIAGED})"

READ_LISTING_PAGES = f"""
  SELECT fetch_id, j IS NOT NULL AS parse_ok, coalesce(json_extract(j, '$.errors') IS NOT NULL, false) AS has_errors,
         TRY_CAST(json_extract(j, '$.data.listingProductsBySlug.total') AS BIGINT) AS total,
         TRY_CAST(json_extract(j, '$.data.listingProductsBySlug.page') AS INT) AS page_no,
         TRY_CAST(json_extract(j, '$.data.listingProductsBySlug.limit') AS INT) AS page_limit,
         CASE WHEN json_type(j, '$.data.listingProductsBySlug.data') = 'ARRAY'
              THEN json_array_length(j, '$.data.listingProductsBySlug.data')::INT END AS n_products
  FROM ({_PARSED})
"""

_PRODUCTS = f"""
  WITH u AS (SELECT * FROM ({_TRIAGED}) WHERE status IN ('ok', 'empty') AND NOT superseded),
  e AS (SELECT fetch_id, crawl_id, slug, page, fetched_at,
               unnest(from_json(json_extract(j, '$.data.listingProductsBySlug.data'), '["JSON"]')) AS p,
               unnest(generate_series(0, json_array_length(j, '$.data.listingProductsBySlug.data')::BIGINT - 1))
               AS product_pos
        FROM u WHERE status = 'ok')
  SELECT * FROM e WHERE json_type(p) = 'OBJECT'
"""

_VARIANTS = f"""
  WITH e AS (
    SELECT *, unnest(from_json(json_extract(p, '$.variants'), '["JSON"]')) AS x,
           unnest(generate_series(0, json_array_length(p, '$.variants')::BIGINT - 1)) AS variant_pos
    FROM ({_PRODUCTS}) WHERE json_type(p, '$.variants') = 'ARRAY')
  SELECT * FROM e WHERE json_type(x) = 'OBJECT'
"""

FLATTEN_VARIANTS = f"""
  SELECT fetch_id, product_pos::INT AS product_pos, variant_pos::INT AS variant_pos, crawl_id, slug AS category,
         fetched_at AS observed_at, json_extract_string(x, '$.id') AS product_id,
         json_extract_string(p, '$.id') AS parent_id, json_extract_string(x, '$.name') AS name,
         TRY_CAST(json_extract(x, '$.discountPrice') AS DOUBLE) AS price,
         TRY_CAST(json_extract(x, '$.originalPrice') AS DOUBLE) AS original_price,
         TRY_CAST(TRY_CAST(json_extract(x, '$.orderedCounter') AS DOUBLE) AS BIGINT) AS total_sold,
         TRY_CAST(json_extract(x, '$.stockItem.quantity') AS DOUBLE) AS stock_quantity,
         coalesce(json_extract_string(p, '$.descriptionJson.introduction'), '') AS description
  FROM ({_VARIANTS})
"""

_LAST_GIFT = "json_extract(p, '$.giftItems[' || (json_array_length(p, '$.giftItems')::BIGINT - 1)::VARCHAR || ']')"

PROMOTION_LAST = f"""
  SELECT fetch_id, product_pos::INT AS product_pos, json_extract_string(p, '$.id') AS parent_id,
         coalesce(CASE WHEN json_type(p, '$.giftItems') = 'ARRAY' AND json_array_length(p, '$.giftItems') > 0
                       THEN json_extract_string({_LAST_GIFT}, '$.promotionInfo.promotionSummary') END,
                  'Không có khuyến mãi') AS promotion
  FROM ({_PRODUCTS})
"""

_JOINED = """
  coalesce(nullif(array_to_string(list_transform(
      list_filter(CASE WHEN json_type(p, '$.giftItems') = 'ARRAY'
                       THEN from_json(json_extract(p, '$.giftItems'), '["JSON"]') ELSE [] END,
                  lambda g: json_type(g, '$.promotionInfo') = 'OBJECT'
                       AND len(json_keys(json_extract(g, '$.promotionInfo'))) > 0),
      lambda g: coalesce(json_extract_string(g, '$.promotionInfo.promotionSummary'), 'Khuyến mãi')), ', '), ''),
    'Không có khuyến mãi')
"""

PROMOTION_JOINED = f"""
  SELECT fetch_id, product_pos::INT AS product_pos, json_extract_string(p, '$.id') AS parent_id,
         {_JOINED} AS promotion
  FROM ({_PRODUCTS})
"""


def _whole(expr: str) -> str:
    """A JSON number truncated toward zero; null, absent and negatives as 0."""
    return f"greatest(coalesce(TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS BIGINT), 0), 0)"


SANITIZE_OBSERVATIONS = f"""
  SELECT fetch_id, product_pos::INT AS product_pos, variant_pos::INT AS variant_pos, crawl_id, slug,
         fetched_at AS observed_at, json_extract_string(x, '$.id') AS product_id,
         CASE WHEN json_extract(x, '$.name') IS NULL THEN 'Unknown Product'
              WHEN json_type(x, '$.name') = 'NULL' OR json_extract_string(x, '$.name') = '' THEN 'Unknown'
              ELSE json_extract_string(x, '$.name') END AS name,
         {_whole("CASE WHEN json_extract(x, '$.discountPrice') IS NULL THEN json_extract(x, '$.originalPrice') "
                 "ELSE json_extract(x, '$.discountPrice') END")} AS price,
         {_whole("json_extract(x, '$.originalPrice')")} AS original_price,
         {_whole("json_extract(x, '$.stockItem.quantity')")} AS stock_quantity,
         {_whole("json_extract(x, '$.orderedCounter')")} AS total_sold,
         {_JOINED} AS promotion,
         coalesce(json_extract_string(p, '$.descriptionJson.introduction'), '') AS description
  FROM ({_VARIANTS})
  WHERE json_extract(x, '$.id') IS NOT NULL AND json_type(x, '$.id') <> 'NULL'
    AND coalesce(json_type(x, '$.stockItem'), '') <> 'NULL'
    AND coalesce(json_type(x, '$.stockItem.quantity'), '') <> 'NULL'
"""

INGEST_COUNTS = f"""
  WITH u AS (SELECT * FROM ({_TRIAGED}) WHERE status IN ('ok', 'empty') AND NOT superseded),
  listed AS (SELECT fetch_id, count(*) AS n FROM ({_PRODUCTS}) GROUP BY 1),
  accepted AS (SELECT fetch_id, count(*) AS n FROM ({SANITIZE_OBSERVATIONS}) GROUP BY 1)
  SELECT u.fetch_id, u.crawl_id, u.slug, u.page, coalesce(listed.n, 0)::BIGINT AS products_listed,
         coalesce(accepted.n, 0)::BIGINT AS variants_accepted
  FROM u LEFT JOIN listed USING (fetch_id) LEFT JOIN accepted USING (fetch_id)
"""

CRAWL_COVERAGE = f"""
  WITH t AS (SELECT *, status IN ('ok', 'empty') AS answered, status IN ('ok', 'empty') AND NOT superseded AS usable,
                    min(page) FILTER (WHERE status = 'empty') OVER (PARTITION BY crawl_id, slug) AS last_page
             FROM ({_TRIAGED})),
  products AS (SELECT crawl_id, slug, count(DISTINCT id)::BIGINT AS products
               FROM (SELECT crawl_id, slug, unnest(json_extract_string(j, '$.data.listingProductsBySlug.data[*].id')) AS id
                     FROM t WHERE usable) GROUP BY ALL),
  pages AS (SELECT crawl_id, slug, page FROM t WHERE last_page IS NULL OR page <= last_page
            GROUP BY ALL HAVING NOT bool_or(answered)),
  refetch AS (SELECT crawl_id, slug, list(page ORDER BY page) AS refetch FROM pages GROUP BY ALL),
  fetched AS (SELECT crawl_id, slug, count(*)::BIGINT AS requests,
                     max(CASE WHEN usable AND json_type(j, '$.data.listingProductsBySlug.total')
                                              IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              THEN trunc(CAST(json_extract(j, '$.data.listingProductsBySlug.total') AS DOUBLE))::BIGINT
                         END) AS advertised
              FROM t GROUP BY ALL),
  wanted AS (SELECT DISTINCT crawl_id, s.slug FROM listing_pages CROSS JOIN ({CATEGORY_SLUGS}) s
             UNION SELECT crawl_id, slug FROM listing_pages)
  SELECT crawl_id, slug, coalesce(requests, 0) AS requests, advertised, coalesce(products, 0) AS products,
         CASE WHEN advertised IS NOT NULL THEN greatest(advertised - coalesce(products, 0), 0) END AS missing,
         coalesce(refetch, []) AS refetch
  FROM wanted LEFT JOIN fetched USING (crawl_id, slug) LEFT JOIN products USING (crawl_id, slug)
       LEFT JOIN refetch USING (crawl_id, slug)
"""
