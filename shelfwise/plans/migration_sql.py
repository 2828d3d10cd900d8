"""Reference SQL (DuckDB dialect) for cleaning the document export (view ``product_docs``)."""

from shelfwise.plans.catalogue_sql import _clean

_INT_MAX = 2147483647
_LONG_MAX = 9223372036854775807

_CANDIDATE = "(CASE WHEN id IS NULL OR id = '' THEN product_id ELSE id END)"
_USABLE = (f"({_CANDIDATE} IS NOT NULL AND NOT regexp_matches({_CANDIDATE}, '^[\\s\\pZ]*$') "
           f"AND lower({_CANDIDATE}) NOT IN ('none', 'null'))")
_SAFE_ID = f"substr(regexp_replace({_CANDIDATE}, '[^\\pL\\pN_.\\-]', '_', 'g'), 1, 200)"
_HASHED_ID = "'product_' || substr(md5(coalesce(name, '') || coalesce(category, '') || coalesce(price, '0')), 1, 8)"
PRODUCT_ID = f"substr(CASE WHEN {_USABLE} THEN {_SAFE_ID} ELSE {_HASHED_ID} END || '_' || _id, 1, 255)"

_FULL = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_DAY = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def parse_date(t: str) -> str:
    """Strict 'y-m-d H:M:S', else 'y-m-d', else null; impossible dates give null."""
    def part(rx: str, i: int) -> str:
        return f"lpad(regexp_extract({t}, '{rx}', {i}), 2, '0')"
    full = (f"regexp_extract({t}, '{_FULL}', 1) || '-' || {part(_FULL, 2)} || '-' || {part(_FULL, 3)} || ' ' || "
            f"{part(_FULL, 4)} || ':' || {part(_FULL, 5)} || ':' || {part(_FULL, 6)}")
    day = f"regexp_extract({t}, '{_DAY}', 1) || '-' || {part(_DAY, 2)} || '-' || {part(_DAY, 3)} || ' 00:00:00'"
    return (f"(CASE WHEN regexp_matches({t}, '{_FULL}') THEN TRY_CAST({full} AS TIMESTAMP) "
            f"WHEN regexp_matches({t}, '{_DAY}') THEN TRY_CAST({day} AS TIMESTAMP) END)")


ASSIGN_PRODUCT_IDS = f"SELECT _id AS mongo_id, {PRODUCT_ID} AS product_id FROM product_docs"

PARSE_DATES = f"SELECT _id AS mongo_id, date AS date_text, {parse_date('date')} AS parsed FROM product_docs"

NORMALIZE_PRODUCTS = f"""
  WITH r AS (
    SELECT {PRODUCT_ID} AS product_id, _id AS mongo_id,
           CASE WHEN coalesce({_CANDIDATE}, '') = '' THEN NULL ELSE substr({_CANDIDATE}, 1, 255) END AS original_id,
           substr(coalesce(category, ''), 1, 255) AS category, substr(coalesce(name, ''), 1, 1000) AS name,
           {_clean('price')} AS price, substr(coalesce(promotion, ''), 1, 1000) AS promotion,
           {parse_date('date')} AS date, {_clean('original_price')} AS original_price,
           {_clean('stock_quantity')} AS stock_quantity, {_clean('total_sold')} AS total_sold
    FROM product_docs)
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY mongo_id DESC) = 1
"""


def _entries(column: str) -> str:
    """Object entries of an embedded history (array, or JSON text holding one) with positions."""
    return f"""
      WITH d AS (SELECT _id, {PRODUCT_ID} AS product_id, date AS doc_date,
                        CASE WHEN json_valid({column}) THEN {column}::JSON END AS j0 FROM product_docs),
      a AS (SELECT *, CASE WHEN json_type(j0) = 'VARCHAR' AND json_valid(json_extract_string(j0, '$'))
                           THEN json_extract_string(j0, '$')::JSON ELSE j0 END AS j FROM d),
      e AS (SELECT _id, product_id, doc_date, unnest(from_json(j, '["JSON"]')) AS e,
                   unnest(generate_series(0, json_array_length(j)::BIGINT - 1)) AS position
            FROM a WHERE json_type(j) = 'ARRAY')
      SELECT * FROM e WHERE json_type(e) = 'OBJECT'
    """


def _amount(key: str, old: str | None = None) -> str:
    v = f"json_extract(e, '$.{key}')"
    if old:
        v = f"(CASE WHEN {v} IS NOT NULL THEN {v} ELSE json_extract(e, '$.{old}') END)"
    rounded = f"round_even(CAST({v} AS DOUBLE), 0)"
    return (f"(CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN "
            f"(CASE WHEN {rounded} <= 0 THEN 0 WHEN {rounded} >= {_LONG_MAX} THEN {_LONG_MAX} "
            f"ELSE CAST({rounded} AS BIGINT) END) "
            f"WHEN json_type({v}) = 'VARCHAR' THEN {_clean(f'json_extract_string({v}, chr(36))')} ELSE 0 END)")


_NOTE = """(CASE WHEN json_extract(e, '$.note') IS NULL THEN '' WHEN json_type(e, '$.note') = 'NULL' THEN 'None'
             WHEN json_type(e, '$.note') = 'VARCHAR' THEN substr(json_extract_string(e, '$.note'), 1, 1000)
             ELSE substr(CAST(json_extract(e, '$.note') AS VARCHAR), 1, 1000) END)"""
_ENTRY_DATE = "(CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END)"

EXPLODE_STOCK_HISTORY = f"""
  SELECT _id AS mongo_id, position::INT AS position, product_id, {parse_date(_ENTRY_DATE)} AS date,
         {_amount('stock_increased', 'increased')} AS stock_increased,
         {_amount('stock_decreased', 'decreased')} AS stock_decreased, {_NOTE} AS note
  FROM ({_entries('stock_history')})
"""

_PRICE_DATE = f"(CASE WHEN coalesce({_ENTRY_DATE}, '') <> '' THEN {_ENTRY_DATE} ELSE doc_date END)"

EXPLODE_PRICE_HISTORY = f"""
  SELECT _id AS mongo_id, position::INT AS position, product_id, {parse_date(_PRICE_DATE)} AS date,
         {_amount('price')} AS price, {_amount('original_price')} AS original_price, {_NOTE} AS note
  FROM ({_entries('price_history')})
"""

QUARANTINE_ROWS = f"""
  SELECT mongo_id, 'product' AS kind, NULL::INT AS position, 'out_of_range' AS reason FROM ({NORMALIZE_PRODUCTS})
  WHERE stock_quantity > {_INT_MAX} OR total_sold > {_INT_MAX}
  UNION ALL
  SELECT mongo_id, 'stock', position, CASE WHEN date IS NULL THEN 'null_date' ELSE 'out_of_range' END
  FROM ({EXPLODE_STOCK_HISTORY})
  WHERE date IS NULL OR stock_increased > {_INT_MAX} OR stock_decreased > {_INT_MAX}
  UNION ALL
  SELECT mongo_id, 'price', position, 'null_date' FROM ({EXPLODE_PRICE_HISTORY}) WHERE date IS NULL
"""

_DECIMAL = "'^\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$'"


def _decimal_text(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN TRY_CAST(trim({t}) AS DOUBLE) END)"


def _json_decimal(v: str) -> str:
    return (f"(CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({v} AS DOUBLE) "
            f"WHEN json_type({v}) = 'VARCHAR' THEN {_decimal_text(f'json_extract_string({v}, chr(36))')} END)")


def _typed_history(column: str, fields: list[str]) -> str:
    j0 = f"(CASE WHEN json_valid({column}) THEN {column}::JSON END)"
    j = (f"(CASE WHEN json_type({j0}) = 'VARCHAR' AND json_valid(json_extract_string({j0}, '$')) "
         f"THEN json_extract_string({j0}, '$')::JSON ELSE {j0} END)")
    arr = f"(CASE WHEN json_type({j}) = 'ARRAY' THEN from_json({j}, '[\"JSON\"]') ELSE [] END)"
    date = parse_date("(CASE WHEN json_type(x, '$.date') = 'VARCHAR' THEN json_extract_string(x, '$.date') END)")
    struct = ", ".join([f"'date': CAST({date} AS DATE)"] +
                       [f"'{f}': {_json_decimal(chr(40) + 'json_extract(x, ' + repr('$.' + f) + ')' + chr(41))}"
                        for f in fields])
    return (f"list_transform(list_filter({arr}, lambda x: json_type(x) = 'OBJECT' AND {date} IS NOT NULL), "
            f"lambda x: {{{struct}}})")


WAREHOUSE_EXPORT = f"""
  SELECT id, replace(name, '''', ' ') AS name, {_decimal_text('stock_quantity')} AS stock_quantity,
         {_decimal_text('total_sold')} AS total_sold, {_decimal_text('price')} AS price,
         {_decimal_text('original_price')} AS original_price, replace(promotion, '''', ' ') AS promotion,
         replace(description, '''', ' ') AS description, CAST({parse_date('date')} AS DATE) AS date,
         {_typed_history('sales_history', ['sold_in_date'])} AS sales_history,
         {_typed_history('stock_history', ['stock_increased', 'stock_decreased'])} AS stock_history,
         {_typed_history('price_history', ['price', 'original_price'])} AS price_history
  FROM product_docs WHERE coalesce(id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1
"""

REPAIR_AUDIT_NULLS = """
  SELECT product_id, coalesce(created_at, TIMESTAMP '2025-06-01 00:00:00') AS created_at,
         coalesce(updated_at, TIMESTAMP '2025-06-01 00:00:00') AS updated_at,
         created_at IS NULL AS created_filled, updated_at IS NULL AS updated_filled
  FROM products
"""

UPSERT_PRODUCTS = f"""
  WITH u AS ({NORMALIZE_PRODUCTS})
  SELECT coalesce(t.product_id, u.product_id) AS product_id,
         CASE WHEN t.product_id IS NULL THEN u.mongo_id ELSE t.mongo_id END AS mongo_id,
         CASE WHEN t.product_id IS NULL THEN u.original_id ELSE t.original_id END AS original_id,
         CASE WHEN u.product_id IS NOT NULL THEN u.category ELSE t.category END AS category,
         CASE WHEN u.product_id IS NOT NULL THEN u.name ELSE t.name END AS name,
         CASE WHEN u.product_id IS NOT NULL THEN u.price ELSE t.price END AS price,
         CASE WHEN u.product_id IS NOT NULL THEN u.promotion ELSE t.promotion END AS promotion,
         CASE WHEN u.product_id IS NOT NULL THEN u.date ELSE t.date END AS date,
         CASE WHEN u.product_id IS NOT NULL THEN u.original_price ELSE t.original_price END AS original_price,
         CASE WHEN u.product_id IS NOT NULL THEN u.stock_quantity ELSE t.stock_quantity END AS stock_quantity,
         CASE WHEN u.product_id IS NOT NULL THEN u.total_sold ELSE t.total_sold END AS total_sold,
         CASE WHEN t.product_id IS NULL THEN TIMESTAMP '2025-06-01 00:00:00' ELSE t.created_at END AS created_at,
         CASE WHEN u.product_id IS NOT NULL THEN TIMESTAMP '2025-06-01 00:00:00' ELSE t.updated_at END AS updated_at
  FROM products t FULL JOIN u ON t.product_id = u.product_id
"""

MIGRATION_AUDIT = f"""
  SELECT (SELECT count(*) FROM product_docs)::BIGINT AS source_documents,
         (SELECT count(*) FROM products)::BIGINT AS target_products,
         (SELECT count(*) FROM stock_history)::BIGINT AS target_stock_rows,
         (SELECT count(*) FROM price_history)::BIGINT AS target_price_rows,
         (SELECT count(*) FROM ({QUARANTINE_ROWS}))::BIGINT AS quarantined,
         CASE WHEN (SELECT count(*) FROM ({QUARANTINE_ROWS})) = 0 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
"""

MIGRATE_DOCUMENTS_TO_TABLES = f"""
  WITH q AS ({QUARANTINE_ROWS}),
  counts AS (
    SELECT (SELECT count(*) FROM product_docs) AS docs,
           (SELECT count(*) FROM ({NORMALIZE_PRODUCTS}) p
             WHERE NOT (stock_quantity > {_INT_MAX} OR total_sold > {_INT_MAX})) AS products,
           (SELECT count(*) FROM ({EXPLODE_STOCK_HISTORY}) s
             WHERE date IS NOT NULL AND stock_increased <= {_INT_MAX} AND stock_decreased <= {_INT_MAX}) AS stock,
           (SELECT count(*) FROM ({EXPLODE_PRICE_HISTORY}) h WHERE date IS NOT NULL) AS prices,
           (SELECT count(*) FROM q) AS errors)
  SELECT TIMESTAMP '2025-06-01 00:00:00' AS migration_date, docs::BIGINT AS total_processed,
         products::BIGINT AS products_migrated, stock::BIGINT AS stock_records, prices::BIGINT AS price_records,
         errors::BIGINT AS errors, 0::BIGINT AS skipped_duplicates,
         CASE WHEN errors = 0 THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
  FROM counts
"""

EXPORT_DOCUMENTS_TO_WAREHOUSE = f"""
  WITH s AS ({WAREHOUSE_EXPORT})
  SELECT * FROM warehouse_products w WHERE w.id NOT IN (SELECT id FROM s)
  UNION ALL SELECT * FROM s
"""


def _disagree(field: str) -> str:
    """The field's name if two stores that both hold the id differ in it."""
    def differ(a: str, b: str) -> str:
        return f"({a}.id IS NOT NULL AND {b}.id IS NOT NULL AND {a}.{field} IS DISTINCT FROM {b}.{field})"
    return f"CASE WHEN {differ('d', 't')} OR {differ('d', 'w')} OR {differ('t', 'w')} THEN '{field}' END"


_COMPARED_VALUES = """substr(replace(name, '''', ' '), 1, 1000) AS name, original_price::DOUBLE AS original_price,
         price::DOUBLE AS price, stock_quantity::DOUBLE AS stock_quantity, total_sold::DOUBLE AS total_sold"""

_NEWEST = """WHERE original_id <> ''
             QUALIFY row_number() OVER (PARTITION BY original_id ORDER BY mongo_id DESC) = 1"""

RECONCILE_STORES = f"""
  WITH d AS (SELECT original_id AS id, {_COMPARED_VALUES} FROM ({NORMALIZE_PRODUCTS}) {_NEWEST}),
  t AS (SELECT original_id AS id, {_COMPARED_VALUES} FROM products {_NEWEST}),
  w AS (SELECT id, {_COMPARED_VALUES} FROM warehouse_products WHERE id <> ''),
  i AS (SELECT id FROM d UNION SELECT id FROM t UNION SELECT id FROM w)
  SELECT i.id, d.id IS NOT NULL AS in_documents, t.id IS NOT NULL AS in_tables, w.id IS NOT NULL AS in_warehouse,
         list_filter([{', '.join(map(_disagree, ('name', 'original_price', 'price', 'stock_quantity', 'total_sold')))}],
                     lambda x: x IS NOT NULL) AS differs
  FROM i LEFT JOIN d ON d.id = i.id LEFT JOIN t ON t.id = i.id LEFT JOIN w ON w.id = i.id
"""
