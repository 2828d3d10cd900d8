"""Cleaning product documents into relational rows.

The document-store export is dirty: numbers arrive as text with currency
signs, ids are missing or unsafe, dates come in several layouts and the
embedded histories are JSON arrays, JSON strings holding arrays, or garbage.
Every rule here is a column expression, so the whole migration is a few
narrow projections over one scan of the documents, with no shuffle until a
deduplication or the audit counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import json as J
from shelfwise.functions.dates import parse_date_text
from shelfwise.functions.numbers import INT_MAX, clean_number, decimal_text_to_double
from shelfwise.functions.text import apostrophes_to_spaces, first_chars

NUMBER_COLUMNS = ("stock_quantity", "total_sold", "price", "original_price")
_UNSAFE_ID_CHARS = r"[^\p{L}\p{N}_.\-]"
_BLANK = r"(?U)^[\s\p{Z}]*$"


def _null_or_empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def id_candidate() -> Column:
    """The variant id, or the older ``product_id`` field when ``id`` is null or empty."""
    return F.when(_null_or_empty(F.col("id")), F.col("product_id")).otherwise(F.col("id"))


def product_id_expr() -> Column:
    """Relational product id: a safe form of the variant id (or a content hash) plus the document id."""
    cand = id_candidate()
    usable = (cand.isNotNull() & ~cand.rlike(_BLANK) & ~F.lower(cand).isin("none", "null"))
    safe = first_chars(F.regexp_replace(cand, _UNSAFE_ID_CHARS, "_"), 200)
    hashed = F.concat(F.lit("product_"), F.substring(F.md5(F.concat(
        F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("category"), F.lit("")),
        F.coalesce(F.col("price"), F.lit("0")))), 1, 8))
    base = F.when(usable, safe).otherwise(hashed)
    return first_chars(F.concat(base, F.lit("_"), F.col("_id")), 255)


def clean_numbers(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("_id").alias("mongo_id"),
                       *[clean_number(F.col(c)).alias(c) for c in NUMBER_COLUMNS])


def assign_product_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("_id").alias("mongo_id"), product_id_expr().alias("product_id"))


def parse_dates(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("_id").alias("mongo_id"), F.col("date").alias("date_text"),
                       parse_date_text(F.col("date")).alias("parsed"))


def _normalized_columns() -> list[Column]:
    cand = id_candidate()
    return [
        product_id_expr().alias("product_id"),
        F.col("_id").alias("mongo_id"),
        F.when(_null_or_empty(cand), F.lit(None)).otherwise(first_chars(cand, 255)).alias("original_id"),
        first_chars(F.coalesce(F.col("category"), F.lit("")), 255).alias("category"),
        first_chars(F.coalesce(F.col("name"), F.lit("")), 1000).alias("name"),
        clean_number(F.col("price")).alias("price"),
        first_chars(F.coalesce(F.col("promotion"), F.lit("")), 1000).alias("promotion"),
        parse_date_text(F.col("date")).alias("date"),
        clean_number(F.col("original_price")).alias("original_price"),
        clean_number(F.col("stock_quantity")).alias("stock_quantity"),
        clean_number(F.col("total_sold")).alias("total_sold"),
    ]


PRODUCT_ROW_COLUMNS = ("product_id", "mongo_id", "original_id", "category", "name", "price", "promotion",
                       "date", "original_price", "stock_quantity", "total_sold")


def normalized_rows(docs: DataFrame) -> DataFrame:
    """One relational product row per document, before repeated product ids are resolved."""
    return docs.select(*_normalized_columns())


def newest_per_product(rows: DataFrame) -> DataFrame:
    """For a product id held by several documents, the row of the larger ``_id``.

    The winner is picked by ``max_by`` in a hash aggregation, which combines
    rows inside each partition before the shuffle.
    """
    best = rows.groupBy("product_id").agg(
        F.max_by(F.struct(*[c for c in PRODUCT_ROW_COLUMNS if c != "product_id"]), F.col("mongo_id")).alias("r"))
    return best.select("product_id", *[F.col(f"r.{c}").alias(c) for c in PRODUCT_ROW_COLUMNS if c != "product_id"])


def normalize_products(docs: DataFrame) -> DataFrame:
    """One relational product row per product id; for a repeated id the larger ``_id`` wins."""
    return newest_per_product(normalized_rows(docs))


def _entries(docs: DataFrame, history_col: str, extra: list[Column], fields: list[str]) -> DataFrame:
    """Object entries of one embedded history with their 0-based array position.

    The work is staged in projections: the array is exploded once, each
    entry's fields are fetched once, and each field's JSON type is read once;
    later expressions refer to those columns instead of repeating the lookups.
    """
    exploded = docs.select(F.col("_id").alias("mongo_id"), product_id_expr().alias("product_id"), *extra,
                           F.posexplode(J.unwrap_array(F.col(history_col))).alias("position", "e"))
    objects = exploded.filter(J.is_object(F.col("e"))).withColumn("position", F.col("position").cast("int"))
    fetched = objects.select("*", *[J.get(F.col("e"), f"$.{name}").alias(f"f_{name}") for name in fields])
    return fetched.select("*", *[J.kind(F.col(f"f_{name}")).alias(f"k_{name}") for name in fields])


def _amount(key: str, old_key: str | None = None) -> Column:
    """The entry's amount under ``key`` (or ``old_key`` when ``key`` is absent), cleaned; absent is 0."""
    value, value_kind = F.col(f"f_{key}"), F.col(f"k_{key}")
    if old_key is not None:
        present = value.isNotNull()
        value = F.when(present, value).otherwise(F.col(f"f_{old_key}"))
        value_kind = F.when(present, value_kind).otherwise(F.col(f"k_{old_key}"))
    return F.coalesce(J.whole_amount(value, value_kind), F.lit(0).cast("bigint"))


def _date_text() -> Column:
    return F.when(F.col("k_date") == "STRING", F.try_variant_get(F.col("f_date"), "$", "string"))


def _note() -> Column:
    note = F.col("f_note")
    text = F.when(F.col("k_note") == "STRING", F.try_variant_get(note, "$", "string")).otherwise(F.to_json(note))
    return (F.when(note.isNull(), F.lit(""))
            .when(J.is_json_null(note), F.lit("None"))
            .otherwise(first_chars(text, 1000)))


def explode_stock_history(docs: DataFrame) -> DataFrame:
    """Stock movement rows from each document's embedded history; old keys ``increased`` /
    ``decreased`` are read when the new ones are absent; an entry's date is never defaulted."""
    fields = ["date", "stock_increased", "increased", "stock_decreased", "decreased", "note"]
    return _entries(docs, "stock_history", [], fields).select(
        "mongo_id", "position", "product_id",
        parse_date_text(_date_text()).alias("date"),
        _amount("stock_increased", "increased").alias("stock_increased"),
        _amount("stock_decreased", "decreased").alias("stock_decreased"),
        _note().alias("note"))


def explode_price_history(docs: DataFrame) -> DataFrame:
    """Price rows from each document's embedded history; an entry without a date takes the document's."""
    fields = ["date", "price", "original_price", "note"]
    entry_date = _date_text()
    date_text = F.when(entry_date.isNotNull() & (entry_date != ""), entry_date).otherwise(F.col("doc_date"))
    return _entries(docs, "price_history", [F.col("date").alias("doc_date")], fields).select(
        "mongo_id", "position", "product_id", parse_date_text(date_text).alias("date"),
        _amount("price").alias("price"), _amount("original_price").alias("original_price"),
        _note().alias("note"))


def product_rejects(products: DataFrame) -> DataFrame:
    over = (F.col("stock_quantity") > INT_MAX) | (F.col("total_sold") > INT_MAX)
    return products.filter(over).select("mongo_id", F.lit("product").alias("kind"),
                                        F.lit(None).cast("int").alias("position"),
                                        F.lit("out_of_range").alias("reason"))


def _history_reason(kind: str) -> Column:
    reason = F.when(F.col("date").isNull(), F.lit("null_date"))
    if kind == "stock":
        reason = reason.when((F.col("stock_increased") > INT_MAX) | (F.col("stock_decreased") > INT_MAX),
                             F.lit("out_of_range"))
    return reason


def tag_rejects(rows: DataFrame, kind: str) -> DataFrame:
    """Add ``reject_reason`` (null for rows the relational table accepts)."""
    return rows.withColumn("reject_reason", _history_reason(kind))


def quarantine_rows(products: DataFrame, stock: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows the relational tables would refuse, with kind, position and reason."""
    def rejects(rows: DataFrame, kind: str) -> DataFrame:
        tagged = tag_rejects(rows, kind).filter(F.col("reject_reason").isNotNull())
        return tagged.select("mongo_id", F.lit(kind).alias("kind"), "position",
                             F.col("reject_reason").alias("reason"))
    return product_rejects(products).unionByName(rejects(stock, "stock")).unionByName(rejects(prices, "price"))


def _entry_date(e: Column) -> Column:
    return parse_date_text(J.as_string(J.get(e, "$.date")))


def _history_array(text_col: str, fields: list[str]) -> Column:
    """Typed warehouse history: object entries with a readable date, in array order."""
    arr = F.coalesce(J.unwrap_array(F.col(text_col)), F.array().cast("array<variant>"))
    entry_date = _entry_date
    kept = F.filter(arr, lambda e: J.is_object(e) & entry_date(e).isNotNull())
    return F.transform(kept, lambda e: F.struct(
        F.to_date(entry_date(e)).alias("date"),
        *[J.decimal_value(J.get(e, f"$.{name}")).alias(name) for name in fields]))


WAREHOUSE_VALUES = ("name", "stock_quantity", "total_sold", "price", "original_price", "promotion", "description",
                    "date", "sales_history", "stock_history", "price_history")


def stored_documents(docs: DataFrame) -> DataFrame:
    """The rows of :func:`warehouse_export` and ``last_counter``: ``total_sold`` of the last sales entry kept."""
    last_sale = F.try_element_at(_history_array("sales_history", ["total_sold"]), F.lit(-1))
    rows = docs.filter(~_null_or_empty(F.col("id"))).select(
        "id", F.col("_id").alias("doc_id"),
        apostrophes_to_spaces(F.col("name")).alias("name"),
        *[decimal_text_to_double(F.col(c)).alias(c) for c in NUMBER_COLUMNS],
        apostrophes_to_spaces(F.col("promotion")).alias("promotion"),
        apostrophes_to_spaces(F.col("description")).alias("description"),
        F.to_date(parse_date_text(F.col("date"))).alias("date"),
        _history_array("sales_history", ["sold_in_date"]).alias("sales_history"),
        _history_array("stock_history", ["stock_increased", "stock_decreased"]).alias("stock_history"),
        _history_array("price_history", ["price", "original_price"]).alias("price_history"),
        last_sale["total_sold"].alias("last_counter"))
    cols = [*WAREHOUSE_VALUES, "last_counter"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("doc_id")).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in cols])


def warehouse_export(docs: DataFrame) -> DataFrame:
    """Documents as warehouse rows: one per variant id (largest ``_id`` wins), floats, apostrophes
    replaced by spaces, histories as typed arrays without the level fields."""
    return stored_documents(docs).drop("last_counter")
