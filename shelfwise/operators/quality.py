"""Data-quality checks: counts, profiles, change fingerprints, stock checks and audit repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, epoch_seconds, ntz_literal
from shelfwise.functions.text import apostrophes_to_spaces, first_chars
from shelfwise.operators.filters import filter_dates
from shelfwise.operators.rows import side_by_side


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def price_history_profile(price_history: DataFrame, start=None, end=None) -> DataFrame:
    """Rows, first and last date and distinct products of the price history in a date range."""
    rows = filter_dates(price_history, start, end)
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                    F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                    F.count_distinct("product_id").cast("bigint").alias("products"))


def price_history_sample(price_history: DataFrame, products: DataFrame, start=None, end=None,
                         n: int = 5) -> DataFrame:
    """Any ``n`` rows of the range with product names, for a quick look."""
    rows = filter_dates(price_history, start, end).limit(n)
    names = products.select("product_id", "name")
    return rows.join(names, "product_id", "left").select(
        "id", "product_id", "name", "date", "price", "original_price")


def _epoch_seconds(ts) -> F.Column:
    return F.coalesce(epoch_seconds(ts), F.lit(0)).cast("bigint")


def change_fingerprint(products: DataFrame, stock_history: DataFrame) -> DataFrame:
    """MD5 of the two tables' row counts and newest times; a new value means the data changed."""
    p = products.agg(F.count(F.lit(1)).cast("bigint").alias("product_rows"),
                     _epoch_seconds(F.max("updated_at")).alias("product_newest"))
    s = stock_history.agg(F.count(F.lit(1)).cast("bigint").alias("stock_rows"),
                          _epoch_seconds(F.max("date")).alias("stock_newest"))
    both = side_by_side(p, s)
    text = F.concat(F.lit("("), F.col("product_rows").cast("string"), F.lit(", "),
                    F.col("product_newest").cast("string"), F.lit(")("),
                    F.col("stock_rows").cast("string"), F.lit(", "),
                    F.col("stock_newest").cast("string"), F.lit(")"))
    return both.select(F.md5(text).alias("fingerprint"), "product_rows", "product_newest",
                       "stock_rows", "stock_newest")


def stock_day_changes(snapshot: DataFrame, as_of, days: int = 7, product_id: str | None = None) -> DataFrame:
    """Day-over-day change of each variant's stored level from ``as_of - days`` on.

    The date filter comes first, so the window sees at most the kept days of
    one variant (the snapshot holds one row per variant and day).
    """
    since = as_date(as_of) - dt.timedelta(days=days)
    rows = snapshot.filter(F.col("date") >= F.lit(since))
    if product_id is not None:
        rows = rows.filter(F.col("product_id") == product_id)
    prev = F.lag("stock_quantity").over(Window.partitionBy("product_id").orderBy("date"))
    with_prev = rows.select("product_id", "date", "stock_quantity", prev.alias("prev"))
    change = F.col("stock_quantity") - F.col("prev")
    pct = F.when(F.col("prev") == 0, F.lit(0.0)).otherwise(change.cast("double") / F.col("prev") * 100.0)
    return with_prev.select(
        "product_id", "date", "stock_quantity", change.alias("change"),
        F.when(change.isNotNull(), pct).alias("pct"),
        F.when(change.isNotNull(), F.greatest(change, F.lit(0))).alias("increased"),
        F.when(change.isNotNull(), F.greatest(-change, F.lit(0))).alias("decreased"))


def stock_consistency(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare each variant's current level with its newest stored snapshot.

    ``current`` has one row per variant (``product_id``, ``stock_quantity``).
    Equal levels or no snapshot pass; a difference, or a snapshot of a
    variant that was never polled, fails.
    """
    latest = (snapshot.groupBy("product_id")
              .agg(F.max_by(F.struct("date", "stock_quantity"), F.col("date")).alias("s"))
              .select("product_id", F.col("s.date").alias("snapshot_date"),
                      F.col("s.stock_quantity").alias("snapshot_stock")))
    cur = current.select("product_id", F.col("stock_quantity").alias("current_stock"),
                         F.lit(True).alias("polled"))
    both = cur.join(latest, "product_id", "full")
    consistent = (F.when(F.col("polled").isNull(), F.lit(False))
                  .when(F.col("snapshot_date").isNull(), F.lit(True))
                  .otherwise(F.col("current_stock").eqNullSafe(F.col("snapshot_stock"))))
    return both.select("product_id", "current_stock", "snapshot_date", "snapshot_stock",
                       consistent.alias("consistent"))


def repair_audit_nulls(products: DataFrame, now) -> DataFrame:
    """Fill null ``created_at`` / ``updated_at`` with ``now`` and flag what was filled."""
    now_lit = ntz_literal(now)
    return products.select(
        "*",
        F.col("created_at").isNull().alias("created_filled"),
        F.col("updated_at").isNull().alias("updated_filled"),
    ).withColumn("created_at", F.coalesce("created_at", now_lit)) \
     .withColumn("updated_at", F.coalesce("updated_at", now_lit))


def fill_counts(repaired: DataFrame) -> DataFrame:
    """How many values each audit column had filled."""
    return repaired.agg(F.count_if("created_filled").cast("bigint").alias("created_at_filled"),
                        F.count_if("updated_filled").cast("bigint").alias("updated_at_filled"))


def migration_audit(documents: DataFrame, products: DataFrame, stock_history: DataFrame,
                    price_history: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Source document count beside the target table counts and the run status."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))

    row = side_by_side(count(documents, "source_documents"), count(products, "target_products"),
                       count(stock_history, "target_stock_rows"), count(price_history, "target_price_rows"),
                       count(quarantined, "quarantined"))
    return row.withColumn("status", F.when(F.col("quarantined") == 0, F.lit("SUCCESS"))
                          .otherwise(F.lit("PARTIAL")))


def stockout_days(snapshot: DataFrame) -> DataFrame:
    """Per variant and month: recorded days, days at stock 0 and the share of recorded days out of stock."""
    per = snapshot.groupBy("product_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("recorded_days"),
        F.count_if(F.col("stock_quantity") == 0).cast("bigint").alias("stockout_days"))
    return per.withColumn("stockout_share", F.col("stockout_days") / F.col("recorded_days"))


def orphan_history_rows(stock_history: DataFrame, price_history: DataFrame, products: DataFrame) -> DataFrame:
    """Per history table and unknown product id: rows naming a product missing from the product table.

    The reports join histories to products and silently drop these rows;
    this lists them with their count and date span so they can be repaired.
    """
    known = products.select("product_id")

    def orphans(df: DataFrame, name: str) -> DataFrame:
        return (df.join(known, "product_id", "left_anti").groupBy("product_id")
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"))
                .select(F.lit(name).alias("table_name"), "product_id", "rows", "first_date", "last_date"))

    return orphans(stock_history, "stock_history").unionByName(orphans(price_history, "price_history"))


COMPARED = ("name", "original_price", "price", "stock_quantity", "total_sold")


def reconcile_stores(documents: DataFrame, tables: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per product id, which of the three stores hold it and which fields they disagree on.

    ``documents`` and ``tables`` are relational product rows named by
    ``original_id``; of several rows with one id in a store the one with the
    largest ``mongo_id`` counts.  Names are compared as the warehouse writes
    them, up to the length the tables hold; null equals only null.
    """
    def side(store: str, rows: DataFrame, key: str, version: F.Column) -> DataFrame:
        name = first_chars(apostrophes_to_spaces(F.col("name")), 1000)
        return rows.filter(F.col(key) != "").select(
            F.lit(store).alias("store"), F.col(key).alias("id"), version.alias("version"), name.alias("name"),
            *[F.col(c).cast("double").alias(c) for c in COMPARED[1:]])

    rows = (side("documents", documents, "original_id", F.col("mongo_id"))
            .unionByName(side("tables", tables, "original_id", F.col("mongo_id")))
            .unionByName(side("warehouse", warehouse, "id", F.lit(""))))
    values = F.struct(*COMPARED)
    newest = (rows.groupBy("id", "store").agg(F.max(F.struct("version", values.alias("values"))).alias("r"))
              .select("id", "store", "r.values.*"))

    def disagree(c: str) -> F.Column:
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return F.when(some_null | (F.min(c) != F.max(c)), F.lit(c))

    return newest.groupBy("id").agg(
        *[F.bool_or(F.col("store") == s).alias(f"in_{s}") for s in ("documents", "tables", "warehouse")],
        F.array_compact(F.array(*[disagree(c) for c in COMPARED])).alias("differs"))
