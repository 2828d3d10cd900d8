"""The nightly load: new observations folded into the stored product documents.

A stored document is a warehouse row plus ``last_counter``, the shop's sold
counter at its last sales entry, from which the next day's sales are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import history
from shelfwise.operators.merge import documents_as_warehouse_rows

HISTORIES = ("sales_history", "stock_history", "price_history")


def _last_kept_date() -> Column:
    """Newest date in any of a document's histories; null if all are empty."""
    return F.greatest(*[F.array_max(F.transform(h, lambda e: e["date"])) for h in HISTORIES])


def fold_observations(stored: DataFrame, obs: DataFrame) -> DataFrame:
    """Stored documents with later observations added, and new documents for ids seen first.

    Only observations dated after everything in a document's histories count,
    so loading the same pages again changes nothing.  They set the document's
    values and append one entry per day to each history; stored entries stay.
    """
    known = stored.select(F.col("id").alias("product_id"), _last_kept_date().alias("kept_until"),
                          F.coalesce("last_counter", F.lit(0.0)).alias("counter_before"))
    fresh = obs.join(known.select("product_id", "kept_until"), "product_id", "left").filter(
        F.col("kept_until").isNull() | (F.to_date("observed_at") > F.col("kept_until"))).drop("kept_until")
    first = fresh.groupBy("product_id").agg(
        F.min_by("total_sold", F.struct("observed_at", "seq")).alias("first_counter"))
    # Sales since the stored document; an id without one has none before its first observation.
    since = first.join(known, "product_id", "left").select(
        F.col("product_id").alias("id"),
        F.coalesce(F.greatest(F.col("first_counter") - F.col("counter_before"), F.lit(0.0)), F.lit(0.0)).alias("since"))
    docs = history.product_documents(fresh)
    counters = docs.select(F.col("product_id").alias("id"),
                           F.element_at("sales_history", -1)["total_sold"].cast("double").alias("last_counter"))
    new = (documents_as_warehouse_rows(docs).join(counters, "id").join(since, "id")
           .withColumn("sales_history", F.transform("sales_history", lambda e, i: F.struct(
               e["date"].alias("date"),
               (e["sold_in_date"] + F.when(i == 0, F.col("since")).otherwise(0.0)).alias("sold_in_date")))))
    old = stored.select("id", *[F.col(h).alias(f"stored_{h}") for h in HISTORIES])
    columns = [F.concat(F.coalesce(f"stored_{c}", F.array().cast(new.schema[c].dataType)), c).alias(c)
               if c in HISTORIES else F.col(c) for c in stored.columns]
    changed = new.join(old, "id", "left").select(*columns)
    return stored.join(new.select("id"), "id", "left_anti").select(*stored.columns).unionByName(changed)
