"""What late polls change in daily figures that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import history

FIGURES = {"sold": "sold_in_date", "stock": "stock_quantity", "price": "price"}


def _counter_known_before(days: DataFrame, obs: DataFrame) -> DataFrame:
    """For each variant and day of ``days``: the sold counter of the last poll before it that had arrived by its end.

    A poll counts from the day after it was made or from the day it arrived,
    whichever is later.  Polls are reduced to one per variant and such day, so
    the window holds no more rows than days.
    """
    counts_from = F.greatest(F.to_date("received_at"), F.date_add(F.to_date("observed_at"), 1))
    last = obs.groupBy("product_id", counts_from.alias("date")).agg(
        F.max(F.struct("observed_at", "seq", "total_sold")).alias("last"))
    asked = days.select("product_id", "date", F.lit(None).cast(last.schema["last"].dataType).alias("last"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("product_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (asked.unionByName(last.withColumn("asked", F.lit(False)))
            .withColumn("last", F.max("last").over(so_far)).filter("asked")
            .select("product_id", "date", F.col("last.total_sold").alias("prev_counter")))


def late_poll_corrections(obs: DataFrame) -> DataFrame:
    """Variant-days whose sales, closing stock or closing price differ from what was known when the day ended.

    Published figures come from the polls that had arrived by the end of the
    day; they are null for a day of which no poll had.
    """
    on_time = obs.filter(F.to_date("received_at") <= F.to_date("observed_at"))
    # Each day counts as a variant of its own, so its sales start from the counter known then.
    key = F.struct("product_id", F.to_date("observed_at").alias("date"))
    days = on_time.select("product_id", F.to_date("observed_at").alias("date")).distinct()
    known = _counter_known_before(days, obs).select(F.struct("product_id", "date").alias("product_id"), "prev_counter")
    published = history.daily_history(on_time.withColumn("product_id", key), baseline=known).select(
        "product_id.*", *[F.col(column).alias(f"published_{name}") for name, column in FIGURES.items()])
    final = history.daily_history(obs, count_late=True).dropna(subset=["product_id", "date"]).select(
        "product_id", "date", "late_polls", *[F.col(column).alias(name) for name, column in FIGURES.items()])
    same = [F.col(name).eqNullSafe(F.col(f"published_{name}")) for name in FIGURES]
    return (final.join(published, ["product_id", "date"], "left")
            .filter(~(same[0] & same[1] & same[2]))
            .select("product_id", "date", "late_polls",
                    *[c for name in FIGURES for c in (f"published_{name}", name)]))
