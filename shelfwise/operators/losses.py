"""Sales and goods that the stock-based reports miss: stock-outs, and stock that leaves unsold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.history import poll_steps

_MICROSECONDS = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}


def _days(interval: Column) -> Column:
    """A time interval in days of 24 hours, fractions kept."""
    parts = [(F.extract(F.lit(unit), interval) * F.lit(length).cast("bigint")).cast("bigint") for unit, length in _MICROSECONDS.items()]
    return sum(parts[1:], parts[0]) / F.lit(float(_MICROSECONDS["DAY"]))


def _at_least_zero(amount: Column) -> Column:
    return F.greatest(amount, F.lit(0))


def lost_sales(obs: DataFrame) -> DataFrame:
    """Units and revenue each variant probably lost while it was out of stock.

    The time between two polls counts as empty when the first found no stock,
    else as stocked.  A variant is expected to sell at the rate of its stocked
    time; what it sold in empty time all the same is taken off.  Variants that
    were never stocked have no rate, hence no estimate.
    """
    steps = poll_steps(obs, ("stock_quantity", "total_sold", "price")).filter(F.col("before").isNotNull())
    length = F.col("poll.observed_at") - F.col("before.observed_at")
    sold = _at_least_zero(F.col("poll.total_sold") - F.col("before.total_sold"))
    empty = F.col("before.stock_quantity") <= 0
    totals = steps.groupBy("product_id").agg(
        F.sum(F.when(empty, length)).alias("empty"), F.sum(F.when(~empty, length)).alias("stocked"),
        F.sum(F.when(empty, sold).otherwise(0)).alias("sold_empty"),
        F.sum(F.when(~empty, sold).otherwise(0)).alias("sold_stocked"),
        F.max_by("poll.price", F.struct("poll.observed_at", "poll.seq")).alias("price"))
    stocked_days = _days(F.col("stocked"))
    rated = totals.withColumn("empty_days", _days(F.col("empty"))).filter(F.col("empty_days") > 0).withColumn(
        "daily_rate", F.when(stocked_days > 0, F.col("sold_stocked") / stocked_days))
    expected = F.col("daily_rate") * F.col("empty_days")
    lost = F.when(F.col("daily_rate").isNotNull(), F.greatest(expected - F.col("sold_empty"), F.lit(0.0)))
    return (rated.withColumn("lost_units", lost)
            .select("product_id", "empty_days", "daily_rate", "lost_units",
                    (F.col("lost_units") * F.col("price")).alias("lost_revenue")))


def stock_balance(obs: DataFrame) -> DataFrame:
    """Per variant and month: units sold by the counter, units that left the stock, and units lost unsold.

    ``reported`` are the falls in stock between polls of one day, which the
    reports take for sales.  ``unsold_loss`` compares stock and counter only
    between polls where nothing was refilled and the counter did not dip; it is
    negative when more was sold than left the stock.
    """
    steps = poll_steps(obs, ("stock_quantity", "total_sold"))
    sold = F.col("poll.total_sold") - F.col("before.total_sold")
    fall = F.col("before.stock_quantity") - F.col("poll.stock_quantity")
    same_day = F.to_date("poll.observed_at") == F.to_date("before.observed_at")

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")

    return steps.groupBy("product_id", F.date_format("poll.observed_at", "yyyy-MM").alias("month")).agg(
        total(_at_least_zero(sold)).alias("sold"),
        total(F.when(same_day, _at_least_zero(fall))).alias("reported"),
        total(F.when((fall >= 0) & (sold >= 0), fall - sold)).alias("unsold_loss"))
