"""How much to reorder, from the sales seen in the poll feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.operators import history


def reorder_plan(obs: DataFrame, as_of, horizon: int = 14, lookback: int = 28) -> DataFrame:
    """Forecast unit sales for the ``horizon`` days after ``as_of`` and the units missing to meet them.

    The forecast continues the mean daily sales of the last ``lookback`` days,
    or of the days since the variant's first poll if those are fewer.  Polls
    after ``as_of`` are not read.  A variant of unknown stock is taken as empty.
    """
    day = F.lit(as_date(as_of))
    days = history.daily_history(obs.filter(F.to_date("observed_at") <= day))
    recent = F.when(F.col("date") > F.date_sub(day, lookback), F.col("sold_in_date")).otherwise(0)
    seen = F.least(F.lit(lookback), F.date_diff(day, F.min("date")) + 1)
    forecast = days.groupBy("product_id").agg(
        F.max_by("stock_quantity", "date").alias("stock"),
        (F.sum(recent) * F.lit(float(horizon)) / seen).alias("forecast_units"))
    missing = F.ceil("forecast_units") - F.coalesce("stock", F.lit(0))
    return forecast.withColumn("order_units", F.greatest(missing, F.lit(0)).cast("bigint"))
