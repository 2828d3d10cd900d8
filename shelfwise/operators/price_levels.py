"""Comparing prices like with like: over time within a category, and by package size between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import sizes
from shelfwise.operators import history


def price_index(obs: DataFrame) -> DataFrame:
    """Chained weekly price index per category, 100 in its first week with prices.

    Each week is compared with the category's previous one through the
    variants priced in it both times (``matched``): ``change`` is the geometric
    mean of their price ratios.  New and vanished products do not move it.
    """
    week = F.trunc("date", "week")
    # One row per variant and week, categories of the week's last poll.
    weekly = (history.last_of_day(obs, ("price", "category")).groupBy("product_id", week.alias("week"))
              .agg(F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("price"), F.max_by("category", "date").alias("category"))
              .filter(F.col("price").isNotNull()))
    same_variant = Window.partitionBy("product_id", "category").orderBy("week")
    steps = weekly.select("category", "week", F.lag("week").over(same_variant).alias("since"),
                          F.log(F.col("price") / F.lag("price").over(same_variant)).alias("step"))
    # From here on a row stands for a category and week.
    by_start = steps.groupBy("category", "week", "since").agg(F.count("step").alias("matched"), F.sum("step").alias("steps"))
    weeks = by_start.groupBy("category", "week").agg(F.collect_list(F.struct("since", "matched", "steps")).alias("starts"))
    in_order = Window.partitionBy("category").orderBy("week")
    compared = weeks.withColumn("previous", F.lag("week").over(in_order)).select(
        "category", "week", F.try_element_at(F.filter("starts", lambda s: s["since"] == F.col("previous")), F.lit(1)).alias("start"))
    change = F.col("start.steps") / F.col("start.matched")
    so_far = F.sum(F.coalesce(change, F.lit(0.0))).over(in_order)
    return compared.select("category", "week", F.coalesce("start.matched", F.lit(0)).cast("bigint").alias("matched"),
                           F.exp(change).alias("change"), (100 * F.exp(so_far)).alias("index"))


def unit_prices(products: DataFrame, band: int = 1000) -> DataFrame:
    """Price per kilogram or litre of every product whose name states a size, ranked within category and unit.

    Ranks come from counts per price band plus the rank inside the band, so
    that a category of any size is not sorted in one task.
    """
    priced = products.select("product_id", "category", "price", sizes.package_size(F.col("name")).alias("size")).filter(
        F.col("size").isNotNull())
    # Both sides of the division are whole numbers, so equal unit prices give equal doubles.
    exact = (F.col("price") * F.col("size.per_unit")).cast("double") / F.col("size.quantity").cast("double")
    rows = priced.select("product_id", "category", F.col("size.unit").alias("unit"),
                         (F.col("size.quantity").cast("double") / F.col("size.per_unit").cast("double")).alias("amount"),
                         exact.alias("unit_price")).withColumn("band", F.floor(F.col("unit_price") / band))
    group = ["category", "unit"]
    cheaper = (rows.groupBy(*group, "band").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("cheaper", F.sum("rows").over(Window.partitionBy(*group).orderBy("band")) - F.col("rows"))
               .select(F.struct(*group, "band").alias("key"), "cheaper"))
    in_band = F.rank().over(Window.partitionBy(*group, "band").orderBy("unit_price"))
    ranked = rows.withColumn("in_band", in_band).withColumn("key", F.struct(*group, "band"))
    return ranked.join(cheaper, ranked["key"].eqNullSafe(cheaper["key"])).select(
        "product_id", "category", "unit", "amount", "unit_price", (F.col("in_band") + F.col("cheaper")).cast("bigint").alias("rank"))
