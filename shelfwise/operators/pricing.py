"""Prices, promotions and product texts over time, and what was sold under them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import labels
from shelfwise.operators import history
from shelfwise.operators.reports import sale_rows

VERSIONED = ("category", "name", "promotion")


def product_versions(obs: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Each variant's category, name and promotion as versions with the time span they were valid.

    Equal neighbouring polls are first joined into runs inside one time bucket,
    so the window over a whole variant holds runs, not polls.
    """
    buckets = ["product_id", "date", "hour"]
    polls = history.polls_by_bucket(obs, bucket_minutes)

    def starts_version(order: Window) -> Column:
        before = F.lag(F.struct(*VERSIONED)).over(order)
        return F.when(before.eqNullSafe(F.struct(*VERSIONED)), 0).otherwise(1)

    inside = Window.partitionBy(*buckets).orderBy("observed_at", "seq")
    runs = (polls.withColumn("starts", starts_version(inside)).withColumn("run", F.sum("starts").over(inside))
            .groupBy(*buckets, "run", *VERSIONED)
            .agg(F.min(F.struct("observed_at", "seq")).alias("first"), F.count(F.lit(1)).alias("polls")))
    by_variant = Window.partitionBy("product_id").orderBy("first")
    versions = (runs.withColumn("starts", starts_version(by_variant))
                .withColumn("version", F.sum("starts").over(by_variant))
                .groupBy("product_id", "version", *VERSIONED)
                .agg(F.min("first.observed_at").alias("valid_from"), F.sum("polls").alias("polls")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    return versions.select("product_id", "version", *VERSIONED, "valid_from", following.alias("valid_to"), "polls")


def _percent_below(price: Column, reference: Column) -> Column:
    """How far ``price`` lies below ``reference``, in percent; null for a reference of 0."""
    return F.when(reference != 0, (reference - price) / reference * 100)


def discount_check(obs: DataFrame, days: int = 30) -> DataFrame:
    """Advertised price cuts beside the lowest price of the ``days`` calendar days before.

    A cut is a day whose closing price lies below its own original price and
    below the closing price of the variant's previous polled day.
    """
    daily = history.last_of_day(obs, ("price", "original_price"), F.min("price").alias("lowest"))
    by_date = Window.partitionBy("product_id").orderBy(F.unix_date("date"))
    compared = daily.select(
        "*", F.lag("price").over(by_date).alias("previous_price"),
        F.min("lowest").over(by_date.rangeBetween(-days, -1)).alias("lowest_before"))
    cuts = compared.filter((F.col("price") < F.col("original_price")) & (F.col("price") < F.col("previous_price")))
    return cuts.select("product_id", "date", "price", "original_price", "lowest_before",
                       _percent_below(F.col("price"), F.col("original_price")).alias("claimed_pct"),
                       _percent_below(F.col("price"), F.col("lowest_before")).alias("real_pct"))


def promotion_lift(obs: DataFrame) -> DataFrame:
    """Units sold under each promotion against the same variants' mean on days without one.

    A day's promotion is that of its last poll.  Variants that always had a
    promotion offer no comparison and are left out.
    """
    promotion = F.when(~F.col("promotion").isin("", labels.NO_PROMOTION), F.col("promotion"))
    days = history.daily_sales(obs).join(history.last_of_day(obs, ("promotion",)), ["product_id", "date"])
    plain_mean = F.avg(F.when(F.col("promotion").isNull(), F.col("sold_in_date")))
    compared = (days.withColumn("promotion", promotion)
                .withColumn("expected", plain_mean.over(Window.partitionBy("product_id")))
                .filter(F.col("promotion").isNotNull() & F.col("expected").isNotNull()))
    per_variant = compared.groupBy("promotion", "product_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sold_in_date").alias("units"), F.sum("expected").alias("expected"))
    out = per_variant.groupBy("promotion").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("days").alias("days"), F.sum("units").alias("units"),
        F.sum("expected").alias("expected_units"))
    return out.withColumn("lift", F.when(F.col("expected_units") != 0, F.col("units") / F.col("expected_units")))


def price_elasticity(obs: DataFrame) -> DataFrame:
    """Per category: by how many per cent weekly sales change when the price changes by one.

    Each variant is compared with itself: the logarithms of its weekly units and
    mean price are taken relative to their means over its weeks, and one slope is
    fitted through all variants of the category (its current one).  Weeks
    without sales or price, and weeks that ended a day out of stock, when supply
    set the sales, are left out.  ``explained`` is the share of the sales'
    variation that the price accounts for; without any price change both are null.
    """
    weeks = (history.daily_history(obs).groupBy("product_id", F.trunc("date", "week").alias("week"))
             .agg(F.sum("sold_in_date").alias("units"), F.avg("price").alias("price"), F.min("stock_quantity").alias("least_stock"))
             .filter((F.col("units") > 0) & (F.col("price") > 0) & (F.col("least_stock") > 0)))
    variant = Window.partitionBy("product_id")

    def relative(column: str) -> Column:
        return F.log(column) - F.avg(F.log(column)).over(variant)

    current = history.latest_texts(obs, ("category",))
    moves = weeks.select("product_id", relative("price").alias("x"), relative("units").alias("y")).join(current, "product_id")
    sums = moves.groupBy("category").agg(
        F.count_distinct("product_id").alias("variants"), F.count(F.lit(1)).alias("weeks"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    # Below this the price only moved by rounding.
    moved = F.col("xx") > 1e-12
    return sums.select("category", "variants", "weeks", F.when(moved, F.col("xy") / F.col("xx")).alias("elasticity"),
                       F.when(moved & (F.col("yy") > 1e-12), F.col("xy") * F.col("xy") / (F.col("xx") * F.col("yy"))).alias("explained"))


def revenue_at_sale_price(stock_history: DataFrame, price_history: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category at the price recorded for the day of each sale, and at today's price.

    Sales and prices are each reduced to one row per product and day; one
    ordered pass over both then carries the newest price to every sale day.
    Sales before a product's first recorded price take today's price.
    """
    sales = (sale_rows(stock_history).groupBy("product_id", F.to_date("date").alias("day"))
             .agg(F.sum("stock_decreased").alias("units")).withColumn("recorded", F.lit(None).cast("bigint")))
    prices = (price_history.filter(F.col("price").isNotNull()).groupBy("product_id", F.to_date("date").alias("day"))
              .agg(F.max_by("price", "id").alias("recorded")).withColumn("units", F.lit(None).cast("bigint")))
    # Within a day the price (no units) sorts before the sales.
    timeline = Window.partitionBy("product_id").orderBy("day", F.col("units").asc_nulls_first())
    priced = (sales.unionByName(prices)
              .withColumn("recorded", F.last("recorded", ignorenulls=True).over(timeline))
              .filter(F.col("units").isNotNull())
              .join(products.select("product_id", "category", "price"), "product_id"))
    units = F.col("units")
    return priced.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "category").agg(
        F.sum(units).alias("units"),
        F.sum(F.when(F.col("recorded").isNotNull(), units).otherwise(0)).alias("recorded_units"),
        F.sum(units * F.coalesce("recorded", "price")).alias("revenue"),
        F.sum(units * F.col("price")).alias("revenue_current"))
