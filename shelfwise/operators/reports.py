"""The sales dashboard's reports.

A *sale* is a stock movement row with ``stock_decreased > 0``; its revenue is
``stock_decreased × products.price`` at the product's *current* price.  The
movement table is the large, skewed fact table, so every report first
aggregates it per product (and calendar day where dates matter) — partial
aggregation runs before the shuffle, which also dissolves hot products — and
only then joins the product dimension.  Because the price is one value per
product, ``price × Σ units`` equals ``Σ (units × price)`` exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import labels
from shelfwise.functions.dates import as_date, in_date_range, period_label
from shelfwise.operators.filters import (
    SalesFilter, category_condition, filter_dates, filter_products, keyword_condition,
)
from shelfwise.operators.rows import side_by_side

_NO_FILTER = SalesFilter()


def sale_rows(stock_history: DataFrame) -> DataFrame:
    return stock_history.filter(F.col("stock_decreased") > 0)


def sales_per_product_day(stock_history: DataFrame, start=None, end=None) -> DataFrame:
    """Sales pre-aggregated to one row per product and calendar day in the range."""
    sales = filter_dates(sale_rows(stock_history), start, end)
    return (sales.groupBy("product_id", F.to_date("date").alias("day"))
            .agg(F.sum("stock_decreased").alias("units"), F.count(F.lit(1)).alias("sale_rows")))


def sales_per_product(stock_history: DataFrame, start=None, end=None) -> DataFrame:
    sales = filter_dates(sale_rows(stock_history), start, end)
    return (sales.groupBy("product_id")
            .agg(F.sum("stock_decreased").alias("units"), F.count(F.lit(1)).alias("sale_rows")))


def _priced_sales(stock_history: DataFrame, products: DataFrame, f: SalesFilter,
                  by_day: bool, with_band: bool = False) -> DataFrame:
    """Aggregated sales joined to the products passing the filter, with revenue."""
    sales = (sales_per_product_day(stock_history, f.start, f.end) if by_day
             else sales_per_product(stock_history, f.start, f.end))
    prods = filter_products(products, f, with_band).select("product_id", "category", "name", "price")
    return (sales.join(prods, "product_id")
            .withColumn("revenue", F.col("units") * F.col("price")))


def _zero(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast("bigint")


def total_products(products: DataFrame, f: SalesFilter = _NO_FILTER) -> DataFrame:
    """Number of products, overall or under the category and keyword filters."""
    return filter_products(products, f).agg(F.count(F.lit(1)).alias("total_products"))


def total_revenue(stock_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER) -> DataFrame:
    """Revenue under the date, category, keyword and price-band filters; 0 without sales."""
    return (_priced_sales(stock_history, products, f, by_day=False, with_band=True)
            .agg(_zero(F.sum("revenue")).alias("total_revenue")))


def total_sold(stock_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER) -> DataFrame:
    """Units sold under the date, category and keyword filters; unknown products do not count."""
    return (_priced_sales(stock_history, products, f, by_day=False)
            .agg(_zero(F.sum("units")).alias("total_sold")))


def total_stock(products: DataFrame) -> DataFrame:
    return products.agg(_zero(F.sum("stock_quantity")).alias("total_stock"))


def categories(products: DataFrame) -> DataFrame:
    """Distinct non-null categories in binary order, with their rank and number.

    Categories are a small dimension, so numbering them in one ordered
    window after ``distinct`` is cheap.
    """
    distinct = products.select("category").filter(F.col("category").isNotNull()).distinct()
    ordered = Window.orderBy("category")
    return distinct.select(
        "category",
        F.row_number().over(ordered).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("n_categories"),
    )


def revenue_by_category_period(stock_history: DataFrame, products: DataFrame, grain: str = "month",
                               start=None, end=None) -> DataFrame:
    """Revenue per period (day, Sunday-week, month or year) and category; null category is a group."""
    sales = _priced_sales(stock_history, products, SalesFilter(start=start, end=end), by_day=True)
    return (sales.groupBy(period_label(F.col("day"), grain).alias("period"), "category")
            .agg(_zero(F.sum("revenue")).alias("revenue")))


def top_categories_other(by_period: DataFrame, n: int = 5) -> DataFrame:
    """Keep the ``n`` top-earning non-null categories and fold the rest, null included, into 'Khác'.

    The top list is ``n`` rows by construction, so broadcasting it is safe.
    """
    top = (by_period.filter(F.col("category").isNotNull())
           .groupBy("category").agg(F.sum("revenue").alias("total"))
           .orderBy(F.desc("total"), F.asc("category")).limit(n)
           .select("category", F.lit(True).alias("is_top")))
    folded = (by_period.join(F.broadcast(top), "category", "left")
              .withColumn("category", F.when(F.col("is_top"), F.col("category"))
                          .otherwise(F.lit(labels.OTHER_CATEGORY))))
    return folded.groupBy("period", "category").agg(F.sum("revenue").cast("bigint").alias("revenue"))


def peak_period(by_period: DataFrame) -> DataFrame:
    """The period with the highest total; the smallest period text wins a tie."""
    return (by_period.groupBy("period").agg(F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("period")).limit(1))


def trend_calendar(spark, start, end, grain: str, include_partial: bool = False) -> DataFrame:
    """Periods shown by the trend: every day, or every month / year whose last day is in range.

    ``include_partial`` also shows the periods the range only partly covers.
    """
    start, end = as_date(start), as_date(end)
    days = spark.createDataFrame([(start, end)], "s date, e date").select(
        F.explode(F.when(F.col("s") <= F.col("e"), F.sequence("s", "e"))
                  .otherwise(F.array().cast("array<date>"))).alias("day"))
    if grain == "day":
        return days.select(period_label(F.col("day"), "day").alias("period"))
    if include_partial and grain in ("month", "year"):
        return days.select(period_label(F.col("day"), grain).alias("period")).distinct()
    if grain == "month":
        ends = days.filter(F.col("day") == F.last_day("day"))
    elif grain == "year":
        ends = days.filter((F.month("day") == 12) & (F.dayofmonth("day") == 31))
    else:
        raise ValueError(f"unknown trend grain {grain!r}; use day, month or year")
    return ends.select(period_label(F.col("day"), grain).alias("period"))


def sales_trend(stock_history: DataFrame, products: DataFrame, grain: str, f: SalesFilter,
                include_partial: bool = False) -> DataFrame:
    """Revenue per calendar period with 0 where nothing sold; periods the range only partly
    covers are left out unless ``include_partial``."""
    if f.start is None or f.end is None:
        raise ValueError("sales_trend needs both start and end")
    cal = trend_calendar(stock_history.sparkSession, f.start, f.end, grain, include_partial)
    sales = (_priced_sales(stock_history, products, f, by_day=True)
             .groupBy(period_label(F.col("day"), grain).alias("period"))
             .agg(F.sum("revenue").alias("revenue")))
    # The calendar holds at most one row per day of the range.
    return (cal.join(sales, "period", "left")
            .select("period", _zero(F.col("revenue")).alias("revenue"))
            .orderBy("period"))


def _sales_joined_in_range(stock_history: DataFrame, products: DataFrame, f: SalesFilter) -> DataFrame:
    """Products (category and keyword filters) left-joined to their sales, with the range applied after
    the join: a never-sold product stays with 0, a product sold only outside the range drops out."""
    sales = sale_rows(stock_history)
    in_range = in_date_range(F.col("date"), f.start, f.end)
    per_product = (sales.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("all_rows"),
                        F.count_if(in_range).alias("sale_rows"),
                        F.sum(F.when(in_range, F.col("stock_decreased"))).alias("units")))
    prods = filter_products(products, f).select("product_id", "name", "price")
    joined = prods.join(per_product, "product_id", "left")
    return (joined.filter(F.col("all_rows").isNull() | (F.col("sale_rows") > 0))
            .select("product_id", "name", "price",
                    _zero(F.col("units")).alias("units"),
                    _zero(F.col("sale_rows")).alias("sale_rows")))


def _numbered(top: DataFrame, order_cols) -> DataFrame:
    """Add a 1-based rank to an already limited (small) result."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def best_sellers(stock_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER,
                 limit: int = 10) -> DataFrame:
    """Top products by units sold in range; never-sold products take part with 0."""
    order = [F.desc("units"), F.asc("product_id")]
    top = _sales_joined_in_range(stock_history, products, f).orderBy(*order).limit(limit)
    return (_numbered(top, order)
            .select("rank", "product_id", "name", "units", (F.col("units") > 0).alias("sold"))
            .orderBy("rank"))


def slow_sellers(stock_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER,
                 limit: int = 10) -> DataFrame:
    """Products with 1-10 sale rows: the first product of each distinct count, then the rest.

    The first product per count comes from a grouped ``min`` (at most ten
    rows, so it is broadcast), not from a window partitioned by the count,
    which would put every product with the same count into one task.
    """
    counted = (_sales_joined_in_range(stock_history, products, f)
               .filter(F.col("sale_rows").between(1, 10)))
    firsts = (counted.groupBy("sale_rows").agg(F.min("product_id").alias("product_id"))
              .withColumn("first_of_count", F.lit(True)))
    flagged = counted.join(F.broadcast(firsts), ["sale_rows", "product_id"], "left")
    order = [F.col("first_of_count").isNull().asc(), F.asc("sale_rows"), F.asc("product_id")]
    top = flagged.orderBy(*order).limit(limit)
    return _numbered(top, order).select("rank", "product_id", "name", "sale_rows").orderBy("rank")


def sales_summary(stock_history: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, over all time: units, revenue at current price and distinct selling days."""
    per_day = sales_per_product_day(stock_history)
    per_product = per_day.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("selling_days"))
    out = products.select("product_id", "name", "price").join(per_product, "product_id", "left")
    return (out.select("product_id", "name", _zero(F.col("units")).alias("units"),
                       _zero(F.col("units") * F.col("price")).alias("revenue"),
                       _zero(F.col("selling_days")).alias("selling_days"))
            .orderBy(F.desc("revenue"), F.asc("product_id")))


def category_analysis(stock_history: DataFrame, products: DataFrame, category: str | None = None,
                      keyword: str | None = None) -> DataFrame:
    """Per non-null category: joined product count (Σ max(1, sale rows)), distinct products,
    revenue and units over all dates."""
    f = SalesFilter(category=category, keyword=keyword)
    per_product = sales_per_product(stock_history)
    prods = (filter_products(products, f).filter(F.col("category").isNotNull())
             .select("product_id", "category", "price"))
    joined = prods.join(per_product, "product_id", "left")
    return (joined.groupBy("category").agg(
        F.sum(F.greatest(F.coalesce(F.col("sale_rows"), F.lit(0)), F.lit(1))).cast("bigint").alias("product_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_products"),
        _zero(F.sum(F.col("units") * F.col("price"))).alias("revenue"),
        _zero(F.sum("units")).alias("units"))
        .orderBy(F.desc("revenue"), F.asc("category")))


def category_overview(analysis: DataFrame) -> DataFrame:
    return analysis.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_categories"),
        _zero(F.sum("revenue")).alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.count(F.lit(1)).cast("double")).alias("mean_revenue"))


def inventory_kpis(products: DataFrame) -> DataFrame:
    stock = F.col("stock_quantity")
    return products.agg(
        F.count_if(stock == 0).cast("bigint").alias("out_of_stock"),
        F.count_if((stock <= labels.LOW_STOCK_MAX) & (stock != 0)).cast("bigint").alias("low_stock"),
        F.count_if(stock.isNull() | (stock > labels.LOW_STOCK_MAX)).cast("bigint").alias("good_stock"))


def category_inventory_status(products: DataFrame) -> DataFrame:
    status = labels.stock_status(F.col("stock_quantity"))
    return products.groupBy("category").agg(
        F.count_if(status == labels.OUT_OF_STOCK).cast("bigint").alias("out_of_stock"),
        F.count_if(status == labels.NEARLY_OUT).cast("bigint").alias("nearly_out"),
        F.count_if(status == labels.LOW_STOCK).cast("bigint").alias("low_stock"),
        F.count_if(status == labels.GOOD_STOCK).cast("bigint").alias("good_stock"),
        F.count(F.lit(1)).cast("bigint").alias("products"))


def _named_join(facts: DataFrame, products: DataFrame, f: SalesFilter) -> DataFrame:
    prods = (products.filter(category_condition(f.category) & keyword_condition(f.keyword))
             .select("product_id", "name", "category"))
    return facts.join(prods, "product_id")


def stock_history_listing(stock_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER) -> DataFrame:
    """Movement rows with product names, zero rows included, newest first."""
    rows = filter_dates(stock_history, f.start, f.end)
    return (_named_join(rows, products, f)
            .select("id", "product_id", "name", "category", "date", "stock_increased", "stock_decreased", "note")
            .orderBy(F.desc("date"), F.desc("id")))


def price_history_listing(price_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER) -> DataFrame:
    rows = filter_dates(price_history, f.start, f.end)
    return (_named_join(rows, products, f)
            .select("id", "product_id", "name", "category", "date", "price", "original_price")
            .orderBy(F.desc("date"), F.desc("id")))


def _name_or_placeholder(name_col: str = "name") -> F.Column:
    return F.coalesce(F.col(name_col), F.concat(F.lit("Product "), F.col("product_id")))


def recent_prices(price_history: DataFrame, products: DataFrame, product_id: str | None = None,
                  limit: int = 20) -> DataFrame:
    """Newest price rows (top-k before the join, so only ``limit`` rows meet the products)."""
    rows = price_history if product_id is None else price_history.filter(F.col("product_id") == product_id)
    order = [F.desc("date"), F.desc("id")]
    top = rows.orderBy(*order).limit(limit)
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (_numbered(top, order).join(names, "product_id", "left")
            .select("rank", "id", "product_id", _name_or_placeholder("product_name").alias("name"),
                    "date", "price", "original_price")
            .orderBy("rank"))


def recent_stock_changes(stock_history: DataFrame, products: DataFrame, limit: int = 20) -> DataFrame:
    moved = stock_history.filter((F.col("stock_increased") > 0) | (F.col("stock_decreased") > 0))
    known = moved.join(products.select("product_id", "name"), "product_id")
    order = [F.desc("date"), F.desc("id")]
    top = known.orderBy(*order).limit(limit)
    return (_numbered(top, order)
            .select("rank", "id", "product_id", "name", "date", "stock_increased", "stock_decreased")
            .orderBy("rank"))


def price_change_activity(price_history: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Per product, price rows in range (each row counts as a change) with first and last date."""
    per_product = (filter_dates(price_history, start, end).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("change_count"),
                        F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (per_product.join(names, "product_id", "left")
            .select("product_id", _name_or_placeholder("product_name").alias("name"),
                    "change_count", "first_date", "last_date")
            .orderBy(F.desc("change_count"), F.asc("name"), F.asc("product_id")))


def stock_change_activity(stock_history: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    moved = filter_dates(stock_history, start, end).filter(
        (F.col("stock_increased") > 0) | (F.col("stock_decreased") > 0))
    per_product = moved.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.count_if(F.col("stock_increased") > 0).cast("bigint").alias("restock_rows"),
        F.count_if(F.col("stock_decreased") > 0).cast("bigint").alias("sale_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    names = products.select("product_id", F.col("name").alias("product_name"))
    return (per_product.join(names, "product_id", "left")
            .select("product_id", _name_or_placeholder("product_name").alias("name"), "change_count",
                    "restock_rows", "sale_rows", "first_date", "last_date")
            .orderBy(F.desc("change_count"), F.asc("product_id")))


def sales_kpis(stock_history: DataFrame, products: DataFrame, f: SalesFilter = _NO_FILTER) -> DataFrame:
    """Headline row: matching products, revenue, units, categories and a products-but-no-sales flag.

    Each part is a one-row aggregate; placing them side by side is free.
    """
    prods = total_products(products, f)
    sales = (_priced_sales(stock_history, products, f, by_day=False)
             .agg(_zero(F.sum("revenue")).alias("total_revenue"), _zero(F.sum("units")).alias("total_sold")))
    cats = (products.filter(F.col("category").isNotNull())
            .agg(F.count_distinct("category").cast("bigint").alias("n_categories")))
    row = side_by_side(prods, sales, cats)
    return row.select("total_products", "total_revenue", "total_sold", "n_categories",
                      ((F.col("total_products") > 0) & (F.col("total_sold") == 0)).alias("no_sales"))


def revenue_by_price_band(stock_history: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue and units per category and price band; products without a price are left out."""
    sales = _priced_sales(stock_history, products, SalesFilter(start=start, end=end), by_day=False)
    banded = sales.withColumn("band", labels.price_band(F.col("price"))).filter(F.col("band").isNotNull())
    return banded.groupBy("category", "band").agg(
        _zero(F.sum("revenue")).alias("revenue"), _zero(F.sum("units")).alias("units"))
