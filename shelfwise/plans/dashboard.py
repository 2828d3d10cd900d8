"""Dashboard jobs over the relational product, stock-history and price-history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import filters, pricing, quality, reports, segments
from shelfwise.operators.filters import SalesFilter
from shelfwise.sources.tables import read_table, save_table, table_of

# Reporting window of the spring 2025 season the dashboard opens on.
SEASON_START = "2025-03-01"
SEASON_END = "2025-05-31"


def _sales_filter(start, end, category, keyword, band=None) -> SalesFilter:
    """Filter of a sales report, where the category 'all' means every category."""
    return SalesFilter(start, end, None if category == "all" else category, keyword, band)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def list_products(spark, data_dir, category=None, keyword=None) -> DataFrame:
    """Products with seven columns under the category and keyword filters, by name."""
    (products,) = _tables(spark, data_dir, "products")
    return filters.list_products(products, category, keyword)


def search_products(spark, data_dir, keyword="sua tuoi") -> DataFrame:
    """Products whose name contains a keyword, ignoring case and accents."""
    (products,) = _tables(spark, data_dir, "products")
    return filters.search_products(products, keyword)


def inventory_status(spark, data_dir, status=None) -> DataFrame:
    """Stock status of every product (out, nearly out, low, good), optionally one status only."""
    (products,) = _tables(spark, data_dir, "products")
    return filters.inventory_status(products, status)


def total_products(spark, data_dir, category=None, keyword=None) -> DataFrame:
    """Number of products under the category and keyword filters."""
    (products,) = _tables(spark, data_dir, "products")
    return reports.total_products(products, SalesFilter(category=category, keyword=keyword))


def total_revenue(spark, data_dir, start=None, end=None, category=None, keyword=None, band=None) -> DataFrame:
    """Revenue at current prices under the date, category, keyword and price-band filters."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.total_revenue(stock, products, _sales_filter(start, end, category, keyword, band))


def total_sold(spark, data_dir, start=None, end=None, category=None, keyword=None) -> DataFrame:
    """Units sold under the date, category and keyword filters."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.total_sold(stock, products, _sales_filter(start, end, category, keyword))


def total_stock(spark, data_dir) -> DataFrame:
    """Sum of current stock over all products."""
    (products,) = _tables(spark, data_dir, "products")
    return reports.total_stock(products)


def categories(spark, data_dir) -> DataFrame:
    """Distinct categories in order with their number."""
    (products,) = _tables(spark, data_dir, "products")
    return reports.categories(products)


def revenue_by_category_period(spark, data_dir, start=SEASON_START, end=SEASON_END, grain="week") -> DataFrame:
    """Revenue per category and day, Sunday-week, month or year."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.revenue_by_category_period(stock, products, grain, start, end)


def top_categories_other(spark, data_dir, start=SEASON_START, end=SEASON_END, n=5) -> DataFrame:
    """Monthly category revenue with the five top categories kept and the rest folded into 'Khác'."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    monthly = reports.revenue_by_category_period(stock, products, "month", start, end)
    return reports.top_categories_other(monthly, n)


def peak_period(spark, data_dir, start=SEASON_START, end=SEASON_END, grain="month") -> DataFrame:
    """The period with the highest total revenue."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.peak_period(reports.revenue_by_category_period(stock, products, grain, start, end))


def sales_trend(spark, data_dir, start="2025-03-05", end="2025-05-20", grain="month",
                category=None, keyword=None) -> DataFrame:
    """Revenue per day, month or year of a range, zero where nothing sold."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.sales_trend(stock, products, grain, _sales_filter(start, end, category, keyword))


def best_sellers(spark, data_dir, start=None, end=None, category=None, keyword=None, limit=10) -> DataFrame:
    """Top products by units sold in a range, never-sold products included."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.best_sellers(stock, products, _sales_filter(start, end, category, keyword), limit)


def slow_sellers(spark, data_dir, start=None, end=None, category=None, keyword=None, limit=10) -> DataFrame:
    """Products with one to ten sale rows, one per distinct count first."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.slow_sellers(stock, products, _sales_filter(start, end, category, keyword), limit)


def sales_summary(spark, data_dir) -> DataFrame:
    """Units, revenue and selling days per product over all time."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.sales_summary(stock, products)


def category_analysis(spark, data_dir, category=None, keyword=None) -> DataFrame:
    """Joined product count, distinct products, revenue and units per category."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.category_analysis(stock, products, category, keyword)


def category_overview(spark, data_dir) -> DataFrame:
    """Number of categories, total revenue and mean revenue per category."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.category_overview(reports.category_analysis(stock, products))


def inventory_kpis(spark, data_dir) -> DataFrame:
    """Counts of products out of stock, low on stock and well stocked."""
    (products,) = _tables(spark, data_dir, "products")
    return reports.inventory_kpis(products)


def category_inventory_status(spark, data_dir) -> DataFrame:
    """Stock status counts per category."""
    (products,) = _tables(spark, data_dir, "products")
    return reports.category_inventory_status(products)


def stock_history_listing(spark, data_dir, start=None, end=None, category=None, keyword=None) -> DataFrame:
    """Stock movement rows with product names under the filters, newest first."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.stock_history_listing(stock, products, _sales_filter(start, end, category, keyword))


def price_history_listing(spark, data_dir, start=None, end=None, category=None, keyword=None) -> DataFrame:
    """Price rows with product names under the filters, newest first."""
    prices, products = _tables(spark, data_dir, "price_history", "products")
    return reports.price_history_listing(prices, products, _sales_filter(start, end, category, keyword))


def recent_prices(spark, data_dir, product_id=None, limit=20) -> DataFrame:
    """The newest price rows, named from the products or as 'Product <id>'."""
    prices, products = _tables(spark, data_dir, "price_history", "products")
    return reports.recent_prices(prices, products, product_id, limit)


def recent_stock_changes(spark, data_dir, limit=20) -> DataFrame:
    """The newest stock rows with any movement, with product names."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.recent_stock_changes(stock, products, limit)


def price_change_activity(spark, data_dir, start="2025-04-01", end="2025-04-30") -> DataFrame:
    """Price rows per product in a range with first and last date."""
    prices, products = _tables(spark, data_dir, "price_history", "products")
    return reports.price_change_activity(prices, products, start, end)


def stock_change_activity(spark, data_dir, start="2025-04-01", end="2025-04-30") -> DataFrame:
    """Movement rows, restocks and sales per product in a range."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.stock_change_activity(stock, products, start, end)


def sales_kpis(spark, data_dir, start=None, end=None, category=None, keyword=None) -> DataFrame:
    """Headline row: products, revenue, units, categories and a products-but-no-sales flag."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.sales_kpis(stock, products, _sales_filter(start, end, category, keyword))


def revenue_by_price_band(spark, data_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Revenue and units per category and price band."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return reports.revenue_by_price_band(stock, products, start, end)


def table_counts(spark, data_dir) -> DataFrame:
    """Row count of each relational table."""
    products, stock, prices = _tables(spark, data_dir, "products", "stock_history", "price_history")
    return quality.table_counts({"product": products, "stock_history": stock, "price_history": prices})


def price_history_profile(spark, data_dir, start="2025-03-01", end="2025-03-31", show_sample=True) -> DataFrame:
    """Profile of the price history in a range; five of its rows with product names are shown."""
    prices, products = _tables(spark, data_dir, "price_history", "products")
    if show_sample:
        quality.price_history_sample(prices, products, start, end).show(5, truncate=False)
    return quality.price_history_profile(prices, start, end)


def change_fingerprint(spark, data_dir) -> DataFrame:
    """MD5 fingerprint of product and stock table sizes and newest times, for refresh decisions."""
    products, stock = _tables(spark, data_dir, "products", "stock_history")
    return quality.change_fingerprint(products, stock)


def segment_features(spark, data_dir, category=None, keyword=None) -> DataFrame:
    """Priced products with units sold and standardized price and stock."""
    stock, products = _tables(spark, data_dir, "stock_history", "products")
    return segments.segment_features(stock, products, SalesFilter(category=category, keyword=keyword))


def price_segments(spark, data_dir, category=None, keyword=None) -> DataFrame:
    """Products clustered into low, middle and high price segments (k-means)."""
    features = segment_features(spark, data_dir, category, keyword)
    return segments.price_segments(features).select("product_id", "price", "stock_quantity", "units", "segment")


def segment_summary(spark, data_dir, category=None, keyword=None) -> DataFrame:
    """Named products, units and share of units per price segment."""
    return segments.segment_summary(segments.price_segments(segment_features(spark, data_dir, category, keyword)))


def dashboard_overview(spark, data_dir, start=SEASON_START, end=SEASON_END, category=None, keyword=None,
                       grain="month", top_n=10) -> DataFrame:
    """The dashboard's whole refresh for one filter choice, as one long table.

    Rows are ``(section, label, metric, value)``: headline KPIs, revenue per
    period and category, the revenue trend, best sellers, inventory status
    counts and price segments.  Every section is an aggregate, so the result
    stays small whatever the table sizes.  The movement table is read once: all
    sections start from the units sold per product and day, saved before.
    """
    movements, products = _tables(spark, data_dir, "stock_history", "products")
    sold = reports.sales_per_product_day(movements).select(
        "product_id", F.col("day").cast("timestamp_ntz").alias("date"), F.col("units").alias("stock_decreased"))
    stock = save_table(sold, table_of(data_dir, "units_per_day"))
    f = SalesFilter(start, end, category, keyword)

    def long(df: DataFrame, section: str, label, metrics: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                      for m in metrics]))
        return df.select(F.lit(section).alias("section"), label.cast("string").alias("label"), stacked.alias("m")) \
                 .select("section", "label", "m.metric", "m.value")

    kpis = reports.sales_kpis(stock, products, f)
    by_cat = reports.revenue_by_category_period(stock, products, grain, start, end)
    trend = reports.sales_trend(stock, products, grain if grain != "week" else "month", f)
    best = reports.best_sellers(stock, products, f, top_n)
    inventory = reports.inventory_kpis(products)
    features = segments.segment_features(stock, products, SalesFilter(category=category, keyword=keyword))
    seg = segments.segment_summary(segments.price_segments(features))
    parts = [
        long(kpis, "kpis", F.lit(None), ["total_products", "total_revenue", "total_sold", "n_categories"]),
        long(by_cat, "category_revenue", F.concat_ws(" / ", "period", F.coalesce("category", F.lit(""))),
             ["revenue"]),
        long(trend, "trend", F.col("period"), ["revenue"]),
        long(best, "best_sellers", F.col("product_id"), ["rank", "units"]),
        long(inventory, "inventory", F.lit(None), ["out_of_stock", "low_stock", "good_stock"]),
        long(seg, "segments", F.col("segment"), ["product_count", "units", "share_pct"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_history_rows(spark, data_dir) -> DataFrame:
    """Stock and price rows naming products missing from the product table, per table and product."""
    stock, prices, products = _tables(spark, data_dir, "stock_history", "price_history", "products")
    return quality.orphan_history_rows(stock, prices, products)


def revenue_at_sale_price(spark, data_dir) -> DataFrame:
    """Monthly revenue per category at the price of each sale's day, beside that at today's price."""
    return pricing.revenue_at_sale_price(*_tables(spark, data_dir, "stock_history", "price_history", "products"))
