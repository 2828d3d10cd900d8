"""Dashboard reports on hand-worked vectors: filters, labels, calendars, sellers, category counts."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.dates import period_label
from shelfwise.operators import filters, reports
from shelfwise.operators.filters import SalesFilter
from shelfwise.plans import dashboard

PRODUCT_COLS = ("product_id string, name string, category string, price bigint, stock_quantity bigint, "
                "promotion string, date timestamp_ntz")
STOCK_COLS = "id bigint, product_id string, date timestamp_ntz, stock_increased bigint, stock_decreased bigint"


def test_keyword_ignores_case_and_accents(spark):
    import unicodedata
    names = ["Cà Phê sữa", "CA PHE", unicodedata.normalize("NFD", "cà phê"), "cafe", None, "đá", "50%"]
    products = spark.createDataFrame([(str(i), n, "c", 1, 1, "", None) for i, n in enumerate(names)], PRODUCT_COLS)
    got = sorted(r.product_id for r in filters.search_products(products, "ca phe").collect())
    assert got == ["0", "1", "2"]
    assert [r.product_id for r in filters.search_products(products, "da").collect()] == ["5"]
    assert [r.product_id for r in filters.search_products(products, "%").collect()] == ["6"]


def test_bands_and_status(spark):
    prices = [31499, 31500, 75000, 75001, None]
    products = spark.createDataFrame([(str(p), "n", "c", p, 1, "", None) for p in prices], PRODUCT_COLS)
    got = [r.b for r in products.select(F.col("product_id"), filters.labels.price_band(F.col("price")).alias("b"))
           .collect()]
    assert got == ["low", "medium", "medium", "high", None]
    stocks = [0, -1, 1, 10, 11, 50, 51, None]
    prods = spark.createDataFrame([(str(i), "n", "c", 1, s, "", None) for i, s in enumerate(stocks)], PRODUCT_COLS)
    got = {r.product_id: r.status for r in filters.inventory_status(prods).collect()}
    assert [got[str(i)] for i in range(len(stocks))] == [
        "Hết hàng", "Sắp hết", "Sắp hết", "Sắp hết", "Tồn kho thấp", "Tồn kho thấp", "Tồn kho tốt", "Tồn kho tốt"]


def test_week_labels(spark):
    days = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 5),), (dt.date(2025, 12, 31),)], "d date")
    assert [r[0] for r in days.select(period_label(F.col("d"), "week")).collect()] == [
        "2025-W00", "2025-W01", "2025-W52"]


def test_trend_calendar_drops_partial_periods(spark):
    cal = [r.period for r in reports.trend_calendar(spark, "2025-09-05", "2025-11-15", "month").collect()]
    assert cal == ["2025-09", "2025-10"]
    assert reports.trend_calendar(spark, "2025-09-05", "2025-09-01", "day").count() == 0


def _shop(spark):
    products = spark.createDataFrame([
        ("a", "A", "x", 1000, 5, "", None), ("b", "B", "x", 2000, 5, "", None),
        ("c", "C", "y", 80000, 5, "", None), ("d", "D", None, None, 5, "", None)], PRODUCT_COLS)
    day = dt.datetime(2025, 9, 5)
    rows = [(1, "a", day, 0, 2), (2, "a", day, 0, 3), (3, "a", day, 0, 1), (4, "c", dt.datetime(2024, 1, 1), 0, 7),
            (5, "zz", day, 0, 9), (6, "b", day, 4, 0)]
    rows += [(10 + i, "d", day, 0, 1) for i in range(11)]
    return spark.createDataFrame(rows, STOCK_COLS), products


def test_best_and_slow_sellers(spark):
    stock, products = _shop(spark)
    f = SalesFilter(start="2025-01-01", end="2025-12-31")
    best = [(r.product_id, r.units, r.sold) for r in reports.best_sellers(stock, products, f).collect()]
    assert best == [("d", 11, True), ("a", 6, True), ("b", 0, False)]
    slow = [(r.product_id, r.sale_rows) for r in reports.slow_sellers(stock, products, f, limit=3).collect()]
    assert slow == [("a", 3)]


def test_category_analysis_counts_joined_rows(spark):
    stock, products = _shop(spark)
    got = {r.category: (r.product_count, r.distinct_products, r.revenue, r.units)
           for r in reports.category_analysis(stock, products).collect()}
    assert got == {"x": (4, 2, 6000, 6), "y": (1, 1, 560000, 7)}


def test_totals(spark):
    stock, products = _shop(spark)
    assert reports.total_revenue(stock, products).first()[0] == 6000 + 560000
    assert reports.total_revenue(stock, products, SalesFilter(band="low")).first()[0] == 6000
    assert reports.total_sold(stock, products).first()[0] == 6 + 7 + 11
    kpis = reports.sales_kpis(stock, products, SalesFilter(category="x")).first()
    assert (kpis.total_products, kpis.total_sold, kpis.n_categories, kpis.no_sales) == (2, 6, 2, False)


def test_trend_calendar_can_include_partial_periods(spark):
    cal = [r.period for r in reports.trend_calendar(spark, "2025-09-05", "2025-11-15", "month", True)
           .orderBy("period").collect()]
    assert cal == ["2025-09", "2025-10", "2025-11"]


def test_dashboard_refresh_agrees_with_its_parts(spark, sf001):
    rows = dashboard.dashboard_overview(spark, sf001).collect()
    sections = {r.section for r in rows}
    assert sections == {"kpis", "category_revenue", "trend", "best_sellers", "inventory", "segments"}
    kpis = {r.metric: r.value for r in rows if r.section == "kpis"}
    direct = dashboard.sales_kpis(spark, sf001, start="2025-03-01", end="2025-05-31").first()
    assert kpis["total_revenue"] == direct.total_revenue and kpis["total_sold"] == direct.total_sold
    by_category = sum(r.value for r in rows if r.section == "category_revenue")
    assert by_category == direct.total_revenue
    shares = [r.value for r in rows if r.section == "segments" and r.metric == "share_pct"]
    assert len(shares) == 3 and abs(sum(shares) - 100.0) < 1e-6


def test_category_and_band_filters(spark):
    products = spark.createDataFrame([("a", "A", "Sữa", 1000, 1, "", None), ("b", "B", "sua", 80000, 1, "", None),
                                      ("c", "C", None, None, 1, "", None)], PRODUCT_COLS)
    assert [r.product_id for r in filters.filter_category(products, "Sữa").collect()] == ["a"]
    assert filters.filter_category(products, "Tất cả").count() == 3
    assert [r.product_id for r in filters.filter_price_band(products, "high").collect()] == ["b"]
    assert filters.filter_price_band(products, "all").count() == 3
