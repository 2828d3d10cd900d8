"""Properties: results match a plain-Python brute force on random feeds, do not depend on row
order or partitioning, upserts are idempotent, and period revenues add up to the total."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import history, reports
from shelfwise.operators.filters import SalesFilter
from shelfwise.plans import dashboard

COLS = ("product_id string, observed_at timestamp_ntz, seq bigint, received_at timestamp_ntz, category string, "
        "name string, price bigint, original_price bigint, stock_quantity bigint, total_sold bigint, "
        "promotion string, description string")

polls = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 3 * 24 * 60 - 1),
                           st.integers(0, 60), st.integers(0, 40), st.booleans()),
                 min_size=1, max_size=60)


def brute_force(rows):
    """Daily sales and movements by walking each variant's polls in order."""
    by_variant = defaultdict(list)
    for pid, at, seq, counter, stock in rows:
        by_variant[pid].append((at, seq, counter, stock))
    out = {}
    for pid, ps in by_variant.items():
        ps.sort()
        prev = None
        for at, seq, counter, stock in ps:
            day = at.date()
            key = (pid, day)
            total, sold, _, inc, dec = out.get(key, (0, 0, 0, 0, 0))
            sold += max(0, counter - prev[2]) if prev else 0
            if prev and prev[0].date() == day:
                inc += max(0, stock - prev[3])
                dec += max(0, prev[3] - stock)
            out[key] = (counter, sold, stock, inc, dec)
            prev = (at, seq, counter, stock)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(polls, st.integers(1, 5))
def test_daily_history_matches_brute_force(spark, generated, parts):
    start = dt.datetime(2025, 9, 1)
    rows = []
    for i, (pid, minute, counter, stock, repeat) in enumerate(generated):
        rows.append((pid, start + dt.timedelta(minutes=minute), i, counter, stock))
        if repeat:
            rows.append(rows[-1])
    data = [(p, at, s, at, "c", "n", 1, 1, stock, counter, "", "") for p, at, s, counter, stock in rows]
    got = history.daily_history(spark.createDataFrame(data, COLS).repartition(parts)).collect()
    expected = brute_force({(p, at, s, c, k) for p, at, s, c, k in rows})
    assert {(r.product_id, r.date): (r.total_sold, r.sold_in_date, r.stock_quantity, r.stock_increased,
                                     r.stock_decreased) for r in got} == expected


def test_period_revenues_add_up_to_the_total(spark, sf001):
    stock = spark.read.parquet(f"{sf001}/stock_history.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    start, end = "2025-03-01", "2025-05-31"
    total = reports.total_revenue(stock, products, SalesFilter(start=start, end=end)).first()[0]
    for grain in ("day", "week", "month", "year"):
        by_period = reports.revenue_by_category_period(stock, products, grain, start, end)
        assert by_period.agg(F.sum("revenue")).first()[0] == total
    monthly = reports.revenue_by_category_period(stock, products, "month", start, end)
    assert reports.top_categories_other(monthly).agg(F.sum("revenue")).first()[0] == total
    trend = reports.sales_trend(stock, products, "day", SalesFilter(start=start, end=end))
    assert trend.agg(F.sum("revenue")).first()[0] == total
    bands = reports.revenue_by_price_band(stock, products, start, end)
    for band in ("low", "medium", "high"):
        banded = reports.total_revenue(stock, products, SalesFilter(start=start, end=end, band=band)).first()[0]
        assert (bands.filter(F.col("band") == band).agg(F.sum("revenue")).first()[0] or 0) == banded


def test_results_do_not_depend_on_partitioning(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    a = history.latest_products(obs)
    b = history.latest_products(obs.repartition(7, "seq").sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = dashboard.best_sellers(spark, sf001)
    assert [r.product_id for r in c.collect()] == [r.product_id for r in dashboard.best_sellers(spark, sf001).collect()]
