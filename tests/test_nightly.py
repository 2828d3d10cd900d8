"""The nightly load: observations folded into stored documents."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from shelfwise.operators import cleaning, nightly
from shelfwise.operators.history import daily_sales
from shelfwise.plans import catalogue, history
from shelfwise.sources.tables import read_table

STORED = """id string, name string, stock_quantity double, total_sold double, price double, original_price double,
            promotion string, description string, date date,
            sales_history array<struct<date:date,sold_in_date:double>>,
            stock_history array<struct<date:date,stock_increased:double,stock_decreased:double>>,
            price_history array<struct<date:date,price:double,original_price:double>>, last_counter double"""
OBSERVED = """product_id string, observed_at timestamp_ntz, seq bigint, received_at timestamp_ntz, category string,
              name string, price bigint, original_price bigint, stock_quantity bigint, total_sold bigint,
              promotion string, description string"""


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_new_days_are_appended_and_known_days_ignored(spark):
    first, second = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    stored = spark.createDataFrame([
        ("a", "old", 5.0, 10.0, 9.0, 9.0, "", "", first, [(first, 4.0)], [(first, 0.0, 0.0)], [(first, 9.0, 9.0)], 10.0),
        ("b", "kept", 1.0, 1.0, 1.0, 1.0, "", "", first, [(first, 1.0)], [], [], 1.0),
        ("c", "no history", 1.0, 1.0, 1.0, 1.0, "", "", first, [], [], [], None)], STORED)

    def poll(product, seq, day, hour, stock, sold):
        at = dt.datetime(2025, 5, day, hour)
        return (product, at, seq, at, "x", "it's", 8, 9, stock, sold, "", "")

    obs = spark.createDataFrame([
        poll("a", 1, 1, 23, 5, 99), poll("a", 2, 2, 8, 9, 13), poll("a", 3, 2, 9, 7, 15),
        poll("b", 4, 1, 8, 9, 50), poll("c", 5, 2, 8, 3, 6), poll("new", 6, 2, 8, 3, 6)], OBSERVED)
    docs = _by_id(nightly.fold_observations(stored, obs))
    assert docs["a"].sales_history == [(first, 4.0), (second, 5.0)]
    assert docs["a"].stock_history == [(first, 0.0, 0.0), (second, 0.0, 2.0)]
    assert (docs["a"].name, docs["a"].total_sold, docs["a"].last_counter) == ("it s", 15.0, 15.0)
    assert docs["b"].name == "kept" and docs["b"].sales_history == [(first, 1.0)]
    assert docs["c"].sales_history == [(second, 6.0)]
    assert docs["new"].sales_history == [(second, 0.0)]


def test_day_by_day_equals_all_at_once(spark, sf001, tmp_path):
    obs = read_table(spark, sf001, "observations")
    empty = cleaning.stored_documents(read_table(spark, sf001, "product_docs")).limit(0)
    at_once = _by_id(nightly.fold_observations(empty, obs))
    april = obs.filter("observed_at < '2025-05-01'")
    nightly.fold_observations(empty, april).write.parquet(f"{tmp_path}/april")
    in_turn = _by_id(nightly.fold_observations(spark.read.parquet(f"{tmp_path}/april"), obs))
    assert len(at_once) > 50 and in_turn == at_once


def test_second_run_changes_nothing(spark, sf001):
    once = _by_id(catalogue.crawl_to_warehouse(spark, sf001, "run_twice"))
    assert once and _by_id(catalogue.crawl_to_warehouse(spark, sf001, "run_twice")) == once


def test_two_crawls_of_a_day_in_any_order_equal_all_at_once(spark, sf001, tmp_path):
    morning = read_table(spark, sf001, "listing_pages").filter("hour(fetched_at) < 23")
    # A made-up second crawl half an hour later, with other stock levels and counters.
    later = morning.select((F.col("fetch_id") + 100_000).alias("fetch_id"), (F.col("crawl_id") + 1000).alias("crawl_id"), "slug", "page",
                           (F.col("fetched_at") + F.expr("interval 30 minutes")).alias("fetched_at"),
                           F.regexp_replace("body", r'(?<field>"(?:quantity|orderedCounter)": ?)(?=\d)', "${field}9").alias("body"))
    pages = morning.unionByName(later)
    first = (F.col("page") % 2 == 1) == (F.col("fetch_id") < 100_000)
    for name, part in {"all": pages, "first": pages.filter(first), "second": pages.filter(~first)}.items():
        part.write.parquet(f"{tmp_path}/{name}/listing_pages.parquet")
        for table in ("product_docs", "warehouse_products"):
            shutil.copy(f"{sf001}/{table}.parquet", f"{tmp_path}/{name}/{table}.parquet")
    at_once = _by_id(catalogue.crawl_to_warehouse(spark, f"{tmp_path}/all", "at_once"))
    assert any(e.stock_increased for r in at_once.values() for e in r.stock_history[-1:])
    catalogue.crawl_to_warehouse(spark, f"{tmp_path}/first", "in_turn")
    assert _by_id(catalogue.crawl_to_warehouse(spark, f"{tmp_path}/second", "in_turn")) == at_once


def test_forecast_is_as_good_as_the_plain_mean(spark, sf001):
    as_of = dt.date(2025, 5, 17)
    sales = daily_sales(read_table(spark, sf001, "observations")).collect()
    plan = history.reorder_plan(spark, sf001, as_of).collect()

    def sold(product, start, days):
        return sum(r.sold_in_date for r in sales
                   if r.product_id == product and 0 <= (r.date - start).days < days)

    def median(values):
        return sorted(values)[len(values) // 2]

    actual = {r.product_id: sold(r.product_id, as_of + dt.timedelta(1), 14) for r in plan}
    plain = median([abs(sold(p, as_of - dt.timedelta(27), 28) / 2 - a) for p, a in actual.items()])
    assert median([abs(r.forecast_units - actual[r.product_id]) for r in plan]) <= 1.2 * plain + 1
    assert all(r.order_units == max(0, -int(-r.forecast_units // 1) - r.stock) for r in plan)
