"""Daily histories from the poll feed: hand-worked vectors and order / split invariance."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.operators import history

COLS = ("product_id string, observed_at timestamp_ntz, seq bigint, received_at timestamp_ntz, category string, "
        "name string, price bigint, original_price bigint, stock_quantity bigint, total_sold bigint, "
        "promotion string, description string")


def poll(pid, day, hour, seq, counter, stock, price, category="c", received=None):
    at = dt.datetime(2025, 9, day, hour)
    return (pid, at, seq, received or at, category, "n", price, price + 500, stock, counter, "p", "")


# One variant, two days (the worked example of the daily-history rules).
EXAMPLE = [
    poll("v", 1, 8, 1, 100, 50, 30000),
    poll("v", 1, 12, 2, 104, 46, 30000),
    poll("v", 1, 18, 3, 103, 60, 28000),
    poll("v", 2, 8, 4, 110, 40, 28000),
    poll("v", 2, 18, 5, 112, 38, 31500),
]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_worked_example(spark):
    obs = spark.createDataFrame(EXAMPLE, COLS)
    got = rows(history.daily_history(obs), ["date", "total_sold", "sold_in_date", "stock_quantity",
                                            "stock_increased", "stock_decreased", "price"])
    assert got == [(dt.date(2025, 9, 1), 103, 4, 60, 14, 4, 28000),
                   (dt.date(2025, 9, 2), 112, 9, 38, 0, 2, 31500)]


def test_carry_overnight_counts_the_overnight_fall(spark):
    obs = spark.createDataFrame(EXAMPLE, COLS)
    got = rows(history.daily_stock_movements(obs, carry_overnight=True), ["date", "stock_decreased"])
    assert got == [(dt.date(2025, 9, 1), 4), (dt.date(2025, 9, 2), 22)]


def test_repeated_and_shuffled_polls_change_nothing(spark):
    base = history.daily_history(spark.createDataFrame(EXAMPLE, COLS))
    noisy = list(EXAMPLE) + [EXAMPLE[1], EXAMPLE[3]]
    random.Random(7).shuffle(noisy)
    again = history.daily_history(spark.createDataFrame(noisy, COLS).repartition(3))
    assert sorted(base.collect()) == sorted(again.collect())


def test_copy_missing_a_field_is_completed_from_the_other(spark):
    # Made-up repeated delivery: the second copy lost its category.
    a = poll("v", 1, 8, 1, 100, 50, 30000, category="milk")
    b = poll("v", 1, 8, 1, 100, 50, 30000, category=None, received=dt.datetime(2025, 9, 2))
    latest = history.latest_products(spark.createDataFrame([b, a], COLS)).collect()
    assert [(r.product_id, r.category) for r in latest] == [("v", "milk")]


def test_the_last_poll_is_found_by_time_then_seq(spark):
    # Made-up polls a microsecond apart; the last one came twice, once without its name.
    top = 2**63 - 1
    moment = lambda micros, seq, name, stock: ("v", dt.datetime(2025, 9, 1, 8, 0, 0, micros), seq, None, "c", name, 1, None, stock, 1, "p", None)
    polls = [moment(0, top, "earlier", 1), moment(1, -top - 1, "first", 2), moment(1, top - 1, "almost", 3), moment(1, top, "last", 4),
             moment(1, top, None, 4)]
    obs = spark.createDataFrame(polls, COLS)
    as_struct = obs.withColumn("seq", F.struct("seq", F.lit(1).alias("position")))
    for feed in (obs, as_struct):
        for found in (history.latest_products(feed), history.product_documents(feed)):
            assert [(r.name, r.stock_quantity, r.price, r.original_price, r.description) for r in found.collect()] == [("last", 4, 1, None, None)]


def test_polls_are_never_sorted_with_their_texts(spark):
    obs = spark.createDataFrame(EXAMPLE, COLS)
    for job in (history.latest_products, history.product_documents):
        plan = job(obs)._jdf.queryExecution().executedPlan().toString()
        over_polls = [line for line in plan.splitlines() if "Aggregate(" in line and "partial_" in line and "observed_at#" in line]
        assert any("description#" in line for line in over_polls)
        assert all("HashAggregate(" in line for line in over_polls if "description#" in line)


def test_counter_reset_is_a_new_baseline(spark):
    polls = [poll("v", 1, 1, 1, 500, 1, 1), poll("v", 1, 2, 2, 10, 1, 1), poll("v", 1, 3, 3, 15, 1, 1)]
    got = rows(history.daily_sales(spark.createDataFrame(polls, COLS)), ["sold_in_date"])
    assert got == [(5,)]


def test_hour_buckets_match_a_single_chain(spark, sf001):
    """Bucketed differences equal differences over each variant's whole ordered chain."""
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    polls = history.merge_repeated_polls(obs, [])
    from pyspark.sql import Window
    w = Window.partitionBy("product_id").orderBy("observed_at", "seq")
    step = F.greatest(F.col("total_sold") - F.lag("total_sold").over(w), F.lit(0))
    brute = (polls.withColumn("s", step).groupBy("product_id", F.to_date("observed_at").alias("date"))
             .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("sold_in_date")))
    mine = history.daily_sales(obs).select("product_id", "date", "sold_in_date")
    assert mine.exceptAll(brute).count() == 0 and brute.exceptAll(mine).count() == 0


def test_product_documents_explode_back_to_the_daily_tables(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    docs = history.product_documents(obs)
    sales = docs.select("product_id", F.explode("sales_history").alias("e")).select("product_id", "e.*")
    assert sales.exceptAll(history.daily_sales(obs)).count() == 0
    assert history.daily_sales(obs).exceptAll(sales).count() == 0


def test_backfill_range(spark):
    obs = spark.createDataFrame(EXAMPLE, COLS)
    assert history.backfill_dates(obs, "2025-05-01", "2025-05-07").count() == 7
    assert history.backfill_dates(obs, "2025-05-07", "2025-05-01").count() == 0


def test_bucket_width_does_not_change_results(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    hourly = history.daily_history(obs)
    for minutes in (1, 15, 1440):
        other = history.daily_history(obs, bucket_minutes=minutes)
        assert hourly.exceptAll(other).count() == 0 and other.exceptAll(hourly).count() == 0


def test_poll_price_changes_do_not_depend_on_bucket_width(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    hourly = history.poll_price_changes(obs)
    for minutes in (1, 1440):
        other = history.poll_price_changes(obs, bucket_minutes=minutes)
        assert hourly.exceptAll(other).count() == 0 and other.exceptAll(hourly).count() == 0


def test_polls_of_a_bucket_are_held_once(spark):
    plan = history._bucketed_chain(spark.createDataFrame(EXAMPLE, COLS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


def test_the_window_over_a_variant_holds_a_row_per_day(spark):
    plan = history.daily_history(spark.createDataFrame(EXAMPLE, COLS))._jdf.queryExecution().executedPlan().toString()
    over_variant = [line for line in plan.splitlines() if "Window [" in line and "], [date#" in line]
    assert len(over_variant) == 1 and "hour" not in over_variant[0]
