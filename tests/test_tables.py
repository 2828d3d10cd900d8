"""Table versions, schema checks and the raw-page archive."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import catalogue, history, migration
from shelfwise.sources import archive, schemas
from shelfwise.session import cluster_conf, output_path
from shelfwise.sources.tables import append_to_table, save_table, saved_table


def test_missing_table_is_created_and_checked(spark, sf001):
    rows = migration.ensure_table(spark, sf001, table="made_when_missing").collect()
    assert rows and all(r.ok for r in rows)
    assert [f.name for f in saved_table(spark, "made_when_missing").schema] == [f.name for f in schemas.WAREHOUSE]


def test_versions_never_overwrite_what_is_read(spark):
    save_table(spark.range(3), "versions")
    first = saved_table(spark, "versions")
    before = save_table(first.withColumn("id", F.col("id") + 10), "versions")
    assert sorted(r.id for r in save_table(saved_table(spark, "versions").limit(0), "versions").collect()) == []
    assert sorted(r.id for r in before.collect()) == [10, 11, 12] and saved_table(spark, "versions").count() == 0


def test_logs_keep_earlier_rows(spark):
    for _ in range(2):
        append_to_table(spark.range(2), "run_log")
    assert saved_table(spark, "run_log").count() == 4


def test_archive_keeps_bodies_byte_for_byte(spark, sf001, tmp_path):
    target = str(tmp_path / "archive")
    listed = catalogue.archive_pages(spark, sf001, target_dir=target)
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    back = archive.read_archive(spark, target)
    assert listed.count() == pages.count()
    archived = back.select("fetch_id", F.col("body").alias("archived"), "crawl_date", F.col("slug").alias("s"))
    joined = pages.join(archived, "fetch_id")
    assert joined.filter((F.col("body") != F.col("archived")) | (F.col("slug") != F.col("s"))).count() == 0
    assert joined.count() == pages.count()
    one = pages.first()
    found = archive.read_archive(spark, target, one.fetched_at.date(), one.slug).filter(F.col("page") == one.page)
    assert one.body in [r.body for r in found.collect()]


def test_daily_upsert_leaves_other_dates_alone(spark, tmp_path):
    day = [dt.date(2025, 5, n) for n in (1, 2, 3)]
    at = dt.datetime(2025, 5, 2, 9)
    spark.createDataFrame([(1, "a", day[0], 5, at), (2, "a", day[1], 7, at), (3, "b", day[1], None, at)],
                          "id long, product_id string, date date, stock_quantity long, created_at timestamp_ntz"
                          ).write.parquet(str(tmp_path / "stock_snapshot.parquet"))
    polls = spark.createDataFrame([("a", at, 1, 8), ("c", at + dt.timedelta(days=1), 2, 4)],
                                  "product_id string, observed_at timestamp_ntz, seq long, stock_quantity long")
    missing = [f for f in schemas.OBSERVATION if f.name not in polls.columns]
    polls.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]).write.parquet(
        str(tmp_path / "observations.parquet"))
    table = output_path(spark, str(tmp_path), "stock_snapshot")

    def run():
        out = history.upsert_daily(spark, str(tmp_path))
        assert sorted((r.product_id, r.date, r.stock_quantity, r.action) for r in out.collect()) == [
            ("a", day[0], 5, "kept"), ("a", day[1], 8, "updated"), ("b", day[1], None, "kept"), ("c", day[2], 4, "inserted")]
        stored = spark.read.parquet(table).select("product_id", "date", "stock_quantity").collect()
        assert {tuple(r) for r in stored} == {("a", day[0], 5), ("a", day[1], 8), ("b", day[1], None), ("c", day[2], 4)}
        return {d: set(glob.glob(f"{table.removeprefix('file:')}/date={d}/*.parquet")) for d in day}

    before, after = run(), run()
    assert before[day[0]] == after[day[0]] and before[day[1]] != after[day[1]]


def test_cluster_sizing():
    conf = cluster_conf(100 * 10**12, 8000)
    assert conf["spark.sql.shuffle.partitions"] == "100000"
    assert cluster_conf(10**9, 8)["spark.sql.shuffle.partitions"] == "16"


def test_archive_keeps_pages_of_earlier_runs(spark, tmp_path):
    target = str(tmp_path / "archive")
    page = lambda n: spark.createDataFrame([(n, "2025-05-01 10:00:00", "milk", n, f"body {n}")], "fetch_id long, t string, slug string, page int, body string").withColumn(
        "fetched_at", F.col("t").cast("timestamp_ntz"))
    for n in (1, 2, 2):
        archive.archive_pages(page(n), target)
    assert sorted(r["body"] for r in archive.read_archive(spark, target).collect()) == ["body 1", "body 2"]
