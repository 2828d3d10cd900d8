"""Streaming jobs over the poll feed: daily histories, inventory status and the daily snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import labels
from shelfwise.functions.dates import ntz_literal
from shelfwise.operators import history
from shelfwise.sources import schemas
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming.common import (
    BatchLog, PartitionedTable, bucket_of, run_until_caught_up, state_dir, stream_source,
)

DEFAULT_NOW = "2025-06-01 00:00:00"


DAILY_HISTORY = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("total_sold", T.LongType()), T.StructField("sold_in_date", T.LongType()),
    T.StructField("stock_quantity", T.LongType()), T.StructField("stock_increased", T.LongType()),
    T.StructField("stock_decreased", T.LongType()), T.StructField("price", T.LongType()),
    T.StructField("original_price", T.LongType())])


#: What the daily histories need of a poll.
HISTORY_FIELDS = ("product_id", "observed_at", "seq", "received_at", "price", "original_price", "stock_quantity", "total_sold")


def stream_daily_history(spark: SparkSession, data_dir: str, source_path: str | None = None,
                         max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Keep per-variant daily sales, stock movements and prices current as polls arrive.

    Each micro-batch appends its polls, without their texts, to a poll log
    partitioned by day, then recomputes, for the variants it touched, only the days from the earliest
    day it touched on.  The counter baseline before that day comes from the
    stored history (its last ``total_sold``), so late rows land in their
    place.  The history is partitioned by date and a batch replaces only the
    date partitions it changed; untouched days are neither read nor written.
    """
    src = source_path or table_path(data_dir, "observations")
    work = work_dir or state_dir(spark, "daily_history", src)
    log_schema = T.StructType([schemas.OBSERVATION[c] for c in HISTORY_FIELDS] + [T.StructField("day", T.DateType())])
    polls_log = BatchLog(spark, f"{work}/polls", log_schema, partition_by="day")
    result = PartitionedTable(spark, f"{work}/daily_history", DAILY_HISTORY, "date")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        polls_log.append(batch.select(*HISTORY_FIELDS, F.to_date("observed_at").alias("day")), batch_id)
        starts = batch.groupBy("product_id").agg(F.min(F.to_date("observed_at")).alias("d0")).persist()
        earliest = starts.agg(F.min("d0")).first()[0]
        if earliest is None:
            starts.unpersist()
            return
        polls = (polls_log.read().filter(F.col("day") >= F.lit(earliest))
                 .join(starts, "product_id").filter(F.col("day") >= F.col("d0")).drop("day", "d0"))
        current = result.current(batch_id)
        before = current.join(starts, "product_id").filter(F.col("date") < F.col("d0"))
        baseline = before.groupBy("product_id").agg(F.max_by("total_sold", "date").alias("prev_counter"))
        fresh = history.daily_history(polls, baseline=baseline)
        touched = fresh.select("date").distinct()
        # Rows of the touched dates that this batch does not recompute stay as they are.
        kept = (current.filter(F.col("date") >= F.lit(earliest)).join(touched, "date", "left_semi")
                .join(starts, "product_id", "left")
                .filter(F.col("d0").isNull() | (F.col("date") < F.col("d0"))).drop("d0"))
        result.replace(kept.unionByName(fresh), touched, batch_id)
        starts.unpersist()

    stream = stream_source(spark, src, schemas.OBSERVATION, max_files_per_trigger)
    run_until_caught_up(stream, f"{work}/checkpoint", on_batch)
    return result.current()


STATUS_TABLE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("last", T.StructType([
        T.StructField("observed_at", T.TimestampNTZType()), T.StructField("seq", T.LongType()),
        T.StructField("stock_quantity", T.LongType())])),
    T.StructField("bucket", T.IntegerType())])
STATUS_CHANGE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("stock_quantity", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("previous_status", T.StringType())])


def status_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every status change the inventory stream of ``work_dir`` has seen, one row per variant and batch."""
    return BatchLog(spark, f"{work_dir}/changes", STATUS_CHANGE).read()


def stream_inventory_status(spark: SparkSession, data_dir: str, source_path: str | None = None,
                            max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Current stock status per variant from the poll stream; status changes go to a change log.

    A batch is first reduced to the newest poll of each variant, on the map
    side too, so a variant with very many polls is no burden.  That poll then
    replaces the stored one if it is newer; arrival order and late rows do not
    matter, and of two copies of one poll the larger level counts.
    """
    src = source_path or table_path(data_dir, "observations")
    work = work_dir or state_dir(spark, "inventory_status", src)
    current = PartitionedTable(spark, f"{work}/current", STATUS_TABLE, "bucket")
    changes = BatchLog(spark, f"{work}/changes", STATUS_CHANGE)
    status = labels.stock_status(F.col("last.stock_quantity"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.groupBy("product_id")
                  .agg(F.max(F.struct("observed_at", "seq", "stock_quantity")).alias("polled"))
                  .withColumn("bucket", bucket_of("product_id"))).persist()
        touched = newest.select("bucket").distinct()
        stored = (current.current(batch_id).join(touched, "bucket", "left_semi")
                  .select("product_id", "bucket", F.col("last").alias("stored")))
        # Structs compare by time, then number, then level; a missing side loses.
        merged = (stored.join(newest, ["product_id", "bucket"], "full")
                  .withColumn("last", F.greatest("stored", "polled")))
        previous = F.when(F.col("stored").isNotNull(), labels.stock_status(F.col("stored.stock_quantity")))
        changed = merged.select("product_id", "last.observed_at", "last.stock_quantity", status.alias("status"),
                                previous.alias("previous_status"))
        changes.append(changed.filter(~F.col("status").eqNullSafe(F.col("previous_status"))), batch_id)
        current.replace(merged, touched, batch_id)
        newest.unpersist()

    stream = stream_source(spark, src, schemas.OBSERVATION, max_files_per_trigger)
    run_until_caught_up(stream, f"{work}/checkpoint", on_batch)
    return current.current().select("product_id", "last.observed_at", "last.stock_quantity", status.alias("status"))


SNAPSHOT_STATE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("stock_quantity", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("k", T.StructType([T.StructField("observed_at", T.TimestampNTZType()),
                                     T.StructField("seq", T.LongType())]))])


def stream_snapshot_upsert(spark: SparkSession, data_dir: str, source_path: str | None = None,
                           now=DEFAULT_NOW, max_files_per_trigger: int | None = None,
                           work_dir: str | None = None) -> DataFrame:
    """Keep the daily stock snapshot current from the poll stream.

    The stored table keeps, per variant and day, the order key of the poll
    that set the level, so a later poll of the day wins whatever the arrival
    order; rows from the starting snapshot have no key and any poll replaces
    them.  The table is partitioned by date: the first batch seeds it from the
    starting snapshot, later batches replace only the dates they touch.
    """
    src = source_path or table_path(data_dir, "observations")
    work = work_dir or state_dir(spark, "snapshot_upsert", src)
    table = PartitionedTable(spark, f"{work}/stock_snapshot", SNAPSHOT_STATE, "date")
    stamp = ntz_literal(now)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        key = F.struct("observed_at", "seq")
        upd = (batch.groupBy("product_id", F.to_date("observed_at").alias("date"))
               .agg(F.max(key).alias("nk"),
                    F.max_by("stock_quantity", F.struct("observed_at", "seq", "stock_quantity")).alias("ns")))
        if batch_id == 0:
            base = read_table(spark, data_dir, "stock_snapshot").select(
                "product_id", "date", "stock_quantity", "created_at",
                F.lit(None).cast(SNAPSHOT_STATE["k"].dataType).alias("k"))
        else:
            base = table.current(batch_id).join(upd.select("date").distinct(), "date", "left_semi")
        j = base.join(upd, ["product_id", "date"], "full")
        newer = F.col("nk").isNotNull() & (F.col("k").isNull() | (F.col("nk") > F.col("k")))
        same = F.col("nk").isNotNull() & (F.col("nk") == F.col("k"))
        merged = j.select(
            "product_id", "date",
            F.when(newer, F.col("ns")).when(same, F.greatest("stock_quantity", "ns"))
            .otherwise(F.col("stock_quantity")).alias("stock_quantity"),
            F.when(newer | same, stamp).otherwise(F.col("created_at")).alias("created_at"),
            F.when(newer, F.col("nk")).otherwise(F.col("k")).alias("k"))
        table.replace(merged, merged.select("date"), batch_id)

    stream = stream_source(spark, src, schemas.OBSERVATION, max_files_per_trigger)
    run_until_caught_up(stream, f"{work}/checkpoint", on_batch)
    if table.touched.batches().isEmpty():
        return read_table(spark, data_dir, "stock_snapshot").select("product_id", "date", "stock_quantity",
                                                                   "created_at")
    return table.current().select("product_id", "date", "stock_quantity", "created_at")
