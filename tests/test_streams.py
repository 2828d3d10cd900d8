"""Streaming jobs end where a batch run over the whole input ends, however the input is split
and across a stop and restart."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.functions import labels
from shelfwise.operators import history
from shelfwise.sources import schemas
from shelfwise.streaming import polls


def land(src_file: str, folder, parts: int, first: int | None = None) -> list[str]:
    """Split a table (in its stored, arrival order) into numbered files under ``folder``."""
    table = pq.read_table(src_file)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    written = []
    for i in range(parts):
        if first is not None and i >= first:
            break
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        written.append(path)
    return written


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def obs_dir(sf001, tmp_path_factory):
    return str(tmp_path_factory.mktemp("landing"))


def test_daily_history_stream_with_restart(spark, sf001, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(f"{sf001}/observations.parquet", landing, 6, first=3)
    polls.stream_daily_history(spark, sf001, source_path=landing, max_files_per_trigger=1, work_dir=work)
    land(f"{sf001}/observations.parquet", landing, 6)
    out = polls.stream_daily_history(spark, sf001, source_path=landing, max_files_per_trigger=2, work_dir=work)
    expected = history.daily_history(spark.read.parquet(f"{sf001}/observations.parquet"))
    assert same(out, expected.select(*out.columns))


def test_daily_history_stream_logs_no_texts(spark, sf001, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(f"{sf001}/observations.parquet", landing, 40, first=1)
    polls.stream_daily_history(spark, sf001, source_path=landing, work_dir=work)
    assert not {"category", "name", "promotion", "description"} & set(spark.read.parquet(f"{work}/polls").columns)


def test_inventory_status_stream(spark, sf001, tmp_path):
    landing = str(tmp_path / "in")
    land(f"{sf001}/observations.parquet", landing, 4)
    out = polls.stream_inventory_status(spark, sf001, source_path=landing, max_files_per_trigger=1,
                                       work_dir=str(tmp_path / "work"))
    latest = history.latest_products(spark.read.parquet(f"{sf001}/observations.parquet"))
    expected = latest.select("product_id", "observed_at", "stock_quantity",
                             labels.stock_status(F.col("stock_quantity")).alias("status"))
    assert same(out, expected)


def test_inventory_status_changes_across_restarts(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")

    def arrive(*polls_seen):
        at = dt.datetime(2025, 5, 1, 8)
        rows = [(variant, at + dt.timedelta(hours=hour), seq, stock) for variant, hour, seq, stock in polls_seen]
        new = spark.createDataFrame(rows, "product_id string, observed_at timestamp_ntz, seq long, stock_quantity long")
        missing = [f for f in schemas.OBSERVATION if f.name not in new.columns]
        new.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]).write.mode("append").parquet(landing)
        out = polls.stream_inventory_status(spark, str(tmp_path), source_path=landing, work_dir=work)
        return {r.product_id: (r.stock_quantity, r.status) for r in out.collect()}

    good, low, gone = labels.GOOD_STOCK, labels.LOW_STOCK, labels.OUT_OF_STOCK
    assert arrive(("a", 1, 1, 90), ("a", 2, 2, 40), ("b", 1, 3, 0)) == {"a": (40, low), "b": (0, gone)}
    # A late poll changes nothing; a second copy of a poll counts with the larger level.
    assert arrive(("a", 0, 0, 0), ("b", 1, 3, 60)) == {"a": (40, low), "b": (60, good)}
    assert arrive(("a", 3, 9, 30), ("c", 1, 5, None)) == {"a": (30, low), "b": (60, good), "c": (None, good)}
    changes = {(r.product_id, r.previous_status, r.status) for r in polls.status_changes(spark, work).collect()}
    assert changes == {("a", None, low), ("b", None, gone), ("b", gone, good), ("c", None, good)}


# Documents made up for the test: a new version without history must take the old entries with it.
def _document(doc_id, variant, name, stock_history):
    return {"_id": doc_id, "id": variant, "name": name, "stock_quantity": "3", "price": "1000", "date": "2025-05-01",
            "stock_history": stock_history}
