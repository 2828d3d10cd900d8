"""Reading the catalogue's tables and writing output tables.

Input tables are Parquet datasets named ``<folder>/<table>.parquet``.  Outputs are
catalog tables.  Writes never replace the data they read: a merged table is a new
catalog table, and a view of the output's name is then pointed at it, so readers
of the old version keep working and a failed job leaves it in place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import scratch_path

# The relational, nested and raw tables the jobs read.
TABLES = (
    "category_urls", "category_pages", "listing_pages", "observations",
    "product_docs", "products", "stock_history", "price_history",
    "stock_snapshot", "warehouse_products",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 64,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a relational table over JDBC; with a numeric ``partition_column`` the scan is split
    into ``partitions`` parallel range queries instead of one connection reading everything."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
               properties: dict[str, str] | None = None) -> None:
    """Bulk insert over JDBC, one batched connection per partition."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)


def table_of(data_dir: str, name: str) -> str:
    """Catalog name of an output table; outputs of different input folders never mix."""
    return f"shelfwise_{hashlib.md5(data_dir.rstrip('/').encode('utf-8')).hexdigest()[:10]}_{name}"


def saved_table(spark: SparkSession, name: str) -> DataFrame | None:
    """What the catalog has under ``name``, or None if it was never written."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def _create(df: DataFrame, name: str) -> None:
    """A new catalog table whose files lie in a folder of their own, shared by all machines."""
    df.write.option("path", scratch_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex}")).saveAsTable(name)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table and let the view ``name`` show it from then on.

    The view changes only after the write succeeded, so a job that dies half
    way never exposes partial data, and ``df`` may read what ``name`` shows now.
    """
    version = f"{name}_{uuid.uuid4().hex}"
    _create(df, version)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return df.sparkSession.table(version)


def append_to_table(df: DataFrame, name: str) -> None:
    """Add rows to a table that keeps all earlier ones, such as a run log."""
    if df.sparkSession.catalog.tableExists(name):
        df.write.insertInto(name)
    else:
        _create(df, name)


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder or file with something in it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(place) and fs.getContentSummary(place).getLength() > 0
