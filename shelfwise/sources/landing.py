"""Readers for what lands before it becomes a table: raw response files and a document export.

* Raw listing responses, one JSON file per request, named
  ``<slug>_page<n>.json`` (optionally under ``crawl=<id>/`` folders), become
  rows shaped like the ``listing_pages`` table.
* A document-store export, one JSON document per line, becomes rows shaped
  like the ``product_docs`` table: scalar fields as their raw text and the
  three histories as JSON text, so the cleaning jobs see exactly what the
  store held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import json as J

_FILE_NAME = r"([^/]+)_page([0-9]+)\.json$"
_CRAWL_DIR = r"crawl=([0-9]+)/"


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed response file: slug and page from the file name, crawl from its folder."""
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"))
    crawl = F.regexp_extract("file", _CRAWL_DIR, 1)
    return files.select(
        # in order of arrival, so that a retry gets the larger id; the file's hash tells files of one millisecond apart
        (F.unix_millis("modified") * 1_000_000 + F.pmod(F.xxhash64("file"), F.lit(1_000_000))).alias("fetch_id"),
        F.when(crawl != "", crawl.cast("bigint")).alias("crawl_id"),
        F.regexp_extract("file", _FILE_NAME, 1).alias("slug"),
        F.regexp_extract("file", _FILE_NAME, 2).cast("int").alias("page"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
        "body")


def _raw_text(v: Column) -> Column:
    """A scalar's text as stored (strings unquoted, numbers as written); null when missing or null."""
    return (F.when(v.isNull() | J.is_json_null(v), F.lit(None))
            .when(J.is_string(v), F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def _oid(v: Column) -> Column:
    """``_id`` as a string, also when exported as ``{"$oid": "..."}``."""
    return F.coalesce(F.try_variant_get(v, "$['$oid']", "string"), _raw_text(v))


TEXT_FIELDS = ("id", "product_id", "name", "category", "stock_quantity", "total_sold", "price", "original_price",
               "promotion", "description", "date")
HISTORY_FIELDS = ("sales_history", "stock_history", "price_history")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A line-per-document JSON export as ``product_docs`` rows.

    Lines that hold no JSON object are in :func:`unreadable_documents`.
    """
    lines = spark.read.text(path).select(J.parse(F.col("value")).alias("d")).filter(J.is_object(F.col("d")))
    d = F.col("d")
    return lines.select(
        _oid(J.get(d, "$._id")).alias("_id"),
        *[_raw_text(J.get(d, f"$.{name}")).alias(name) for name in TEXT_FIELDS],
        *[F.when(J.get(d, f"$.{name}").isNull() | J.is_json_null(J.get(d, f"$.{name}")), F.lit(None))
          .otherwise(F.to_json(J.get(d, f"$.{name}"))).alias(name) for name in HISTORY_FIELDS])


def unreadable_documents(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine of a document export: file and text of each non-blank line that holds no JSON object."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return lines.filter((F.trim("line") != "") & ~F.coalesce(J.is_object(J.parse(F.col("line"))), F.lit(False)))
