"""Archiving raw listing responses unchanged, filed by crawl date and category slug."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import has_files


def archive_pages(pages: DataFrame, target_dir: str) -> DataFrame:
    """Write every raw body as it came, partitioned by crawl date and slug; list the pages given.

    Pages archived by earlier runs stay, and a fetch id that is archived already
    is not written again, so a repeated run adds nothing.

    Bodies go to Parquet (a string column stores the text byte for byte)
    with fetch id and page, so a body is found by date, slug and page.
    """
    filed = pages.select("fetch_id", F.to_date("fetched_at").alias("crawl_date"), "slug", "page", "body")
    if has_files(pages.sparkSession, target_dir):
        filed = filed.join(pages.sparkSession.read.parquet(target_dir).select("fetch_id").distinct(), "fetch_id", "left_anti")
    (filed.hint("rebalance", "crawl_date", "slug").write.mode("append")
     .partitionBy("crawl_date", "slug").parquet(target_dir))
    return pages.select("fetch_id", F.to_date("fetched_at").alias("crawl_date"), "slug", "page",
                        F.char_length("body").cast("bigint").alias("body_chars"))


def read_archive(spark, target_dir: str, crawl_date=None, slug: str | None = None) -> DataFrame:
    """Archived bodies; the date and slug filters prune partitions."""
    df = spark.read.parquet(target_dir)
    if crawl_date is not None:
        df = df.filter(F.col("crawl_date") == F.lit(crawl_date).cast("date"))
    if slug is not None:
        df = df.filter(F.col("slug") == slug)
    return df
