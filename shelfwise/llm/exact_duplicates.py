"""Exact duplicates of texts, found through a persistent index of their digests.

The index is a catalog table with one row per distinct text, bucketed and
sorted by digest.  A new batch is reduced to one row per digest, anti-joined
with the index bucket by bucket (the index itself is never shuffled), and what
is new is appended.  So a corpus can grow by batches, and each is compared
with all before it without reading their texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import SPACE, stored


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars (code points of the text as it is) and digest: SHA-256 of the text without its ASCII white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.length(text).alias("n_chars"), F.unhex(F.sha2(F.regexp_replace(text, f"{SPACE}+", "").cast("binary"), 256)).alias("digest"))


def create_index(spark: SparkSession, index: str, id_type: str, buckets: int) -> None:
    """An empty index as catalog table ``index``, unless there is one; the catalog remembers its buckets."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {index} (digest BINARY, doc_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")


def deduplicate(docs: DataFrame, index: str, buckets: int | None = None) -> DataFrame:
    """Compare a batch (doc_id, text) with itself and with all earlier batches, and add its new texts to the index.

    Texts are equal when they agree without ASCII white space; null counts as
    empty.  Of equal texts the one indexed by an earlier batch stays, else the
    longest as written, else that with the smallest doc_id.  Returns doc_id,
    keep_id (the document that stays), group_size (rows of this batch with the
    text), kept, and digest, one row per row of ``docs``; rows that repeat a
    doc_id and its text share a verdict, and other columns are ignored.  Running
    a batch again changes neither the index nor the result.

    A new index gets ``buckets`` buckets, by default as many as the session's
    shuffle partitions; choose them so that a bucket of all digests to come
    (about 50 bytes each) fits a task.
    """
    spark = docs.sparkSession
    create_index(spark, index, docs.schema["doc_id"].dataType.simpleString(), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = stored(text_digests(docs), "digests")
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id"))
    # Written out, or the optimizer would move the anti-join below the grouping, and all copies of a text into one task.
    groups = stored(rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", "best.doc_id").write.insertInto(index)
    # Written out, so that the last join shuffles both sides and can split a digest that very many rows share.
    settled = stored(groups.select("digest", "group_size").join(spark.table(index).hint("merge").withColumnRenamed("doc_id", "keep_id"), "digest"), "settled")
    return rows.join(settled, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
