"""Training-data jobs over a folder of tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import archive, clustering, contamination, exact_duplicates, language, lines, near_duplicates, packing, repeats, scoring, token_matrix
from .common import new_folder, stored

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The tokenizer file, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads as revisits, and list what reading the archives back gives."""
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("record"), "url", F.col("html").cast("binary").alias("payload"))
    files = stored(archive.write_archives(pages, new_folder(spark, "archives")), "archive-list")
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return (archive.read_archives(files, payloads=False).filter("problem is null")
            .select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", number(F.col("refers_to")).alias("refers_to"),
                    "target_uri"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens, and say where each piece stands."""
    capacity = packing.Capacity(4096)
    pieces = stored(packing.token_pieces(table(spark, data_dir, "documents"), vocabulary_path(), capacity.tokens, END_ID), "pieces")
    return packing.pack(pieces, capacity)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones; ``held_out`` marks the others."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(fold(F.col("doc_id"), 3) != 1))
    return language.identify_language(docs, model).select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict per document from its own statistics and the lines it shares with many others of its source."""
    out = lines.line_quality(table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words")


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 4096 token ids with segment lengths and position ids."""
    return token_matrix.pack_matrix(table(spark, data_dir, "documents"), vocabulary_path(), end_id=END_ID)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item, and the items found."""
    found = contamination.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = contamination.covered_words(F.col("spans"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), width=4, percent=80)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that stand earlier in the corpus."""
    return repeats.removal_report(table(spark, data_dir, "documents"), 100)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them, beside plain word frequencies."""
    return scoring.score_texts(table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) == 2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those whose texts agree but for white space, by a fresh index of all texts."""
    found = exact_duplicates.deduplicate(table(spark, data_dir, "documents"), f"text_digests_{uuid.uuid4().hex}")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters after five rounds of k-means over whole numbers."""
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return clustering.cluster_vectors(table(spark, data_dir, "embeddings"), start)
