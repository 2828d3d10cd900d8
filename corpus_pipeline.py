"""From raw documents to packed training sequences, in stages that each write a table the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import contamination, lines, near_duplicates, packing, repeats
from shelfwise.llm.common import stored
from shelfwise.llm.queries import END_ID, table, vocabulary_path


#: A training sequence: 4096 tokens from at most 64 documents, as many as a row's attention mask tells apart.
#: No mix of documents costs more attention than one that fills the sequence, so that cost has no limit of its own.
SEQUENCE = packing.Capacity(4096, documents=64)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject poor and depleted documents, and take common lines out of the others."""
    return lines.without_common_lines(docs, stored(lines.line_quality(docs), "verdicts"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first copy of passages that several documents share."""
    return repeats.without_repeats(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out what repeats a benchmark item."""
    return contamination.without_items(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all remaining text in training sequences."""
    return packing.pack(stored(packing.token_pieces(docs, vocabulary_path(), SEQUENCE.tokens, END_ID), "pieces"), SEQUENCE)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
