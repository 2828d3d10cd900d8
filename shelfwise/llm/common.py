"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.session import scratch_path

#: ASCII white space, the only characters that separate words here; ``bytes.split()`` uses the same set.
SPACE = r"[\x20\x09-\x0D]"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Byte table that lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), LOWER.encode())


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone in the folder that the driver and all executors share."""
    return scratch_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    What follows starts from the files: it neither repeats the work above nor
    depends on executors that did it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def rewritten(docs: DataFrame, notes: DataFrame, edit: Callable[[str, object], str]) -> DataFrame:
    """``docs`` with ``text`` changed to ``edit(text, note)`` where ``notes`` (doc_id, note) has a note for the document.

    All columns stay; ``n_chars``, where there is such a column, is counted
    anew.  Texts without a note never leave the JVM; null texts stay null.
    """
    notes = notes.select("doc_id", F.col("note").alias("_note")).dropDuplicates(["doc_id"])
    columns = docs.columns

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if t is None else edit(t, n) for t, n in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist())]
            arrays = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:len(columns)])]
            yield pa.RecordBatch.from_arrays(arrays, columns)

    changed = docs.join(notes, "doc_id").select(*columns, "_note").mapInArrow(change, docs.schema)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.join(notes, "doc_id", "left_anti").select(*columns).unionByName(changed)
