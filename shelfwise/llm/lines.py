"""Quality rules on words and lines: a document's own statistics, and lines that many documents of a host share.

Menus, notices and other boilerplate stand on many pages of one host.  Each
line is hashed in normal form, the documents holding it are counted per host,
and lines above the limit are removed; a document left with too little is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .common import LOWER_BYTES, rewritten, stored

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
REPEAT_WINDOW = 8
_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_CONTINUATION = bytes(range(0x80, 0xC0))
_MIX = np.random.default_rng(8).integers(1 << 62, (1 << 63) - 1, REPEAT_WINDOW, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words))
    if len(number) > len(words) - 1:  # no word twice
        return 0
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(31)
    sums = np.zeros(n, np.uint64)
    for k in range(window):
        sums += ids[k:k + n] * _MIX[k]
    order = np.argsort(sums, kind="stable")
    same = sums[order][1:] == sums[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _line_hash(words: list[bytes]) -> int:
    """Signed 64-bit hash of a line with single spaces and A-Z lower-cased."""
    return xxhash.xxh3_64_intdigest(b" ".join(words).translate(LOWER_BYTES)) - (1 << 63)


def text_statistics(text: str | None) -> tuple[list[tuple[int, int]], tuple[int, int, int, int, int]]:
    """Lines with words as (hash of the normal form, number of words), and the five statistics of a text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    joined = b"".join(words)
    seen: set[bytes] = set()
    lines, twice = [], 0
    for line in data.split(b"\n"):
        if parts := line.split():
            twice += line in seen
            seen.add(line)
            lines.append((_line_hash(parts), len(parts)))
    return lines, (len(words), len(joined.translate(None, _CONTINUATION)), len(data.translate(None, _SYMBOLS)), twice, repeated_words(words))


def line_table(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: doc_id, host, statistics, its line hashes and words per line, and ``version``.

    ``version`` is the hash of all lines in normal form: documents that agree in
    it are copies of one text.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("host", pa.string()), *((x.split()[0], pa.int64()) for x in STATISTICS.split(", ")),
                        ("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32())), ("version", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, name, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                lines, numbers = text_statistics(text)
                hashes = [h for h, _ in lines]
                version = xxhash.xxh3_64_intdigest(np.array(hashes, np.int64).tobytes()) - (1 << 63)
                out.append((doc, name, *numbers, hashes, [n for _, n in lines], version))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(schema), schema.types)], schema=schema)

    return docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), "text").mapInArrow(
        measure, f"doc_id long, host string, {STATISTICS}, lines array<long>, line_words array<int>, version long")


def common_lines(table: DataFrame, most_documents: int) -> DataFrame:
    """Lines (host, line) that more than ``most_documents`` documents of a host hold.

    Copies of one text count as one document, so a much-copied page does not
    make its own lines boilerplate.  Both groupings combine
    before the shuffle, so a line on a third of all pages is no hot key.
    """
    held = table.select("host", "version", F.explode("lines").alias("line")).distinct()
    return held.groupBy("host", "line").count().filter(F.col("count") > most_documents).select("host", "line")


def line_quality(docs: DataFrame, host: str = "source", most_documents: int = 100, least_words: int = 20, least_kept_share: float = 0.3,
                 repeat_share: float = 0.3) -> DataFrame:
    """Verdict per document: statistics, base_failed, words in common lines, kept, and the common lines' hashes.

    base_failed: fewer than ``least_words`` words, or more than ``repeat_share``
    of them in repeated windows.  Depleted: without common lines fewer than
    ``least_words`` words or less than ``least_kept_share`` of them remain.  A document without
    common lines is never depleted.  Null and empty texts have no words and
    fail; a null host is a host of its own.  Repeated ids are judged together.
    """
    table = stored(line_table(docs, host), "lines")
    common = common_lines(table, most_documents)
    lines = table.select("doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x")).select("doc_id", "host", F.col("x.lines").alias("line"), F.col("x.line_words").alias("n"))
    removed = (lines.join(common, ["host", "line"]).groupBy("doc_id", "host")
               .agg(F.sum("n").alias("n_common_words"), F.collect_set("line").alias("common_lines")))
    out = table.drop("lines", "line_words", "version").join(removed, ["doc_id", "host"], "left")
    gone = F.coalesce("n_common_words", F.lit(0))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > round(100 * repeat_share) * F.col("n_words"))
    left = F.col("n_words") - gone
    depleted = (gone > 0) & ((left < least_words) | (left < least_kept_share * F.col("n_words")))
    return (out.withColumn("n_common_words", gone).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~depleted))


def _without_lines(text: str, common: list[int]) -> str:
    drop = set(common)
    return "\n".join(x for x in text.split("\n") if not (parts := x.encode("utf-8", "replace").split()) or _line_hash(parts) not in drop)


def without_common_lines(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The kept documents, with the lines they share with many others taken out of ``text``."""
    kept = docs.join(verdicts.filter("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)
    return rewritten(kept, verdicts.filter("kept and common_lines is not null").select("doc_id", F.col("common_lines").alias("note")), _without_lines)
