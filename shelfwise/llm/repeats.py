"""Repeated passages: every byte inside a 100-byte string that stands earlier in the corpus.

A suffix array of the whole corpus is sampled: of every 100 bytes in a row, the
24-byte string with the smallest hash is an anchor.  Equal strings have equal
anchors, so suffixes are compared within buckets of equal anchors only.
Anchors whose whole surroundings repeat are settled by hashes.  For the others,
at the edges of repeated passages, a bucket's suffixes are sorted, their common
prefixes measured, and the intervals of the resulting tree split by what stands
to the left: each part is a repeat with all its occurrences, and all but the
first are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .common import rewritten, stored
from .hashing import mixed, piece_hashes, prefix_sums

ANCHOR = 24
_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of a text, and the hashes of the anchor strings; each ``length`` bytes in a row hold one."""
    n = len(data) - ANCHOR + 1
    hashes = piece_hashes(sums, slice(0, n), slice(ANCHOR, None))
    least, width, want = (hashes & ~_LOW) | np.arange(n, dtype=np.uint64), 1, length - ANCHOR + 1
    while width < want:  # sliding minimum by doubling; of equal ones the first
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & _LOW).astype(np.int64)
    places = places[np.r_[True, places[1:] != places[:-1]]]
    return places, hashes[places]


def _first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """True where any key differs from the row before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _copies(anchor: np.ndarray, around: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the first row of each (anchor, around), and of the rows that copy an earlier text; a repeated row is neither."""
    key = anchor ^ mixed(around)
    order = np.argsort(key, kind="stable")
    new = _first_of_runs(key[order])
    alone = new & np.r_[new[1:], True]
    single, order = order[alone], order[~alone]  # most rows have no copy and need no further sorting
    order = order[np.lexsort((place[order], doc[order], around[order], anchor[order]))]
    if not len(order):
        return single, order
    first = _first_of_runs(anchor[order], around[order])
    return np.r_[single, order[first]], order[~first & _first_of_runs(doc[order], place[order])]


def _sample(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Anchors of all texts, packed by bucket.

    Of anchors repeated within a batch with all their surroundings only the
    first goes to the anchor's bucket.  The others are known copies: they have
    no anchor any more and are spread by document, so a passage that a large
    part of all documents share fills no bucket.
    """
    schema = pa.schema([("bucket", pa.int32()), ("anchor", pa.binary()), ("around", pa.binary()), ("doc", pa.binary()), ("place", pa.binary()), ("size", pa.binary())])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                if len(data) >= length:
                    sums = prefix_sums(data)
                    places, hashes = anchors(data, sums, length)
                    low, high = np.maximum(places - (length - ANCHOR), 0), np.minimum(places + length, len(data))
                    around = piece_hashes(sums, low, high) + (places - low).astype(np.uint64)
                    found.append((hashes, around, np.full(len(places), doc), places, np.full(len(places), len(data))))
            if not found:
                continue
            anchor, around, doc, place, size = (np.concatenate(c) for c in zip(*found))
            first, copies = _copies(anchor, around, doc, place)
            place, size = place.astype(np.uint32), size.astype(np.uint32)
            yield pack(anchor[first] % np.uint64(buckets), [c[first] for c in (anchor, around, doc, place, size)])
            if len(copies):
                none = np.zeros(0, np.uint64)
                yield pack(doc[copies] % buckets, [none, none, *(c[copies] for c in (doc, place, size))])

    def pack(target: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(target, kind="stable")
        target, columns = target[order].astype(np.int32), [c[order] if len(c) else c for c in columns]
        starts = np.flatnonzero(_first_of_runs(target))
        ends = np.r_[starts[1:], len(target)]
        return pa.RecordBatch.from_arrays([pa.array(target[starts]), *(pa.array([c[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for c in columns)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(sample, "bucket int, anchor binary, around binary, doc binary, place binary, size binary")


def _settle(length: int):
    """For one bucket: removals where all surroundings repeat, and the anchors that need a closer look (end is null)."""
    kinds = {"anchor": np.uint64, "around": np.uint64, "doc": np.int64, "place": np.uint32, "size": np.uint32}

    def columns(table: pa.Table) -> Iterator[np.ndarray]:
        return (np.frombuffer(b"".join(table.column(n).to_pylist()), t) for n, t in kinds.items())

    def removals(doc: np.ndarray, place: np.ndarray, size: np.ndarray) -> pa.Table:
        place = place.astype(np.int64)
        return pa.table({"doc_id": doc, "start": np.maximum(place - (length - ANCHOR), 0), "end": np.minimum(place + length, size.astype(np.int64))})

    def settle(table: pa.Table) -> pa.Table:
        known = pc.equal(pc.binary_length(table.column("anchor")), 0)
        copies = removals(*list(columns(table.filter(known)))[2:])
        return pa.concat_tables([copies, compare(*columns(table.filter(pc.invert(known))))])

    def compare(anchor: np.ndarray, around: np.ndarray, doc: np.ndarray, place: np.ndarray, size: np.ndarray) -> pa.Table:
        order = np.argsort(anchor, kind="stable")  # most anchors are unique and leave here
        new = _first_of_runs(anchor[order])
        order = order[~(new & np.r_[new[1:], True])]
        order = order[np.lexsort((place[order], doc[order], around[order], anchor[order]))]
        anchor, around, doc, place, size = (c[order] for c in (anchor, around, doc, place.astype(np.int64), size.astype(np.int64)))
        if not len(anchor):
            return pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int64()), "end": pa.array([], pa.int64())})
        first = _first_of_runs(anchor, around)
        group = np.cumsum(_first_of_runs(anchor)) - 1
        edge = first & (np.bincount(group, weights=first)[group] > 1)
        copy = ~first & ~((doc == np.roll(doc, 1)) & (place == np.roll(place, 1)))  # a repeated row is no earlier text
        keep = edge | copy
        start = np.where(edge, place, np.maximum(place - (length - ANCHOR), 0))[keep]
        end = np.minimum(place + length, size)[keep]
        return pa.table({"doc_id": doc[keep], "start": start, "end": pa.array(end, mask=edge[keep])})

    return settle


def _contexts(both: DataFrame, length: int) -> DataFrame:
    """The bytes around each anchor: ``both`` has doc_id, text and the anchors' places."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "replace")
                for place in places:
                    rows.append((data[place:place + ANCHOR], doc, place, data[max(0, place - length + ANCHOR):place], data[place:place + length]))
                    if len(rows) >= 50_000:
                        yield pack(rows)
                        rows = []
            if rows:
                yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "doc_id", "place", "before", "after"])

    return both.select("doc_id", "text", "places").mapInArrow(cut, "anchor binary, doc_id long, place long, before binary, after binary")


def repeats_at_anchors(doc: np.ndarray, place: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that lie in a later occurrence of a repeat, and the range [start, end) to remove around each.

    ``after`` are suffixes from an anchor on, ``before`` the bytes to its left.
    A place given twice, from a repeated row, counts once.
    """
    order = np.lexsort((place, doc))  # earlier text first
    order = order[_first_of_runs(doc[order], place[order])]
    doc, place = doc[order], place[order]
    before, after = [before[i] for i in order], [after[i] for i in order]
    n, left = len(doc), length - ANCHOR
    suffix = np.array(sorted(range(n), key=after.__getitem__))  # the suffix array
    text = np.frombuffer(b"".join(x.ljust(length, b"\0") for x in after), np.uint8).reshape(n, length)[suffix]
    sizes = np.fromiter(map(len, after), np.int64, n)[suffix]
    common = np.zeros(n, np.int64)  # common prefix with the suffix before, within both texts
    differs = text[1:] != text[:-1]
    common[1:] = np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1), length), np.minimum(sizes[1:], sizes[:-1]))
    longest = np.maximum(common, np.r_[common[1:], 0])
    sums = prefix_sums(b"".join(x.rjust(left, b"\0") for x in before))
    room = np.fromiter(map(len, before), np.int64, n)
    low, high = np.full(n, length), np.full(n, -1)
    for s in range(left + 1):  # repeats that begin s bytes before the anchor: intervals of depth length - s, split by s bytes to the left
        interval = np.cumsum(common < length - s)
        rows = suffix[(longest >= length - s)]
        interval = interval[longest >= length - s]
        fits = room[rows] >= s
        rows, interval = rows[fits], interval[fits]
        if len(rows) < 2:
            continue
        ends = (rows + 1) * left
        same = piece_hashes(sums, ends - s, ends) if s else np.zeros(len(rows), np.uint64)
        by = np.lexsort((rows, same, interval))
        rows = rows[by]
        later = rows[~_first_of_runs(interval[by], same[by])]
        low[later] = np.minimum(low[later], s)
        high[later] = s
    hit = high >= 0
    return doc[hit], place[hit] - high[hit], place[hit] + length - low[hit]


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges (doc_id, start, end) that stand in ``length``-byte strings found earlier: in a smaller doc_id, or before in the same text.

    Ranges may overlap.  Null texts and texts under ``length`` bytes have none.
    doc_id names a document: rows that repeat an id with the same text are the
    same text once, and do not remove each other.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    settled = stored(_sample(docs, length, buckets).groupBy("bucket").applyInArrow(_settle(length), "doc_id long, start long, end long"), "settled")
    edges = settled.filter("end is null").groupBy("doc_id").agg(F.collect_set("start").alias("places"))

    def compare(table: pa.Table) -> pa.Table:
        found = repeats_at_anchors(table.column("doc_id").to_numpy(), table.column("place").to_numpy(), table.column("before").to_pylist(), table.column("after").to_pylist(), length)
        return pa.table(dict(zip(("doc_id", "start", "end"), found)))

    contexts = _contexts(docs.join(edges, "doc_id"), length).withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets))).drop("anchor")
    closer = contexts.groupBy("bucket").applyInArrow(compare, "doc_id long, start long, end long")
    return settled.filter("end is not null").unionByName(closer)


def with_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``repeat_spans``: the ranges of :func:`repeated_spans`, or null."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeat_spans"))
    return docs.join(spans, "doc_id", "left")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal ranges covered by ``spans``."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_ranges(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """What is left of ``data``."""
    edges = [0, *(x for r in ranges for x in r), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def removal_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (maximal removed ranges) and kept_sha256 of the remaining bytes."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, ranges = (text or "").encode("utf-8", "replace"), merged(spans)
                rows.append((len(data), sum(b - a for a, b in ranges), len(ranges), hashlib.sha256(without_ranges(data, ranges)).hexdigest()))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string() if i == 3 else pa.int64()) for i, c in enumerate(columns))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(docs, length).select("doc_id", "text", "repeat_spans").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _without_repeats(text: str, spans: list[dict]) -> str:
    return without_ranges(text.encode("utf-8", "replace"), merged(spans)).decode("utf-8", "ignore")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without passages that stand earlier in the corpus.

    A character cut in half at the edge of a passage goes with it.  Documents
    of which nothing but white space is left are dropped, texts that were blank before too.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("note"))
    return rewritten(docs, stored(spans, "repeats"), _without_repeats).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
