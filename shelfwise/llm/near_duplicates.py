"""Near-duplicate documents by circulant MinHash, with links confirmed on full shingle sets.

Two permutations give every signature coordinate: the first deals shingles to
places, the second, shifted by one place per coordinate, ranks them.  Bands of
coordinates propose candidates; in each bucket all members are compared with
one of them only, so a bucket of n documents gives n - 1 pairs.  Buckets that
are still in several groups afterwards are searched again by their rarest
shingles, which finds every remaining link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .common import LOWER_BYTES, stored
from .hashing import mixed, piece_hashes, prefix_sums

UNIVERSE = 1 << 20
ROWS = 8
BANDS = 64


def shingles(text: str | None, width: int) -> tuple[np.ndarray, int]:
    """Sorted distinct hashes of the text's ``width``-word shingles, and the hash of its whole word sequence.

    A-Z count as lower case.  Fewer words make one shingle; no words make none, and hash 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER_BYTES).split()
    if not words:
        return np.zeros(0, np.uint64), 0
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sums = prefix_sums(data)
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    k = min(width, len(ends))
    whole = int(piece_hashes(sums, np.array([0]), ends[-1:])[0])
    found = np.sort(piece_hashes(sums, starts[:len(ends) - k + 1], ends[k - 1:]))
    return found[np.r_[True, found[1:] != found[:-1]]], whole


@lru_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and all circular shifts of the second as rows of one array."""
    rng = np.random.default_rng(97)
    second = rng.permutation(UNIVERSE).astype(np.uint32)
    return rng.permutation(UNIVERSE), np.lib.stride_tricks.sliding_window_view(np.r_[second, second[:ROWS * BANDS]], ROWS * BANDS)


_WEIGHTS = np.random.default_rng(5).integers(0, 1 << 62, (BANDS, ROWS), dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band of the circulant MinHash signature of a non-empty set."""
    first, shifted = _permutations()
    places = first[(hashes & np.uint64(UNIVERSE - 1)).astype(np.int64)]
    signature = shifted[places[:256]].min(axis=0)
    for start in range(256, len(places), 256):
        np.minimum(signature, shifted[places[start:start + 256]].min(axis=0), out=signature)
    return mixed((signature.reshape(BANDS, ROWS).astype(np.uint64) * _WEIGHTS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, hash of the word sequence, and band keys of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wholes, keys, ends = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                hashes, whole = shingles(text, width)
                sizes.append(len(hashes))
                wholes.append(whole)
                if len(hashes):
                    keys.append(band_keys(hashes))
                ends.append(len(keys) * BANDS)
            bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(wholes, np.uint64).view(np.int64)), bands],
                                             ["doc_id", "n_shingles", "whole", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, n_shingles long, whole long, bands array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                if (text := text_a.as_py()) != last:
                    last, one = text, shingles(text, width)[0]
                other = shingles(text_b.as_py(), width)[0]
                joined = np.sort(np.concatenate([one, other]))
                shared = int((joined[1:] == joined[:-1]).sum())
                keep.append(shared > 0 and 100 * shared >= percent * (len(joined) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): node and the smallest node reachable from it.

    Alternates large-star and small-star steps: every node hangs its neighbours
    on the smallest one, which halves long chains each time, until nothing changes.
    """
    edges, mark = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
        sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = sides.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u")
        small = hung.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        edges = stored(small.distinct(), "edges")


def rare_shingle_pairs(unsettled: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of ``unsettled`` documents (doc_id, component) in different components that may be similar; no similar pair is missed.

    Two sets that overlap by ``percent`` share one of their rarest shingles, of
    which each set keeps the first (100 - percent) % and one more.  In every
    bucket the members outside its largest component meet the rest.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, component, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = shingles(text, width)[0].view(np.int64)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, doc)), pa.array(np.full(n, component)), pa.array(np.full(n, n)), pa.array(hashes)],
                                                 ["doc_id", "component", "n", "shingle"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(unsettled.join(texts, "doc_id").select("doc_id", "component", "text").mapInArrow(explode, "doc_id long, component long, n long, shingle long"), "shingles")
    common = rows.groupBy("shingle").count().filter("count > 1")
    # shingles of one document only come first in its order: they take places, but propose nothing
    shared = F.array_sort(F.collect_list(F.struct("count", "shingle")))
    first = (rows.join(common, "shingle").groupBy("doc_id", "component", "n").agg(shared.alias("shared"))
             .withColumn("alone", F.col("n") - F.size("shared"))
             .select("doc_id", "component", "n", "alone", F.posexplode("shared.shingle").alias("place", "shingle"))
             .withColumn("rest", F.col("n") - F.col("alone") - F.col("place"))  # from this shingle on
             .filter(100 * F.col("rest") >= percent * F.col("n")).drop("alone", "place"))
    first = stored(first, "rare")
    buckets = (first.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n_components")).filter("n_components > 1"))
    outside = first.join(buckets, "shingle").filter("component <> largest").select(
        "shingle", F.col("doc_id").alias("x"), F.col("component").alias("cx"), F.col("n").alias("nx"), F.col("rest").alias("rest_x"))
    # were this the first shingle that both share, the overlap could not exceed what follows in either
    near = (F.col("cx") != F.col("component")) & ((100 + percent) * F.least("rest", "rest_x") >= percent * (F.col("n") + F.col("nx")))
    return outside.join(first, "shingle").filter(near).select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id), one row per input
    row.  Null, empty and blank texts have no shingles and are linked with
    nothing.  Rows that repeat an id count as one document: a link of either
    joins both.
    """
    table = stored(sketch(docs, width), "sketch")
    classes = stored(table.filter("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first")), "classes")
    buckets = (table.join(classes.select(F.col("first").alias("doc_id"), "whole"), ["doc_id", "whole"], "left_semi")
               .select(F.explode("bands").alias("band"), "doc_id"))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last").drop("last")
    members = stored(buckets.join(hubs, "band"), "members")
    pairs = members.filter("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(confirmed(pairs, docs, width, percent), "links")
    groups = components(links)
    placed = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    unsettled = stored(placed.join(open_bands, "band", "left_semi").select("doc_id", "component").distinct(), "unsettled")
    if not unsettled.isEmpty():
        more = stored(confirmed(rare_shingle_pairs(unsettled, docs, width, percent), docs, width, percent), "links")
        if not more.isEmpty():
            groups = components(links.unionByName(more))
    named = (classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("whole", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    out = table.select("doc_id", "n_shingles", "whole").join(named, ["whole", "n_shingles"], "left")
    group = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept"))
