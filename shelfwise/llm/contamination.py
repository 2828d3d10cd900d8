"""Benchmark decontamination with an FM-index per shard of training text.

Documents are gathered into shards of bounded size.  A shard's words are
indexed by a Burrows-Wheeler transform in a wavelet matrix; all test phrases
are searched backwards at once, their occurrences located through sampled
suffix positions, and the words they cover merged into removal spans.  Only
runs of words that occur in some phrase can hold a phrase, so only these are
indexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .common import rewritten, stored

WINDOW = 10
SHARD_BYTES = 24 << 20
BLOCK_WORDS = 1_000_000
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # after lower-casing A-Z
_WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SAMPLE = 8
_LOCATE_ROWS = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """Words of letters a-z, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS_ONLY).split()


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; ``ranks`` are non-negative."""
    n, step = len(ranks), 1
    while True:
        keys = ranks.astype(np.int64) * (int(ranks.max()) + 2)
        keys[:n - step] += ranks[step:] + 1
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
        step *= 2
        if ranks[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Backward search over runs of word numbers; 0 separates runs and stands first and last."""

    def __init__(self, words: np.ndarray):
        gaps = words == 0
        ranks = words.astype(np.int64) + int(gaps.sum())
        ranks[gaps] = np.arange(gaps.sum())  # every separator is a symbol of its own, so no match crosses one
        order = suffix_order(ranks)
        last = words[order - 1]  # the symbol before each suffix
        self.levels = int(words.max()).bit_length()
        self.first = np.r_[0, np.cumsum(np.bincount(words, minlength=(1 << self.levels)))]
        self.bits, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (last >> level) & 1
            self.zeros.append(np.r_[0, np.cumsum(bit == 0)].astype(np.int32))
            self.bits.append(bit.astype(bool))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        sampled = (np.arange(len(words)) % _SAMPLE == 0) | np.r_[True, gaps[:-1]]
        self.marked = sampled[order]
        self.places = np.cumsum(self.marked) - 1
        self.samples = order[self.marked]

    def _rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transform."""
        low, high = np.zeros_like(upto), upto
        for k, zeros in enumerate(self.zeros):
            one = (symbol >> (self.levels - 1 - k)) & 1 == 1
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
            high = np.where(one, zeros[-1] + high - zeros[high], zeros[high])
        return high - low

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for bits, zeros in zip(self.bits, self.zeros):
            one = bits[at]
            symbol = symbol * 2 + one
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of all phrases (rows padded on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.marked), np.int64)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > step) & (low < high))
            symbol = phrases[live, lengths[live] - 1 - step]
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            start = self.first[symbol]
            low[live], high[live] = start + self._rank(symbol, low[live]), start + self._rank(symbol, high[live])
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps back to the nearest sampled one."""
        at, steps = at.copy(), np.zeros(len(at), np.int64)
        while len(live := np.flatnonzero(~self.marked[at])):
            symbol = self._symbol(at[live])
            at[live] = self.first[symbol] + self._rank(symbol, at[live])
            steps[live] += 1
        return self.samples[self.places[at]] + steps


def phrase_block(items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> dict:
    """Numbered words and distinct windows of some items, and which items hold each window."""
    numbers: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item, words in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
        for start in range(max(1, len(ids) - window + 1)):
            holders.setdefault(tuple(ids[start:start + window]), set()).add(item)
    phrases = np.zeros((len(holders), window), np.int64)
    for row, phrase in enumerate(holders):
        phrases[row, :len(phrase)] = phrase
    lengths = np.fromiter(map(len, holders), np.int64, len(holders))
    return {"numbers": numbers, "phrases": phrases, "lengths": lengths, "items": [sorted(x) for x in holders.values()]}


def search_shard(texts: list[list[bytes]], block: dict) -> tuple[list[list[tuple[int, int]]], list[set[str]]]:
    """For each document of a shard: merged word ranges [start, end) covered by phrases, and the items found."""
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    found: list[set[str]] = [set() for _ in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    total = int(sizes.sum()) + len(texts) + 1
    words, docs, places = np.zeros(total, np.int64), np.zeros(total, np.int64), np.zeros(total, np.int64)
    at = 1
    for i, text in enumerate(texts):
        words[at:at + len(text)] = np.fromiter(map(block["numbers"].get, text, repeat(0)), np.int64, len(text))
        docs[at:at + len(text)] = i
        places[at:at + len(text)] = np.arange(len(text))
        at += len(text) + 1
    # runs of known words that are long enough for the shortest phrase, each with one separator after it
    edges = np.flatnonzero(np.diff((words > 0).astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    long = ends - starts >= block["lengths"].min(initial=WINDOW)
    if not long.any():
        return spans, found
    mark = np.zeros(total + 1, np.int64)
    mark[starts[long]] += 1
    mark[ends[long] + 1] -= 1
    keep = np.cumsum(mark[:-1]) > 0
    keep[0] = True
    words, docs, places = words[keep], docs[keep], places[keep]
    index = FMIndex(words)
    low, high = index.search(block["phrases"], block["lengths"])
    hit = np.flatnonzero(high > low)
    cover = np.zeros(len(words) + 1, np.int64)
    counts = high[hit] - low[hit]
    upto = np.cumsum(counts)
    for first in range(0, int(upto[-1]) if len(hit) else 0, _LOCATE_ROWS):  # occurrences in slices of bounded size
        row = np.arange(first, min(first + _LOCATE_ROWS, int(upto[-1])))
        which = np.searchsorted(upto, row, side="right")
        start = index.locate(low[hit[which]] + row - (upto[which] - counts[which]))
        np.add.at(cover, start, 1)
        np.add.at(cover, start + block["lengths"][hit[which]], -1)
        for pair in np.unique(docs[start] * len(hit) + which):
            found[pair // len(hit)].update(block["items"][hit[pair % len(hit)]])
    covered = np.r_[False, np.cumsum(cover[:-1]) > 0, False]
    edges = np.flatnonzero(np.diff(covered.astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2]):
        spans[docs[start]].append((int(places[start]), int(places[end - 1]) + 1))
    return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(items: DataFrame) -> Iterator[dict]:
    """Phrase blocks of bounded size; a longer benchmark makes more blocks, not larger ones."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        if row["item"] is not None and (words := words_of(row["text"])):
            block.append((row["item"], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield phrase_block(block)
            block, size = [], 0
    if block:
        yield phrase_block(block)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark phrases in every document: doc_id, n_words, spans, items.

    A phrase is any ten consecutive words of an item, or a shorter item whole.
    ``spans`` are merged word ranges (start, end) covered by phrases, ``items``
    the sorted ids found.  Null and empty texts have no words; items without id
    or words are never found.  ``docs`` may repeat ids: each row is searched by
    itself.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = {"doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(), "spans": span, "items": pa.list_(pa.string())}
    ddl = {"doc_id": "long", "text": "string", "n_words": "long", "spans": "array<struct<start: long, end: long>>", "items": "array<string>"}
    blocks = list(map(docs.sparkSession.sparkContext.broadcast, _blocks(items))) or [None]
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for number, shared in enumerate(blocks):
        names = [n for n in kinds if n != "text" or number < len(blocks) - 1]

        def search(batches: Iterator[pa.RecordBatch], shared=shared, names=names) -> Iterator[pa.RecordBatch]:
            def flush(rows: list[dict]) -> pa.RecordBatch:
                texts = [words_of(r["text"]) for r in rows]
                spans, found = search_shard(texts, shared.value) if shared else ([[]] * len(rows), [set()] * len(rows))
                for r, words, s, f in zip(rows, texts, spans, found):
                    before = [(x["start"], x["end"]) for x in r.get("spans") or []]
                    r |= {"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in _merged(before + s)], "items": sorted(f.union(r.get("items") or []))}
                return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds[n]) for n in names], names)

            rows, size = [], 0
            for batch in batches:
                for row in batch.to_pylist():
                    rows.append(row)
                    size += len(row["text"] or "") + 50
                    if size >= SHARD_BYTES:
                        yield flush(rows)
                        rows, size = [], 0
            if rows:
                yield flush(rows)

        out = out.mapInArrow(search, ", ".join(f"{n} {ddl[n]}" for n in names))
    return out


def covered_words(spans: Column) -> Column:
    """Number of words in merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _without_spans(text: str, spans: list[dict]) -> str:
    """A text without the given word ranges; what stood around each meets at a space."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in WORD.finditer(data.translate(_WORDS_ONLY))]
    out, at = [], 0
    for span in spans:
        out.append(data[at:places[span["start"]][0]].rstrip(b" "))
        at = places[span["end"] - 1][1]
    return b" ".join([*out, data[at:].lstrip(b" ")]).decode("utf-8")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the words that repeat benchmark items; documents left without any word are dropped."""
    found = stored(find_items(docs, items).filter(F.size("spans") > 0).select("doc_id", F.col("spans").alias("note"), (F.col("n_words") == covered_words(F.col("spans"))).alias("all")), "benchmark-hits")
    rest = docs.join(found.filter("all").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    return rewritten(rest, found.filter("not all"), _without_spans)
