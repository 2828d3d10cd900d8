"""Packed token matrices: best-fit-decreasing rows of fixed length, ready for a training loader.

Each task packs the documents it reads, in shards of bounded size, so no text
and no token crosses the network.  A segment tree over residual capacities
finds the fullest row that still takes a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .tokens import tokenizer

SHARD_TOKENS = 8_000_000

MATRIX = ("sequence_id long, n_tokens int, token_ids binary, position_ids binary, cumulative_lengths array<int>, "
          "doc_ids array<long>, pieces array<int>")


class CapacityTree:
    """Open rows by free capacity; finds the smallest capacity that is large enough."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (row, capacity) of the tightest row with ``least`` free places, or None."""
        node = least + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up, until a subtree to the right has rows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece numbers, each row's lengths adding up to ``capacity`` at most."""
    tree, rows = CapacityTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, free = tree.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > length:
            tree.put(row, free - length)
    return rows


def pack_matrix(docs: DataFrame, tokenizer_path: str, row_length: int = 4096, end_id: int = 1, pad_id: int = 0, id_type: str = "<u2") -> DataFrame:
    """Pack whole documents (doc_id, text) into rows of ``row_length`` token ids.

    ``end_id`` closes each document, so null and empty texts take one token.
    Longer documents are cut into pieces and nothing is lost.  Per row:
    ``token_ids`` (padded) and ``position_ids``, which start again at 0 with
    every piece and are 0 in the padding, both packed as ``id_type``;
    ``cumulative_lengths`` from 0 to n_tokens; and the pieces' documents and
    numbers.  Each input row is packed once, repeated ids included.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, context, sequence = tokenizer(tokenizer_path), TaskContext.get(), 0
        base = (context.partitionId() if context else 0) << 32

        def flush(pieces: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = best_fit_decreasing(np.fromiter((len(p[2]) for p in pieces), np.int64, len(pieces)), row_length)
            for first in range(0, len(rows), 500):
                out = []
                for row in rows[first:first + 500]:
                    parts = [pieces[i] for i in row]
                    ends = np.cumsum([0, *(len(p[2]) for p in parts)])
                    ids, positions = np.full(row_length, pad_id, id_type), np.zeros(row_length, id_type)
                    ids[:ends[-1]] = np.concatenate([p[2] for p in parts])
                    positions[:ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
                    out.append((base + sequence, int(ends[-1]), ids.tobytes(), positions.tobytes(), ends.tolist(), [p[0] for p in parts], [p[1] for p in parts]))
                    sequence += 1
                types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [x.split()[0] for x in MATRIX.split(", ")])

        pieces, size = [], 0
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1).to_pylist())):
                ids = np.append(np.frombuffer(data, "<u4"), end_id).astype(id_type)
                pieces += [(doc, n, ids[start:start + row_length]) for n, start in enumerate(range(0, len(ids), row_length))]
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield from flush(pieces)
                    pieces, size = [], 0
        if pieces:
            yield from flush(pieces)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, MATRIX)
