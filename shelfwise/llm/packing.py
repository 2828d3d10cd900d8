"""Vector best-fit packing of documents into training sequences.

Every piece of text needs tokens, one document place and attention cost (the
square of its length), and all three follow from its length.  So the packing is
planned on the number of pieces per length, a table that no input makes longer,
and whole ranges of equal pieces are dealt to ranges of equal sequences.  The
plan is then applied to all pieces in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .common import stored
from .tokens import tokenizer

SALTS = 64


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most: tokens, documents, and the sum of squared piece lengths."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.float64)


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int, end_id: int) -> DataFrame:
    """Whole texts as token pieces: doc_id, piece, start, length, ids_crc32.

    Each text's ids are followed by ``end_id``, so null and empty texts give
    one token.  Only texts longer than ``longest`` are cut, every ``longest``
    tokens, and nothing is lost.  ``ids_crc32`` covers the packed ids.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[start:start + 4 * longest]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, columns)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], capacity: Capacity, by: str = "norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> dict[str, np.ndarray]:
    """Deal pieces, longest first, to the sequences that fit best.

    ``counts``: pieces per length.  Among open sequences in which a piece fits
    under every capacity, ``by`` picks the one whose weighted residual is
    smallest afterwards ("norm") or has the largest weighted dot-product with
    the piece's needs ("dot").  Capacities count as shares of the whole.
    Returns arrays: pieces ``rank`` to ``rank + n`` of a ``length`` go to
    sequences ``sequence`` to ``sequence + n``, at ``offset``.
    """
    full, weight = capacity.vector(), np.array(weights)
    # open sequences in groups with equal residuals: residual vector, first sequence, number of them
    residual, first, number = np.zeros((1024, 3)), np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    used, sequences, plan = 0, 0, []
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length ** 2], np.float64), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens fits in no sequence")
        while left:
            after = residual[:used] - need
            fits = np.flatnonzero((after >= 0).all(axis=1) & (number[:used] > 0))
            if len(fits):
                score = -((after[fits] / full) ** 2 @ weight) if by == "norm" else (residual[fits] / full) @ (weight * need / full)
                group = int(fits[np.argmax(score)])
                n = min(left, int(number[group]))
                start, rest = int(first[group]), residual[group] - need
                first[group] += n
                number[group] -= n
            else:
                each = int(min(full[0] // length, full[1], full[2] // length ** 2))
                n = -(-left // each)  # as many sequences as these pieces need by themselves
                n, start, rest = min(n, left), sequences, full - need
                sequences += n
            plan.append((length, rank, n, start, int(full[0] - rest[0]) - length))
            rank, left = rank + n, left - n
            if rest[0] < 1 or rest[1] < 1 or rest[2] < 1:
                continue  # nothing more fits
            if used == len(first):
                alive = number > 0
                residual, first, number = residual[alive], first[alive], number[alive]
                used = len(first)
                residual, first, number = np.vstack([residual, np.zeros((used + 1024, 3))]), np.r_[first, np.zeros(used + 1024, np.int64)], np.r_[number, np.zeros(used + 1024, np.int64)]
            residual[used], first[used], number[used] = rest, start, n
            used += 1
    columns = np.array(plan, np.int64).reshape(-1, 5)
    order = np.lexsort((columns[:, 1], columns[:, 0]))
    return dict(zip(("length", "rank", "n", "sequence", "offset"), columns[order].T))


def pack(pieces: DataFrame, capacity: Capacity, by: str = "norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, and any other columns).

    Sequences are gapless from offset 0, and no piece is left out.  Pieces of equal length
    are numbered within salted groups, whose sizes give the groups' first
    numbers; so a length that a third of all pieces share is no hot key.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    sizes = salted.groupBy("length", "_salt").count().orderBy("length", "_salt").collect()  # at most SALTS rows per length
    counts: dict[int, int] = {}
    before: dict[int, int] = {}
    for row in sizes:
        before[row["length"] * SALTS + row["_salt"]] = counts.get(row["length"], 0)
        counts[row["length"]] = counts.get(row["length"], 0) + row["count"]
    plan = plan_packing(counts, capacity, by, weights)
    keys = np.array(sorted(before), np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast((plan, keys, np.array([before[k] for k in keys.tolist()], np.int64)))
    numbered = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")).cast("long") - 1)

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, keys, firsts = shared.value
        most = int(plan["rank"].max(initial=0)) + 1
        starts = plan["length"] * most + plan["rank"]
        for batch in batches:
            length, salt, rank = (batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("length", "_salt", "_rank"))
            rank = rank + firsts[np.searchsorted(keys, length * SALTS + salt)]
            row = np.searchsorted(starts, length * most + np.minimum(rank, most - 1), side="right") - 1
            arrays = [*(batch.column(n) for n in names), pa.array(plan["sequence"][row] + rank - plan["rank"][row]), pa.array(plan["offset"][row])]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "sequence_id", "offset"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{types}, sequence_id long, offset long")
