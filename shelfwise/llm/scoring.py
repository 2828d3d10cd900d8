"""Language-model scores of whole texts, from word counts of the corpus and context mixing for new words.

Documents are kept as word numbers in shards of bounded size.  Only the shards'
word lists and the hashes of their word pairs are shuffled, packed by bucket, and
come back with counts over all training texts.  A known word is predicted by how
often each group of training texts uses it and by how often it follows the word
before, a new one bit by bit from its letters.  Along a text the weight of the
pairs is learnt anew, and over all of it the groups' models are weighted by how
well each has predicted it, so the score adapts to the text at hand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from . import mixing, word_pairs
from .common import LOWER_BYTES, stored
from .hashing import piece_hashes, prefix_sums

END = b" "  # stands for the end of a text; no word holds a space
SHARD_BYTES = 16 << 20
MOST_GROUPS = 7
_PARTS, _PART_TOKENS = 16, 1 << 18
_SCALE = 64  # log10 probabilities are passed on as half-precision floats of this unit, which reach to words of millions of letters


def _planes(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Unsigned numbers, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T).tobytes()


def _numbers(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _shards(docs: DataFrame, groups: int, buckets: int) -> DataFrame:
    """Shards of texts as word numbers (bucket is null), and their word lists by bucket with counts per training group."""
    names = ["shard", "bucket", "docs", "held", "sizes", "lengths", "tokens", "hashes", "places", "words", "counts"]
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 9]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, made = TaskContext.get(), 0
        base = (context.partitionId() if context else 0) << 24

        def flush() -> pa.RecordBatch:
            nonlocal made
            shard, made = base + made, made + 1
            tokens, sizes = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
            group = np.repeat(np.array(teaches), sizes)
            counts = np.bincount(tokens[group >= 0].astype(np.int64) * groups + group[group >= 0], minlength=len(known) * groups).reshape(-1, groups)
            words = list(known)
            data = b"\n".join(words) + b"\n"
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            hashes = piece_hashes(prefix_sums(data), np.r_[0, ends[:-1]], ends)
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            rows = [(shard, None, np.array(ids, "<i8").tobytes(), np.array(held, "u1").tobytes(), _planes(sizes), _planes(np.array(lengths)), _planes(tokens),
                     (hashes >> np.uint64(32)).astype("<u4").tobytes(), None, None, None)]
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.r_[True, bucket[order][1:] != bucket[order][:-1]])
            for chosen in np.split(order, starts[1:]):
                rows.append((shard, int(bucket[chosen[0]]), *[None] * 6, _planes(chosen), b"\n".join([words[i] for i in chosen.tolist()]), _planes(counts[chosen].ravel())))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        known: dict[bytes, int] = {}
        ids, held, lengths, teaches, parts, size = [], [], [], [], [], 0
        for batch in batches:
            for doc, text, out, group in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "held_out", "_group"))):
                data = (text or "").encode("utf-8", "replace")
                words = data.translate(LOWER_BYTES).split()
                words.append(END)
                for word in set(words).difference(known):
                    known[word] = len(known)
                parts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                ids.append(doc)
                held.append(out)
                lengths.append(len(data))
                teaches.append(-1 if out else group)
                size += len(text or "") + 50
                if size >= SHARD_BYTES:
                    yield flush()
                    known, ids, held, lengths, teaches, parts, size = {}, [], [], [], [], [], 0
        if ids:
            yield flush()

    return docs.mapInArrow(number, ", ".join(f"{n} {t}" for n, t in zip(names, ["long", "int", *["binary"] * 9])))


def _merge(groups: int):
    """One bucket's words over all shards: distinct words, their counts, and where each shard has them."""
    def merge(table: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        rows = [np.fromiter((known.setdefault(w, len(known)) for w in words.split(b"\n")), np.int64) for words in table.column("words").to_pylist()]
        counts = np.zeros((len(known), groups), np.int64)
        for row, data in zip(rows, table.column("counts").to_pylist()):
            counts[row] += _numbers(data).reshape(-1, groups)
        total = counts.sum(axis=1)
        return pa.table({
            "words": pa.array([b"\n".join(known)], pa.binary()), "counts": pa.array([_planes(counts.ravel())], pa.binary()),
            "shards": pa.array([table.column("shard").to_pylist()], pa.list_(pa.int64())), "places": pa.array([table.column("places").to_pylist()], pa.list_(pa.binary())),
            "rows": pa.array([[_planes(r) for r in rows]], pa.list_(pa.binary())), "distinct": pa.array([int((total > 0).sum())], pa.int64()),
            "sums": pa.array([counts.sum(axis=0).tolist()], pa.list_(pa.int64())), "once": pa.array([(counts == 1).sum(axis=0).tolist()], pa.list_(pa.int64()))})

    return merge


def _pair_lists(shards: DataFrame, buckets: int, bits: int) -> DataFrame:
    """Each shard's word pairs by bucket: steps between their sorted keys, and uses in training texts."""
    names = ["shard", "bucket", "pairs", "uses"]
    bounds = np.array([(b << bits) // buckets for b in range(1, buckets)], np.uint64)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                teaches = np.repeat(np.frombuffer(row["held"], "u1") == 0, _numbers(row["sizes"]))
                # The lowest bit tells a use in training.
                keys = np.sort(word_pairs.pair_keys(_numbers(row["tokens"]), np.frombuffer(row["hashes"], "<u4"), bits) << np.uint64(1) | teaches)
                firsts = np.flatnonzero(np.r_[True, keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1)])
                uses, keys = np.add.reduceat(keys & np.uint64(1), firsts), keys[firsts] >> np.uint64(1)
                cuts = np.searchsorted(keys, bounds)
                parts = [(row["shard"], b, _planes(np.diff(k, prepend=np.uint64(0)), "<u8"), _planes(u)) for b, (k, u) in enumerate(zip(np.split(keys, cuts), np.split(uses, cuts))) if len(k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), [pa.int64(), pa.int32(), pa.binary(), pa.binary()])], names)

    return shards.select("shard", "held", "sizes", "tokens", "hashes").mapInArrow(gather, "shard long, bucket int, pairs binary, uses binary")


def _add_pairs(table: pa.Table) -> pa.Table:
    """Uses in training of one bucket's word pairs, added up over all shards, for each shard in its own order."""
    parts = [np.cumsum(_numbers(x, "<u8"), dtype=np.uint64) for x in table.column("pairs").to_pylist()]
    known, row = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(row, np.concatenate([_numbers(x) for x in table.column("uses").to_pylist()]), len(known)).astype("<f4")
    # The upper half of a float keeps counts to one part in 256.
    short = ((total.view("<u4") + np.uint32(1 << 15)) >> np.uint32(16))[row]
    uses = [_planes(x, "<u2") for x in np.split(short, np.cumsum([len(p) for p in parts])[:-1])]
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "values": pa.array(uses, pa.binary())})


def _log_sum(share: np.ndarray, log_share: np.ndarray) -> np.ndarray:
    """log10(share + 10 ** log_share), also where that power is too small for a float."""
    return np.where(share > 0, np.log10(np.maximum(share, 1e-300) + 10 ** log_share), log_share)


def _log_share(share: np.ndarray, log: np.ndarray, word: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """log10 of each token's share; those too small for a float come from the word's logarithm."""
    out = np.log10(np.maximum(share, 1e-300))
    tiny = np.flatnonzero(share < 1e-290)
    out[tiny] = log[word[tiny]] + np.log10(1 - trust[tiny])
    return out


def _new_words(words: bytes, counts: bytes, groups: int) -> list[bytes]:
    """Words seen once in training, which stand for words not yet seen."""
    once = _numbers(counts).reshape(-1, groups).sum(axis=1) == 1
    return [w for w, o in zip(words.split(b"\n"), once) if o and w != END]


def _task_sums(new: DataFrame, counts: Broadcast, weights: np.ndarray) -> DataFrame:
    """What the words of each task say about the weights: one row per gate, however many lists of words the task reads."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((mixing.GATES, (len(mixing.ORDERS) + 1) ** 2))
        for batch in batches:
            for words in batch.column(0).to_pylist():
                sums += mixing.weight_sums(words.split(b"\n"), counts.value, weights).reshape(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.float64()))], ["gate", "sums"])

    return new.mapInArrow(look, "gate int, sums array<double>")


def _add_sums(parts: DataFrame) -> np.ndarray:
    """The sums of all tasks together, a square per gate."""
    size = len(mixing.ORDERS) + 1
    total = np.zeros((mixing.GATES, size, size))
    for row in parts.groupBy("gate").agg(*[F.sum(F.col("sums")[i]) for i in range(size * size)]).collect():
        total[row["gate"]] = np.reshape(row[1:], (size, size))
    return total


def _letter_model(merged: DataFrame, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretched context counts and mixing weights, both learnt from all words seen once."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b"\n".join(_new_words(w, c, groups)) for w, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([f for f in found if f], pa.binary())], ["words"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mixing.ORDERS), mixing.SLOTS, 2), np.float32)
        for batch in batches:
            for words in batch.column(0).to_pylist():
                total += mixing.count_contexts(words.split(b"\n"))
        parts = total.reshape(_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "data"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.float32) for x in table.column("data").to_pylist()], axis=0, dtype=np.float32)
        return pa.table({"part": table.column("part")[:1], "data": pa.array([total.tobytes()], pa.binary())})

    new, kinds = stored(merged.select("words", "counts").mapInArrow(choose, "words binary"), "new-words"), "part int, data binary"
    rows = new.mapInArrow(count, kinds).groupBy("part").applyInArrow(add, kinds).orderBy("part").collect()
    counts = np.concatenate([np.frombuffer(r["data"], np.float32) for r in rows]).reshape(len(mixing.ORDERS), mixing.SLOTS, 2) if rows else np.zeros((len(mixing.ORDERS), mixing.SLOTS, 2), np.float32)
    shared = new.sparkSession.sparkContext.broadcast(counts)

    # Sums may differ in their last digits from run to run; rounded weights do not.
    weights = np.round(mixing.fit_weights(lambda weights: _add_sums(_task_sums(new, shared, weights))), 6)
    return mixing.stretched(counts[..., 0], counts[..., 1]).astype(np.float32), weights


def score_texts(docs: DataFrame, held_out: Column, group: str = "lang") -> DataFrame:
    """Score all texts (doc_id, text, and ``group``, a column that sorts training texts) by a model of those not ``held_out``.

    Words are separated by ASCII white space, A-Z count as lower case, and each
    text ends with one more token.  Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one word
    frequencies) and score, both log10 probabilities, and bits_per_byte, the
    score in bits over the text's UTF-8 bytes.  Null texts count as
    empty.  The group of a text is used in training only, never in its score;
    the most frequent groups get a model each, all others share one.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("_name"))
    names = [r["_name"] for r in marked.filter("not held_out").groupBy("_name").count().orderBy(F.desc("count"), "_name").limit(MOST_GROUPS).collect()]
    groups = len(names) + 1
    index = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)]), F.col("_name")), F.lit(groups - 1)) if names else F.lit(0)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Enough bits that hardly any pairs share a key; the count of documents stands for that of pairs.
    bits = min(18 + marked.count().bit_length(), 60)
    shards = stored(_shards(marked.select("doc_id", "text", "held_out", index.alias("_group")), groups, buckets), "shards")
    texts = shards.filter("bucket is null").select("shard", "docs", "held", "sizes", "lengths", "tokens", "hashes")
    merged = stored(shards.filter("bucket is not null").select("shard", "bucket", "places", "words", "counts").groupBy("bucket").applyInArrow(
        _merge(groups), "words binary, counts binary, shards array<long>, places array<binary>, rows array<binary>, distinct long, sums array<long>, once array<long>"), "words")
    sums = merged.agg(F.sum("distinct"), *[F.sum(F.col(c)[g]) for c in ("sums", "once") for g in range(groups)]).first()
    distinct, tokens, once = sums[0] or 0, np.array(sums[1:1 + groups], float), np.array(sums[1 + groups:], float)
    tokens, once = np.nan_to_num(tokens), np.nan_to_num(once)
    total = int(tokens.sum())
    letters = docs.sparkSession.sparkContext.broadcast(_letter_model(merged, groups))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new = (once + 1) / (tokens + 2)  # how often a group's next word is new
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = row["words"].split(b"\n"), _numbers(row["counts"]).reshape(-1, groups)
                seen = counts.sum(axis=1)
                spelt = mixing.word_scores(words, *letters.value)
                used = (1 - new) * counts / np.maximum(tokens, 1) + new * 0.5 * seen[:, None] / max(total, 1)
                shares = _log_sum(used, np.log10(new * 0.5) + spelt[:, None])
                values = np.column_stack([seen.astype("<u4").view("<u2").reshape(-1, 2), np.maximum(shares / _SCALE, -65504).astype("<f2").view("<u2")])
                for shard, places, rows in zip(row["shards"], row["places"], row["rows"]):
                    yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([places], pa.binary()), pa.array([values[_numbers(rows)].tobytes()], pa.binary())], ["shard", "places", "values"])

    prior = (tokens + 1) / (tokens + 1).sum()

    def add_up(texts: pa.Table, lists: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        from_words = lists.filter(pa.compute.is_valid(lists.column("places")))
        places = np.concatenate([_numbers(x) for x in from_words.column("places").to_pylist()])
        values = np.empty((len(places), groups + 2), "<u2")
        values[places] = np.concatenate([np.frombuffer(x, "<u2").reshape(-1, groups + 2) for x in from_words.column("values").to_pylist()])
        seen, logs = np.ascontiguousarray(values[:, :2]).view("<u4").ravel(), np.ascontiguousarray(values[:, 2:].T).view("<f2").astype(float) * _SCALE
        shares = 10 ** logs  # per group and word
        plain = prior @ shares
        from_pairs = lists.filter(pa.compute.is_null(lists.column("places"))).sort_by("bucket")
        uses = (np.concatenate([_numbers(x, "<u2") for x in from_pairs.column("values").to_pylist()]).astype("<u4") << np.uint32(16)).view("<f4")
        words, sizes = _numbers(row["tokens"]), _numbers(row["sizes"]).astype(np.int64)
        held, lengths = np.frombuffer(row["held"], "u1").astype(bool), _numbers(row["lengths"])
        pair = word_pairs.numbered(word_pairs.pair_keys(words, np.frombuffer(row["hashes"], "<u4"), bits))
        before = seen[np.r_[words[-1:], words[:-1]]]
        base = np.log10((seen + 1.0) / (total + distinct + 1))

        def part(first: int, last: int) -> pa.Table:
            """Scores of the shard's texts from ``first`` to ``last``."""
            ends = np.cumsum(sizes[:last])
            here = slice(ends[first] - sizes[first], ends[-1])
            size, word = sizes[first:last], words[here]
            starts = np.cumsum(size) - size
            over = lambda column: np.add.reduceat(column, starts)
            # Of a training text's own pairs one use each does not count.
            own = np.repeat(~held[first:last], size)
            led = np.maximum(before[here].astype(np.int64) - own, 0)
            from_pair = np.minimum(np.maximum(uses[pair[here]] - own, 0) / np.maximum(led, 1), 1)
            trust = word_pairs.trust(from_pair, plain[word], led, starts, size)
            led_share = trust * from_pair
            models = np.column_stack([over(_log_share(led_share + (1 - trust) * share[word], log, word, trust)) for share, log in zip(shares, logs)]) + np.log10(prior)
            best = models.max(axis=1)
            score = np.minimum(best + np.log10((10 ** (models - best[:, None])).sum(axis=1)), 0)
            return pa.table({"doc_id": np.frombuffer(row["docs"], "<i8")[first:last], "held_out": held[first:last], "n_tokens": size,
                             "n_known": over((seen > 0)[word].astype(np.int64)), "train_tokens": np.full(len(size), total), "base_score": over(base[word]),
                             "score": score, "bits_per_byte": -score * np.log2(10) / np.maximum(lengths[first:last], 1)})

        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _PART_TOKENS, prepend=-1))
        return pa.concat_tables([part(a, b) for a, b in zip(cuts, [*cuts[1:], len(sizes)])])

    lists = merged.select("words", "counts", "shards", "places", "rows").mapInArrow(spell, "shard long, places binary, values binary")
    pairs = _pair_lists(texts, buckets, bits).groupBy("bucket").applyInArrow(_add_pairs, "shard long, bucket int, values binary")
    found = lists.select("shard", F.lit(None).cast("int").alias("bucket"), "places", "values").unionByName(pairs.withColumn("places", F.lit(None).cast("binary")))
    return texts.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
