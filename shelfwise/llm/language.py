"""Language identification, words first: known words by their frequency per language, other words by character n-grams.

An unseen word is scored by its longest known n-grams: all of length five that
the model knows, else of length four, and so on.  The model is a table of
bounded size, fitted on a bounded number of labelled texts per language and sent
to every executor; every text is then scored whole.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LENGTHS = (5, 4, 3, 2, 1)
CACHE_WORDS = 1_000_000
SMOOTHING = 0.1


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; none if the text has no letter."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between boundary marks; for n = 1 its letters."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def fit_language_model(labelled: DataFrame, texts_per_language: int = 1500, table_size: int = 200_000) -> dict:
    """Log frequencies of words and n-grams per language, from ``labelled`` (text, lang, doc_id).

    At most ``texts_per_language`` texts of each language, chosen by a hash of
    the id, and the ``table_size`` most frequent entries are used.  Rows with a null text or language
    teach nothing; without rows the model knows no language.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.filter("text is not null and lang is not null").select("lang", "doc_id", "text")
    chosen = usable.select("lang", "doc_id").withColumn("place", F.row_number().over(pick)).filter(F.col("place") <= texts_per_language)
    rows = usable.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, Counter()).update(words_of(text))
            out = Counter()
            for lang, words in found.items():
                for word, n in words.items():
                    out[lang, 0, word] += n
                    for k in LENGTHS:
                        for g in grams(word, k):
                            out[lang, k, g] += n
            keys = list(out)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                                              pa.array([k[2] for k in keys], pa.string()), pa.array(list(out.values()), pa.int64())], ["lang", "kind", "gram", "n"])

    counts = rows.mapInArrow(count, "lang string, kind int, gram string, n long").groupBy("kind", "gram", "lang").agg(F.sum("n").alias("n"))
    entries = (counts.groupBy("kind", "gram").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
               .filter("total > 1").orderBy(F.desc("total"), "kind", "gram").limit(table_size).collect())
    langs = sorted({lang for e in entries for lang in e["by"]})
    # Each entry a language lacks counts as SMOOTHING there, in the sums too: shares then add up to one, however little text taught a language.
    sizes = Counter(e["kind"] for e in entries)
    sums = {(k, lang): SMOOTHING * sizes[k] for k in (0, *LENGTHS) for lang in langs}
    for e in entries:
        for lang, n in e["by"].items():
            sums[e["kind"], lang] += n
    table: dict[int, dict[str, tuple[float, ...]]] = {k: {} for k in (0, *LENGTHS)}
    for e in entries:
        table[e["kind"]][e["gram"]] = tuple(math.log((e["by"].get(lang, 0) + SMOOTHING) / sums[e["kind"], lang]) for lang in langs)
    return {"key": uuid.uuid4().hex, "langs": langs, "table": table}


def word_scores(word: str, model: dict) -> tuple[float, ...]:
    """Log-likelihood of a word in each language; zeros if nothing of it is known."""
    if (known := model["table"][0].get(word)) is not None:
        return known
    for n in LENGTHS:
        entries = model["table"][n]
        if found := [s for g in grams(word, n) if (s := entries.get(g)) is not None]:
            return tuple(sum(x) / len(found) for x in zip(*found))
    return (0.0,) * len(model["langs"])


_cache: dict = {"model": None}


def _scorer(model: dict) -> dict:
    """Word scores kept between the batches and tasks of one Python worker."""
    if _cache["model"] != model["key"] or len(_cache["rows"]) > CACHE_WORDS:
        _cache.update(model=model["key"], rows={}, scores=np.zeros((1 << 16, len(model["langs"]))))
    return _cache


def identify_language(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred and score (share of the likelihood, 0 to 1) for every row of ``docs`` (doc_id, text).

    Texts that are null or without a letter, and all texts under a model without
    languages, give 'und' and 0.  Ties go to the first language by name.
    """
    if not model["langs"]:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                if not words:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                kept = _scorer(model)
                rows = kept["rows"]
                for word in set(words).difference(rows):
                    if len(rows) == len(kept["scores"]):
                        kept["scores"] = np.concatenate([kept["scores"], np.zeros_like(kept["scores"])])
                    kept["scores"][len(rows)] = word_scores(word, model)
                    rows[word] = len(rows)
                total = kept["scores"][np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(total.argmax())
                langs.append(model["langs"][best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
