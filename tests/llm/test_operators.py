"""Each training-data operator against a plain version of itself, on small rows with odd ones among them."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import archive, chat, contamination, language, lines, near_duplicates, packing, repeats, scoring, token_matrix
from shelfwise.llm.common import stored

ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "Aé"), (9005, "x" * 30_000)]
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(900)]
    shared, rows = [rng.choice(words) for _ in range(50)], []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([1, 4, 30, 120]))] + shared * rng.randint(0, 1)
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", i) for i, t in texts], "doc_id long, text string, lang string, source string, kept long")


def test_archives_survive_damage(spark, tmp_path):
    body = b"<p>" + b"a" * 2000
    pages = spark.createDataFrame([(1, "http://a", body), (2, None, body), (3, "http://c", None), (4, "http://d", b"\x00\r\n\r\nWARC/1.1"), (5, "http://e", b"last")],
                                  "record long, url string, payload binary")
    for compress in (True, False):
        files = stored(archive.write_archives(pages.coalesce(1), str(tmp_path / f"w{compress}"), compress=compress), "files")
        found = {r["record_id"]: r for r in archive.read_archives(files, range_bytes=700).collect()}
        assert len(found) == 5 and found["urn:record:1"]["refers_to"] == "urn:record:2" and found["urn:record:1"]["payload_bytes"] == len(body)
        assert found["urn:record:2"]["payload"] == body and found["urn:record:3"]["payload_bytes"] == 0
        for row in files.collect():  # deliberately damage one record of one file: only it may be lost
            data = bytearray(open(row["path"], "rb").read())
            hurt = next((r for r in found.values() if r["path"] == row["path"] and r["record_id"] == "urn:record:2"), None)
            if hurt:
                at = hurt["position"] + (200 if compress else 900)
                data[at:at + 10] = b"\xff" * 10
                open(row["path"], "wb").write(data)
        after = archive.read_archives(files, range_bytes=700).collect()
        assert {r["record_id"] for r in after if r["problem"] is None} == set(found) - {"urn:record:2"}
        assert sum(r["gap_bytes"] or 0 for r in after) > 0


def test_packing_is_whole_and_fits(spark, docs, texts):
    pieces = packing.token_pieces(docs, VOCABULARY, 256, 1)
    rows = packing.pack(stored(pieces, "pieces"), packing.Capacity(256, documents=8)).collect()
    bins = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sum(x["length"] for x in bins.get(r["sequence_id"], []))
        bins.setdefault(r["sequence_id"], []).append(r)
    assert all(sum(x["length"] for x in b) <= 256 and len(b) <= 8 for b in bins.values())
    assert {r["doc_id"] for r in rows} == {i for i, _ in texts}
    assert packing.pack(stored(pieces.limit(0), "pieces"), packing.Capacity(256)).count() == 0


def test_matrix_rows_give_the_tokens_back(docs):
    import numpy as np
    from shelfwise.llm.tokens import tokenizer

    back = {}
    for r in token_matrix.pack_matrix(docs, VOCABULARY, row_length=128).collect():
        ids, cuts = np.frombuffer(r["token_ids"], "<u2"), r["cumulative_lengths"]
        for doc, piece, a, b in zip(r["doc_ids"], r["pieces"], cuts, cuts[1:]):
            back[doc, piece] = ids[a:b].tolist()
            assert np.frombuffer(r["position_ids"], "<u2")[a:b].tolist() == list(range(b - a))
    for row in docs.collect():
        whole = [x for k in sorted(k for k in back if k[0] == row["doc_id"]) for x in back[k]]
        assert whole == tokenizer(VOCABULARY).tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]


def test_languages(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dogs"), (2, "und die Katzen"), (3, None), (4, "12 - 3")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_language(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_one_mislabelled_text_does_not_draw_a_language(spark):
    rng = random.Random(1)
    # Made-up languages: word k of each is used about 1/k as often as its first.
    text = lambda mark, n: " ".join("".join(mark[int(d)] for d in str(int(3000 ** rng.random()))) for _ in range(n))
    one, other = "abcdefghij", "klmnopqrst"
    rows = [(i, text(one, 300), "one") for i in range(200)] + [(500, text(one, 300), "wrong"), (501, text(other, 100), "other")]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(one, 60)) for i in range(40)] + [(99, text(other, 60))]
    found = language.identify_language(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: "one" for i in range(40)} | {99: "other"}


def test_common_lines_go_and_depleted_documents_too(spark):
    text = lambda i, n: "Terms of use apply to all pages\n" + " ".join(f"word{i}x{k}" for k in range(n))
    rows = [(i, text(i, 30), "host") for i in range(12)] + [(50, text(50, 15), "host"), (51, text(51, 30), "other"), (52, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = lines.line_quality(docs, most_documents=5)
    kept = {r["doc_id"]: r["text"] for r in lines.without_common_lines(docs, found).collect()}
    assert set(kept) == {*range(12), 51} and "Terms" not in kept[3] and "Terms" in kept[51]


def test_common_line_may_be_the_longest(spark):
    notice = " ".join(f"term{k}" for k in range(40))
    rows = [(i, f"{notice}\nshort page {i}") for i in range(12)] + [(20 + i, "one page copied often\n" + " ".join(f"own{k}" for k in range(30))) for i in range(12)]
    docs = spark.createDataFrame([(*r, "host") for r in rows], "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["n_common_words"], r["kept"]) for r in lines.line_quality(docs, most_documents=5).collect()}
    assert found == {i: (40, False) for i in range(12)} | {20 + i: (0, True) for i in range(12)}


def test_benchmark_items_are_cut(spark):
    item = " ".join(f"q{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! after"), (2, "q1 q2 q3"), (3, None), (4, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["items"]) for r in contamination.find_items(docs, items).collect()}
    assert found == {1: (14, ["7"]), 2: (3, []), 3: (0, []), 4: (12, ["7"])}
    assert {r["doc_id"]: r["text"] for r in contamination.without_items(docs, items).collect()} == {1: "Before, ! after", 2: "q1 q2 q3", 3: None}


def test_reply_tree_branches(spark):
    # Made-up messages that hold the template's own marks.
    rows = [(1, 1, None, "user", r"<|end|> <\|x", 0.0), (1, 2, 1, "assistant", "good <|start|>", 2.0), (1, 3, 1, "assistant", "bad", 1.0), (1, 4, 2, "user", None, 2.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    back = chat.read_conversations(chat.format_conversations(messages)).orderBy("rank").collect()
    assert [(r["leaf"], [t["text"] for t in r["turns"]], r["loss_text"]) for r in back] == [
        (4, [r"<|end|> <\|x", "good <|start|>", ""], "good <|start|>"), (3, [r"<|end|> <\|x", "bad"], "bad")]
    assert chat.format_conversations(messages, branches=1).count() == 1


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id over links until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_repeats_equal_brute_force(spark, docs, texts):
    seen, want = set(), {}
    passage = " ".join(f"part{k}" for k in range(60))
    partly = [(8001, f"{passage} one end"), (8002, f"another start {passage[:300]} and end")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([*partly, partly[0]], "doc_id long, text string"))  # the first row stands twice
    for i, t in sorted(texts + partly):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[i] = (sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in repeats.removal_report(docs).collect()} == want


def test_scores_count_training_words(docs, texts):
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    counts = Counter(w for i, t in texts if i % 3 for w in [*(t or "").split(), "\0end"] if w)
    assert set(found) == {i for i, _ in texts} and found[9001]["n_tokens"] == 1
    assert all(r["train_tokens"] == sum(counts.values()) and r["score"] <= 0 for r in found.values())


def test_scores_know_which_word_follows(spark):
    rng = random.Random(8)
    phrase = [f"w{i}" for i in range(60)]
    # Words are equally frequent, so only their order tells the texts apart.
    rows = [(i, " ".join(phrase[i % 7:] + phrase[:i % 7])) for i in range(40)]
    asked = [(100, " ".join(phrase)), (101, " ".join(rng.sample(phrase, 60))), (102, None), (103, "ÿ" * 9000)]
    docs = spark.createDataFrame([(*r, "en") for r in rows + asked], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert found[100]["score"] > found[101]["score"] / 3 and found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["bits_per_byte"] == pytest.approx(-found[100]["score"] * 3.321928 / len(asked[0][1]))
    assert all(r["score"] <= 0 for r in found.values())


def test_letter_weights_fit_all_new_words(spark):
    import numpy as np
    from shelfwise.llm import mixing

    # Made-up words of two kinds; those of the second come last in every list.
    rng = random.Random(3)
    lists = [[*{"".join(rng.choices("abcd", k=6)).encode() for _ in range(600)}, *{"".join(rng.choices("uvwxyz", k=9)).encode() for _ in range(6000)}] for _ in range(4)]
    merged = spark.createDataFrame([(b"\n".join(w), scoring._planes(np.ones(len(w)))) for w in lists], "words binary, counts binary")
    words = [w for part in lists for w in part]
    odds, weights = scoring._letter_model(merged, 1)
    counts = mixing.count_contexts(words)
    assert np.allclose(odds, mixing.stretched(counts[..., 0], counts[..., 1]))
    loss = lambda w: mixing.weight_sums(words, counts, w)[:, -1, -1].sum() + mixing.HOLD / 2 * ((w - mixing.EVEN) ** 2).sum()
    assert all(loss(weights) < loss(weights + rng.choice([-1, 1]) * 0.02 * np.eye(4)[k]) for k in range(4))


def test_trust_looks_back_only():
    import numpy as np
    from shelfwise.llm import word_pairs

    rng = np.random.default_rng(5)
    sizes = np.array([90, 1, 200])
    pair, plain, before = rng.random(291) * (rng.random(291) < 0.6), rng.random(291) / 50, rng.integers(0, 400, 291)
    starts = np.array([0, 90, 91])
    whole = word_pairs.trust(pair, plain, before, starts, sizes)
    changed = pair.copy()
    changed[150:] = 0
    later = word_pairs.trust(changed, plain, before, starts, sizes)
    assert (whole[:151] == later[:151]).all() and (whole[151:] != later[151:]).any()
    alone = word_pairs.trust(pair[91:], plain[91:], before[91:], np.array([0]), np.array([200]))
    assert np.allclose(alone, whole[91:])


def test_letter_sums_leave_a_task_added_up(spark):
    import numpy as np
    from shelfwise.llm import mixing
    lists = [b"milk\nbread", b"rice", b"tea\nsalt\nfish"] * 40
    words = b"\n".join(lists).split(b"\n")
    counts, weights = mixing.count_contexts(words), np.full((mixing.GATES, len(mixing.ORDERS)), mixing.EVEN)
    parts = scoring._task_sums(spark.createDataFrame([(w,) for w in lists], "words binary").coalesce(1), spark.sparkContext.broadcast(counts), weights)
    assert parts.count() == mixing.GATES
    assert np.allclose(scoring._add_sums(parts), mixing.weight_sums(words, counts, weights))
