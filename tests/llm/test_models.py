"""Search, near-duplicates, repeated passages and the trained models against brute force and held-out rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from roadrisk.llm import boosting, language, passages, privacy, simhash, topk
from roadrisk.llm.tagger import Tagger


def test_search_is_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [None] * 8), (304, [float("nan")] * 8), (305, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, topk.top_vectors(df.where("vec_id % 50 = 0"), df).collect()))
    usable = {i: np.floor(256 * np.pad(np.array(v, float), (0, 8 - len(v)))).astype(int)
              for i, v in rows if v and None not in v and not np.isnan(v[0])}
    want = []
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert topk.top_vectors(df.limit(0), df).count() == 0


def test_search_tells_large_components_apart(spark):
    rows = [(0, [1.0, 1.0]), (1, [1e6, 0.0]), (2, [2e6, 1.0]), (3, [2e6, 0.0]), (4, [-3e12, 3e12])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_vectors(df.where("vec_id = 0"), df, 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2**16 * 2_000_001), (3, 2**16 * 2_000_000), (1, 2**16 * 1_000_000)]


@pytest.mark.parametrize("group_rows", [50_000, 20])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, group_rows):
    rng = random.Random(1)
    prints = set()
    for _ in range(12):
        center = rng.getrandbits(63)
        for _ in range(40):
            prints.add(center ^ sum({1 << rng.randrange(63) for _ in range(rng.randrange(7))}))
    prints = sorted(prints)
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    df = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, node long")
    got = dict(map(tuple, simhash.connected_components(simhash.fingerprint_links(df, 4, group_rows)).collect()))
    assert [got.get(i, i) for i in range(len(prints))] == [root(i) for i in range(len(prints))]


def test_near_duplicates_of_odd_texts(spark):
    texts = ["Some Words stand HERE now", "some words stand here now", None, "", "quite another line of words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["component_id"] for r in simhash.near_duplicates(df).orderBy("doc_id").collect()] == [0, 0, 2, 2, 4]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    rows = [(None, "a line that nobody else wrote"), (None, "Same words in this text"), (5, "same words in this text"),
            (7, "first text under seven"), (7, "wholly other content stands here"), (3, "First text under seven")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(df).collect())
    assert got == Counter([(None, None), (None, 5), (5, 5), (7, 3), (7, 7), (3, 3)])
    kept = simhash.distinct_documents(df.union(df))
    assert sorted(kept.collect(), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


@pytest.mark.parametrize("group_rows", [10_000, 3])
def test_repeated_passages_are_removed_to_the_byte(spark, monkeypatch, group_rows):
    monkeypatch.setattr(passages, "GROUP_ROWS", group_rows)
    rng = random.Random(1)
    base = "".join(rng.choice("ab ") for _ in range(400))
    texts = ["a" * 900, "ab" * 200, base, f"x{base[50:300]}y", base[:199], None, "", "é" * 150]
    texts += [base[rng.randrange(200):][:rng.randrange(150, 260)] + rng.choice("xyz") * rng.randrange(3) for _ in range(30)]
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in passages.remove_repeats(df).collect()}
    for i, t in enumerate(data):
        gone = {k + j for k in range(len(t) - 199) if counts[t[k:k + 200]] > 1 for j in range(200)}
        assert got[i] == bytes(b for k, b in enumerate(t) if k not in gone)


def test_languages_are_told_apart(spark):
    rng = random.Random(0)
    words = {"aa": ["kato", "melo", "sira", "pona"], "bb": ["grunz", "schtif", "wolk", "drapt"]}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.learn_languages(docs.where("doc_id < 40"))
    got = language.identify_languages(docs.where("doc_id >= 40"), samples).collect()
    assert all(r["lang_pred"] == ["aa", "bb"][r["doc_id"] % 2] and 0 <= r["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !"), (3, "½ ² ①")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_languages(odd, samples).collect()} == {"und"}
    assert {r["lang_pred"] for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_languages_of_long_texts_only_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_SAMPLE_CHARS", 200)
    docs = spark.createDataFrame([(1, "kato melo sira pona " * 5, "aa"), (2, "grunz schtif wolk drapt " * 50, "bb")],
                                 "doc_id long, text string, lang string")
    samples = language.learn_languages(docs)
    assert {k: 150 <= len(v) <= 200 or k == "aa" for k, v in samples.items()} == {"aa": True, "bb": True}
    assert [r["lang_pred"] for r in language.identify_languages(docs, samples).orderBy("doc_id").collect()] == ["aa", "bb"]


def test_quality_sees_repeated_passages(spark):
    # Made-up texts of the same words: the bad ones say one passage twice, the good ones never repeat eight words.
    rng, rows = random.Random(4), []
    for i in range(80):
        words = [f"w{j}" for j in range(40)]
        other = rng.sample(words, 40)
        rows.append((i, " ".join(words + (words if i % 2 else other)), i % 2 ^ 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = boosting.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in boosting.score_quality(docs, trees).collect())


def test_trees_learn_a_threshold_rule():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(3000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.7)).astype(float)
    scores = boosting.fit_trees(x[:2000], y[:2000]).score(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.97
    assert boosting.fit_trees(np.zeros((0, 4)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]


# The addresses and numbers below are made up for the test.
def test_patterns_find_personal_data():
    text = "x a@b.c_d@x.y, 1.2.3.4.5 999.1.1.1 +1 (222) 333-4444, 4111 1111-1111 1111 @q"
    assert [(privacy.KINDS[k], text[a:b]) for a, b, k in privacy.pattern_spans(text)] == [
        ("email", "a@b.c"), ("email", "_d@x.y"), ("ip", "1.2.3.4"), ("phone", "+1 (222) 333-4444"),
        ("card", "4111 1111-1111 1111")]
    assert privacy.pattern_spans("") == []


def test_tagger_gradients():
    tagger, rng = Tagger(3, 4), np.random.default_rng(0)
    s, y = rng.integers(0, 40, (3, 7)), rng.integers(0, 3, (3, 7))
    _, grads = tagger.gradients(s, y)
    for name, weights in tagger.w.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        kept, losses = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = kept + step
            losses.append(tagger.gradients(s, y)[0])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grads[name][at], abs=1e-5)


def test_tagger_learns_and_redacts():
    rng = random.Random(0)

    def text():
        return f"{'word ' * rng.randrange(1, 30)}{''.join(rng.choices('abc', k=4))}@mail.example is 12 {'words ' * rng.randrange(30)}"

    texts = [text() for _ in range(120)]
    tagger = privacy.train_tagger(texts, [privacy.pattern_spans(t) for t in texts], rounds=80)
    odd = ["", "no digits", "id 7", texts[0]]
    found = privacy.find_spans(odd, tagger)
    assert found[:2] == [[], []] and any(exact for *_, exact in found[3])
    assert "@" not in privacy.redact_text(texts[0], found[3])
    held = [text() for _ in range(40)]
    hits = 0
    for t in held:
        starts = privacy.windows(t)
        tags = tagger.decode(privacy._window_symbols(privacy.symbols(t), starts))
        hits += privacy.pattern_spans(t)[0] in privacy._whole_runs(t, privacy._merge(starts, tags, len(t)))
    assert hits >= 30


def test_personal_data_job_reports_every_document(spark, small):
    rows = privacy.document_personal_data(spark, small).collect()
    texts = dict(map(tuple, spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()))
    assert len(rows) == len(texts)
    for r in rows:
        found = privacy.pattern_spans(texts[r["doc_id"]] or "")
        listed = ",".join(f"{privacy.KINDS[k]}:{a}:{b}" for a, b, k in found)
        assert [r[f"n_{k}"] for k in privacy.KINDS] == [sum(x == i for *_, x in found) for i in range(4)]
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
