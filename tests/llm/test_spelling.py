"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from roadrisk.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str], min_length: int, ratio: int) -> list[tuple]:
    counts = {w: words.count(w) for w in set(words) if len(w) >= min_length and words.count(w) >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return sorted((w, forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts)


@pytest.mark.parametrize("min_length", [2, 5])
def test_variants_equal_a_comparison_of_all_pairs(spark, min_length):
    rng = random.Random(3)
    words = []
    for _ in range(12):
        base = "".join(rng.choice("aabé𝒳") for _ in range(rng.randrange(4, 9)))
        words += [base] * rng.choice([3, 40])
        for _ in range(8):
            at, new = rng.randrange(len(base)), rng.choice("abé𝒳")
            words += [rng.choice([base[:at] + base[at + 1:], base[:at] + new + base[at:], base[:at] + new + base[at + 1:]])] * rng.choice([1, 2, 4])
    words += ["chained"] * 2 + ["chainedd"] * 9 + ["chainedde"] * 40
    df = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(5)
    want = expected(words, min_length, 4)
    assert ("chained", "chainedd", "chainedde", 2, 1, 9) in want
    assert sorted(map(tuple, spelling.spelling_variants(df, min_length, 2, 4).collect()), key=repr) == sorted(want, key=repr)


def test_common_chunks_are_dealt_without_loss(spark):
    words = [f"common{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = spelling.near_words(df, group_rows=5).select("a", "b").collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "ÀB-cd1EF"), (2, None), (None, "")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.document_words(docs, 2).collect())) == [(1, "cd"), (1, "ef"), (1, "Àb")]
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0))).count() == 0
