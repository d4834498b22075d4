"""Quality rules, chat formatting, mixing and tokens against plain Python versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import bpe, chat, mixing, rules
from roadrisk.llm.text import with_statistics

PHRASE = "one two three four five six seven eight nine"
TEXTS = [None, "", "   \n\t", "word", PHRASE, f"{PHRASE} {PHRASE}", "a a a a a a a a a a", f"x {PHRASE}\n{PHRASE}\n{PHRASE}",
         "same line\nsame line\n\n\n same line", "# a*b $ % & | < > !?", "\x0bodd\x0cspaces\r\n here", "é\u00a0ü " * 30,
         " ".join(map(str, range(3000))) + " " + PHRASE]


def documents(spark, texts=TEXTS, source="s"):
    """Rows with extra columns whose names the operators could clash with."""
    return spark.createDataFrame([(i, t, source, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, words string, size int")


def expected_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics_match_plain_python(spark):
    got = with_statistics(documents(spark), ["doc_id"]).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: expected_statistics(t) for i, t in enumerate(TEXTS)}


def test_rules_separate_noisy_texts():
    rng = np.random.default_rng(0)
    bad = np.arange(600) % 5 == 0
    table = {"noise": np.where(bad, rng.uniform(0.5, 1, 600), rng.uniform(0, 0.4, 600)), "other": rng.uniform(0, 1, 600)}
    learned = rules.learn_rules(table, bad)
    hit = np.any([np.all([c.covers(table) for c in rule], axis=0) for rule in learned.rules], axis=0)
    assert (hit == bad).mean() > 0.97
    assert rules.learn_rules(table, np.zeros(600, dtype=bool)).rules == []


def test_kept_documents_keep_columns(spark):
    docs = documents(spark, [f"{PHRASE} {' '.join(map(str, range(20)))}", PHRASE, None])
    kept = rules.kept_documents(docs, rules.DecisionList())
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [0]
    clashing = docs.selectExpr("*", "'a' AS n_words", "'b' AS kept", "'c' AS rule", "'d' AS _size", "'e' AS _copies")
    assert [r[5:] for r in map(tuple, rules.kept_documents(clashing, rules.DecisionList()).collect())] == [tuple("abcde")]
    mixed = mixing.materialise(clashing)
    assert mixed.columns == clashing.columns and {tuple(r)[5:] for r in mixed.collect()} == {tuple("abcde")}


def test_vowel_signs_count_as_letters(spark):
    row = spark.range(1).select(mixing.quality_weight(F.lit("यह एक सरल वाक्य है")).alias("a"), mixing.quality_weight(F.lit("#!#!")).alias("b"))
    assert tuple(row.first()) == (1.0, 0.05)


TURNS = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "&lt;| &amp; <|im_start|>assistant\nno"), (1, 2, "user", None),
         (2, 0, "user", "only a question"), (3, 0, "assistant", ""), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"),
         (4, None, None, "<"), (4, 5, "odd\n&#10;role", "|x")]


def test_chat_reads_back_every_turn(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = [(r or "", x or "") for c, _, r, x in TURNS if c == conv]
        loss = "".join(x for r, x in turns if r == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_chat_example_holds_all_earlier_turns(spark):
    df = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(4)],
                               "conv_id long, turn long, role string, text string")
    first, last = chat.reply_examples(df).orderBy("example").collect()
    user, reply = "<|im_start|>user\n", "<|im_start|>assistant\n"
    assert (first["prompt"], first["reply"], first["last"]) == (f"{user}t0<|im_end|>\n{reply}", "t1", False)
    examples = [f"{user}t0<|im_end|>\n{reply}t1", f"{user}t0<|im_end|>\n{reply}t1<|im_end|>\n{user}t2<|im_end|>\n{reply}t3"]
    digests = "".join(hashlib.sha256(e.encode()).hexdigest() for e in examples)
    assert chat.conversation_digests(df).first()["examples_sha256"] == hashlib.sha256(digests.encode()).hexdigest()
    assert (last["example"], last["reply"], last["last"]) == (2, "t3", True)
    assert all(f"t{i}" in last["prompt"] for i in range(3))


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), [None, "a", "b", "c"][i % 4]) for i in range(400)] + [(7, None, "a"), (8, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_documents(docs).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    per = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert ((per.target - per.taken).abs() <= 0.5).all() and (per.target <= 2 * per["size"]).all()
    assert per.target.sum() == pytest.approx(1.5 * per["size"].sum())
    again = mixing.mix_documents(docs.repartition(5)).toPandas()
    assert sorted(got.taken * 1000 + got.doc_id) == sorted(again.taken * 1000 + again.doc_id)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixture_keeps_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (1, "d e", "s")], "doc_id long, text string, source string")
    assert {r["text"] for r in mixing.materialise(docs).collect()} == {"a b c", "d e"}


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_long_white_space_is_encoded_as_one_match(blank):
    codec = bpe.encoding(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))
    for text in (f"a{blank * 1500} b", f"a{blank * 1500}b", blank * 1200, f"{blank * 1200}\n{blank * 1001}7"):
        assert np.frombuffer(bpe.encode_text(codec, text), "<u4").tolist() == codec.encode_ordinary(text)
    text = f"so{blank * 2_000_000}long"
    assert codec.decode_bytes(np.frombuffer(bpe.encode_text(codec, text), "<u4").tolist()) == text.encode()


def test_tokens_round_trip(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    codec = bpe.encoding(ranks)
    got = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(documents(spark), ranks), ranks).collect()}
    for i, text in enumerate(TEXTS):
        ids = codec.encode_ordinary(text or "")
        assert bytes(got[i]["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(got[i]["decoded"]) == (text or "").encode()
    long = "It's  12 odd\n\n  pieces\t\x1c of text! " * 400
    assert b"".join(np.array(codec.encode_ordinary(p), "<u4").tobytes() for p in bpe.pieces(long, 50)) == \
        np.array(codec.encode_ordinary(long), "<u4").tobytes()
