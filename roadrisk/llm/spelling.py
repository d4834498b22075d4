"""Grouping of rare misspellings under the frequent word they differ from by one character.

Near words are found with asymmetric chunks: one word of a pair contributes
two disjoint chunks, each half of it, and the other its positional grams of the
same length. A single edit leaves one of the chunks whole and moves it by one
place at most, so only words that share a chunk that way are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = r"[A-Za-zÀ-ÿ]"
#: Chunks shared by more words than this are dealt into parts.
GROUP_ROWS = 20_000


def document_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """(doc_id, word) of every maximal run of Latin letters in ``text``, A to Z in lower case.

    Runs of fewer than ``min_length`` letters are left out; a null text has none.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _grams(word: Column, length: Column, longer: int) -> Column:
    """The positional grams that a chunk can meet in a word that is ``longer`` by 0 or 1 than the chunk's own word."""
    own = length - longer
    half = F.floor(own / 2).cast("int")
    places = [F.struct(own.alias("length"), F.lit(chunk).alias("chunk"),
                       F.substring(word, half * chunk + shift + 1, half).alias("gram"))
              for chunk in (0, 1) for shift in range(longer + 1)]
    return F.array_distinct(F.array(*places))


def near_words(counted: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every pair (a, a_n, b, b_n) of ``counted`` words (word, n) that one edit turns into each other, once.

    Words need at least two characters. An edit inserts, deletes or replaces one
    code point.
    """
    sized = counted.select("word", "n", F.length("word").alias("length"))
    grams = sized.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("length").alias("b_length"), F.inline(
        F.concat(_grams(F.col("word"), F.col("length"), 0), _grams(F.col("word"), F.col("length"), 1))))
    chunks = sized.select(F.col("word").alias("a"), F.col("n").alias("a_n"),
                          F.inline(_grams(F.col("word"), F.col("length"), 0)))
    key = ["length", "chunk", "gram"]
    # At most one chunk in group_rows is that common.
    common = (chunks.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > group_rows)
              .select(*key, F.ceil(F.col("_n") / group_rows).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    chunks = chunks.join(common, key, "left").withColumn("_part", F.pmod(F.xxhash64("a"), parts)).drop("_parts")
    grams = grams.join(common, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    half = F.floor(F.col("length") / 2).cast("int")

    def begins(shift: int) -> Column:
        return F.substring("b", 1 + shift, half) == F.substring("a", 1, half)

    # Pairs that the first chunk finds are left to it.
    longer = F.col("b_length") > F.col("length")
    first = (F.col("chunk") == 0) | ~(begins(0) | (longer & begins(1)))
    pairs = chunks.join(grams, [*key, "_part"]).where((longer | (F.col("a") < F.col("b"))) & first)
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word with a form: the last word on the way from form to form."""
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        moved = cut_lineage(steps.join(onward, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        steps = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each distinct word with the frequent word it probably stands for: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence. Words shorter than ``min_length`` (2 at
    least) or rarer than ``min_count`` take no part. ``form`` is the most
    frequent word one edit away (ties to the first in code-point order) if it
    is at least ``ratio`` times as frequent, else null. ``root`` is the last word
    on the way from form to form, the word itself if it has no form. Null words
    are left out, and no words give an empty result.
    """
    counted = cut_lineage(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min_count))
    near = near_words(counted)
    # The most frequent neighbour is the least by negated count, then by word.
    ways = [F.struct(F.col(x).alias("word"), F.struct((-F.col(f"{y}_n")).alias("less"), F.col(y).alias("word")).alias("other"))
            for x, y in ("ab", "ba")]
    best = near.select(F.inline(F.array(*ways))).groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    linked = counted.join(best, "word", "left")
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = cut_lineage(linked.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                      F.when(frequent, F.col("best.word")).alias("form"),
                                      F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
