"""Word, line and character statistics of whole texts, as native Spark expressions.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
#: Length in words of the windows whose repetition marks a text as repetitive; a power of two.
REPEAT_WINDOW = 8


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def _repeat_words(hashes: str, windows: str, ordered: str, places: str) -> list[tuple[str, Column]]:
    """Steps that count the words inside word windows found more than once in a text.

    Windows are compared by 64-bit hash. Sorting (hash, place) pairs puts equal
    windows side by side, so the work is n log n for any text. Only texts with
    a repeated window are sorted. A window's hash combines those of its halves,
    so hashes of 2, 4 and 8 words come from one pass over the text each.
    """
    k = REPEAT_WINDOW

    def doubled(column: str, step: int) -> Column:
        later = F.slice(column, step + 1, F.size(column))
        return F.zip_with(column, later, lambda a, b: F.xxhash64(a, b))

    def has_twin(e: Column, i: Column) -> Column:
        before, after = F.get(F.col(ordered), i - 1), F.get(F.col(ordered), i + 1)
        return (F.coalesce(before["h"] == e["h"], F.lit(False))
                | F.coalesce(after["h"] == e["h"], F.lit(False)))

    def newly_covered(p: Column, i: Column) -> Column:
        return F.least(F.lit(k), F.coalesce(F.get(F.col(places), i + 1) - p, F.lit(k)))

    complete = F.greatest(F.size(hashes) - k + 1, F.lit(0))
    return [
        ("_pairs", doubled(hashes, 1)),
        ("_fours", doubled("_pairs", 2)),
        (windows, F.slice(doubled("_fours", 4), F.lit(1), complete)),
        (ordered, F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                         F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))),
        (places, F.array_sort(F.transform(F.filter(ordered, has_twin), lambda e: e["i"]))),
        ("n_repeat_words", F.coalesce(F.aggregate(F.transform(places, newly_covered), F.lit(0),
                                                  lambda a, x: a + x), F.lit(0)).cast("long")),
    ]


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks",
              "n_distinct_words"]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` plus the text's statistics, all long; the text itself is dropped.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines that hold
    a word and equal an earlier line, ``n_repeat_words`` words inside 8-word
    windows that occur twice or more and ``n_marks``
    exclamation and question marks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select(*keep, text.alias("_text"), words(text).alias("_words"),
                     F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(BLANKS)) != "").alias("_lines"))
    df = df.select(
        *keep, F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_text", F.lit("[!?]")).cast("long").alias("n_marks"))
    df = df.withColumn("n_distinct_words", F.size(F.array_distinct("_hashes")).cast("long"))
    for name, step in _repeat_words("_hashes", "_windows", "_ordered", "_places"):
        df = df.withColumn(name, step)
    # A later filter on a statistic would be moved below the steps above and then repeat them for every word.
    # The row number is not deterministic, which keeps such filters here.
    return df.withColumn("_row", F.monotonically_increasing_id()).where("_row >= 0").select(*keep, *STATISTICS)


def ratios() -> dict[str, Column]:
    """Length-free shares of the statistics, as inputs of a learner; 0 for an empty text."""
    def share(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0)).cast("double")

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "mark_share": share("n_marks", "n_words"),
        "distinct_word_share": share("n_distinct_words", "n_words"),
    }
