"""Quality rules: an ordered list of threshold rules learned from labelled statistics.

Sequential covering grows one conjunction of thresholds at a time on two
thirds of the labelled rows, prunes it on the other third, and removes the
rows it covers before the next one. The list becomes a Spark conditional
expression, so scoring runs inside the JVM over any number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.sampling import labelled_sample
from roadrisk.llm.text import ratios, with_statistics
from roadrisk.sources.tables import read_table

#: Most labelled rows the rules are learned from.
MAX_TRAINING_ROWS = 20_000
#: A rule is kept only if at least this share of the rows it covers is bad.
MIN_PRECISION = 0.9
MIN_COVER = 5


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` if ``above`` else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def expression(self, columns: dict[str, Column]) -> Column:
        c = columns[self.feature]
        return c >= F.lit(self.threshold) if self.above else c < F.lit(self.threshold)

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x >= self.threshold if self.above else x < self.threshold


@dataclass
class DecisionList:
    """Rules tried in order; a document that meets any of them is rejected."""

    rules: list[tuple[Condition, ...]] = field(default_factory=list)

    def expression(self, columns: dict[str, Column]) -> Column:
        """Number of the first rule met, from 1; 0 if none is."""
        out = None
        for i, rule in enumerate(self.rules, 1):
            met = rule[0].expression(columns)
            for c in rule[1:]:
                met = met & c.expression(columns)
            out = F.when(met, i) if out is None else out.when(met, i)
        return F.lit(0) if out is None else out.otherwise(0)


def _covered(rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for c in rule:
        out &= c.covers(table)
    return out


def _candidates(table: dict[str, np.ndarray]) -> list[Condition]:
    grid = np.linspace(0, 1, 41)[1:-1]
    return [Condition(name, above, float(t)) for name, x in table.items()
            for t in np.unique(np.quantile(x, grid)) for above in (True, False)]


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> tuple[Condition, ...]:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: tuple[Condition, ...] = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < max_conditions and (~bad[inside]).any():
        here = {k: x[inside] for k, x in table.items()}
        hit = bad[inside]
        before = np.log2(max(hit.mean(), 1e-9))
        best, gain = None, 1e-6
        for c in _candidates(here):
            m = c.covers(here)
            p = int(hit[m].sum())
            if p >= MIN_COVER and (g := p * (np.log2(p / m.sum()) - before)) > gain:
                best, gain = c, g
        if best is None:
            break
        rule += (best,)
        inside &= best.covers(table)
    return rule


def _worth(rule, table, bad) -> float:
    m = _covered(rule, table, len(bad))
    p = int(bad[m].sum())
    return (p - (int(m.sum()) - p)) / max(int(m.sum()), 1)


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12,
                max_conditions: int = 4) -> DecisionList:
    """Learn an ordered rule list for the ``bad`` rows; no bad rows give an empty list.

    Every third row prunes and judges rules, the others grow them.
    """
    out = DecisionList()
    judge = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while len(out.rules) < max_rules:
        grow, prune = left & ~judge, left & judge
        if bad[grow].sum() < MIN_COVER:
            break
        rule = _grow({k: x[grow] for k, x in table.items()}, bad[grow], max_conditions)
        held = {k: x[prune] for k, x in table.items()}
        while len(rule) > 1 and _worth(rule[:-1], held, bad[prune]) >= _worth(rule, held, bad[prune]):
            rule = rule[:-1]
        m = _covered(rule, table, len(bad)) & left
        if not rule or m.sum() < MIN_COVER or any(
                bad[s].mean() < MIN_PRECISION for s in (m, m & judge) if s.any()):
            break
        out.rules.append(rule)
        left &= ~m
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DecisionList:
    """Learn rules from at most ``max_rows`` documents whose ``labels.quality`` is 0 (bad) or 1 (good)."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    stats = with_statistics(sample, ["doc_id", "label"])
    columns = ratios()
    rows = stats.select("doc_id", "label", *[c.alias(k) for k, c in columns.items()]).collect()
    rows.sort(key=lambda r: tuple(r))
    table = {k: np.array([r[k] for r in rows], dtype=float) for k in columns}
    return learn_rules(table, np.array([r["label"] == 0 for r in rows], dtype=bool))


def judge_documents(docs: DataFrame, rules: DecisionList, keep: list[str]) -> DataFrame:
    """Statistics of every text with ``base_failed``, the number of the rule met (``rule``) and ``kept``.

    The fixed base test fails texts of under 20 words and texts with more than
    30% of their words in repeated 8-word windows.
    """
    stats = with_statistics(docs, keep)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (stats.withColumn("base_failed", failed)
            .withColumn("rule", rules.expression(ratios()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def kept_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows of ``docs`` that pass the base test and every rule, columns unchanged."""
    # Packed, so that no column of the documents meets a statistic of the same name.
    packed = docs.select("text", F.struct(*docs.columns).alias("_document"))
    return judge_documents(packed, rules, ["_document"]).where("kept").select("_document.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base test and rules learned from the labelled ones.

    One row per row of ``documents``. Null and empty texts have no words and
    fail the base test; equal texts get equal verdicts; an empty table gives an
    empty result.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judge_documents(docs, fit_rules(docs, labels), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule")
