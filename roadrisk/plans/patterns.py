"""Patterns of circumstances over all saved matched accidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions.chance import meeting_probability
from roadrisk.operators import mining
from roadrisk.operators.sizing import spread
from roadrisk.schemas import CATEGORICAL_FEATURES
from roadrisk.session import cut_lineage
from roadrisk.sources import tables

#: A pattern recurs if it holds for one accident in this many.
RECURRING = 1000
#: A rule is tested if it holds for one accident in this many.
TESTED = 100
#: Share of false rules tolerated among the accepted ones.
FALSE_DISCOVERIES = 0.05


def _clean(column: str) -> Column:
    return F.btrim(F.replace(F.lower(column), F.lit("'"), F.lit("")), F.lit(", "))


def circumstances(history: DataFrame) -> DataFrame:
    """One transaction (cluster 0, items) per accident, with an item ``name=value`` for every known feature."""
    items = F.array_compact(F.array(*[F.when(_clean(c) != "", F.concat(F.lit(f"{c}="), _clean(c))) for c in CATEGORICAL_FEATURES]))
    return history.select(F.lit(0).alias("cluster"), items.alias("items"))


def _sets_held(transactions: DataFrame, n: int, one_in: int) -> DataFrame:
    """The sets that at least one of the ``n`` transactions in ``one_in`` holds."""
    # Mined a little below the limit, which whole numbers then decide exactly.
    return cut_lineage(mining.frequent_itemsets(transactions, (1 - 1e-9) / one_in).where(F.col("freq") * one_in >= n))


def recurring_patterns(transactions: DataFrame, one_in: int = RECURRING) -> DataFrame:
    """(items, freq) of the closed sets that at least one transaction in ``one_in`` holds."""
    return mining.closed_itemsets(_sets_held(transactions, transactions.count(), one_in)).select("items", "freq")


def significant_rules(transactions: DataFrame, one_in: int = TESTED, false_share: float = FALSE_DISCOVERIES) -> DataFrame:
    """Rules X => y that neither chance nor a simpler rule explains, with freq, confidence, lift and p_value.

    Every rule that one transaction in ``one_in`` holds is tested. Each item z of X
    must matter: among the transactions holding the rest of X, z and y must meet
    more often than chance explains. The weakest z gives the rule's p_value, and
    the Benjamini-Hochberg procedure over all tested rules decides which to keep.

    A transaction of k items holds at most k * 2^(k - 1) rules, so at most
    ``one_in`` times that many are tested, whatever the number of transactions.
    """
    n = transactions.count()
    sets = _sets_held(transactions, n, one_in).select("items", "freq")
    spark = transactions.sparkSession
    known = cut_lineage(sets.unionByName(spark.createDataFrame([([], n)], sets.schema)))

    def with_count(rows: DataFrame, items: str, out: str) -> DataFrame:
        return rows.join(known.select(F.col("items").alias(items), F.col("freq").alias(out)), items)

    rules = sets.where(F.size("items") > 1).select(F.col("items").alias("whole"), "freq", F.explode("items").alias("y"))
    rules = rules.select("*", F.array("y").alias("consequent"), F.array_remove("whole", F.col("y")).alias("antecedent"))
    rules = with_count(with_count(rules, "antecedent", "n_x"), "consequent", "n_y")
    parts = rules.withColumn("z", F.explode("antecedent")).select(
        "*", F.array_remove("antecedent", F.col("z")).alias("rest"), F.array_remove("whole", F.col("z")).alias("rest_y"))
    parts = cut_lineage(with_count(with_count(parts, "rest", "n_rest"), "rest_y", "n_rest_y"))
    chance = meeting_probability(F.col("n_rest"), F.col("n_x"), F.col("n_rest_y"), F.col("freq"))
    tested = cut_lineage(spread(parts).withColumn("p", chance).groupBy("antecedent", "consequent", "freq", "n_x", "n_y").agg(
        F.max("p").alias("p_value")))
    place = F.count("*").over(Window.orderBy("p_value"))
    limit = tested.select("p_value", place.alias("place")).where(
        F.col("p_value") * tested.count() <= F.col("place") * false_share).agg(F.max("p_value")).first()[0]
    confidence = F.col("freq") / F.col("n_x")
    return tested.where(F.col("p_value") <= F.lit(limit).cast("double")).select(
        "antecedent", "consequent", "freq", confidence.alias("confidence"), (confidence * n / F.col("n_y")).alias("lift"), "p_value")


def recurring_accident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of circumstances that recur, without fragments that only occur inside a larger one."""
    return recurring_patterns(circumstances(tables.read_table(spark, data_dir, "matched_history")))


def rules_beyond_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident patterns that hold beyond chance and that no simpler rule explains."""
    return significant_rules(circumstances(tables.read_table(spark, data_dir, "matched_history")))


def _item_sql(column: str) -> str:
    value = f"trim(replace(lower({column}), '''', ''), ', ')"
    return f"CASE WHEN {value} <> '' THEN '{column}=' || {value} END"


_SUBSETS_SQL = f"""t AS (
  SELECT list_sort(list_filter([{', '.join(map(_item_sql, CATEGORICAL_FEATURES))}], lambda x: x IS NOT NULL)) AS items
  FROM matched_history),
m AS (SELECT items, unnest(range(1, 1 << len(items))) AS mask FROM t),
s AS (SELECT list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS items FROM m)"""

RECURRING_ACCIDENT_PATTERNS_SQL = f"""WITH {_SUBSETS_SQL},
f AS (SELECT items, count(*) AS freq FROM s GROUP BY items HAVING {RECURRING} * count(*) >= (SELECT count(*) FROM t)),
w AS (SELECT items AS whole, freq, unnest(items) AS one FROM f WHERE len(items) > 1),
d AS (SELECT DISTINCT list_filter(whole, lambda x: x <> one) AS items, freq FROM w)
SELECT items, freq FROM f ANTI JOIN d USING (items, freq)"""

_LOG_CHOOSE = "(lgamma({0} + 1.0) - lgamma({1} + 1.0) - lgamma({0} - {1} + 1.0))"

RULES_BEYOND_CHANCE_SQL = f"""WITH {_SUBSETS_SQL},
f AS (SELECT items, count(*) AS freq FROM s GROUP BY items HAVING {TESTED} * count(*) >= (SELECT count(*) FROM t)
      UNION ALL SELECT []::VARCHAR[], (SELECT count(*) FROM t)),
r AS (SELECT items, freq, unnest(items) AS y FROM f WHERE len(items) > 1),
q AS (SELECT *, list_filter(items, lambda i: i <> y) AS x, unnest(list_filter(items, lambda i: i <> y)) AS z FROM r),
c AS (SELECT q.*, fx.freq AS a, fr.freq AS total, fy.freq AS b FROM q JOIN f fx ON fx.items = x
      JOIN f fr ON fr.items = list_filter(x, lambda i: i <> z) JOIN f fy ON fy.items = list_filter(q.items, lambda i: i <> z)),
g AS (SELECT DISTINCT total, a, b, freq FROM c),
h AS (SELECT *, unnest(range(greatest(freq, a + b - total), least(a, b) + 1)) AS k FROM g),
p AS (SELECT total, a, b, freq, least(1, sum(exp({_LOG_CHOOSE.format('a', 'k')} + {_LOG_CHOOSE.format('(total - a)', '(b - k)')}
        - {_LOG_CHOOSE.format('total', 'b')}))) AS p FROM h GROUP BY ALL),
w AS (SELECT x, y, freq, a, max(CASE WHEN p < 1e-300 THEN 0 ELSE p END) AS p FROM c JOIN p USING (total, a, b, freq) GROUP BY ALL),
o AS (SELECT *, count(*) OVER (ORDER BY p) AS place, count(*) OVER () AS m FROM w)
SELECT x AS antecedent, [y] AS consequent, o.freq, o.freq / a AS confidence,
       o.freq / a * (SELECT count(*) FROM t) / f.freq AS lift, p AS p_value
FROM o JOIN f ON f.items = [y] WHERE p <= (SELECT max(p) FROM o WHERE p * m <= {FALSE_DISCOVERIES} * place)"""
