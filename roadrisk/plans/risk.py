"""Where accidents concentrate, and what makes them harm people."""

from __future__ import annotations

import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.geo import valid_point
from roadrisk.operators.sinks import replace_table, table_location
from roadrisk.schemas import CATEGORICAL_FEATURES
from roadrisk.sources import tables

#: Cells per degree of latitude and longitude: about 220 m each way at 44 degrees north.
LAT_CELLS, LON_CELLS = 500, 350
#: First year that is scored and not learned from.
SCORED_YEAR = 2016
HASHED_FEATURES = 1 << 16
#: Scores stay this far from 0 and 1.
MARGIN = 1e-6


def harmed() -> Column:
    """1 if the accident injured or killed someone, else 0; null if either number is missing."""
    hurt, killed = F.col("personsinjured"), F.col("personskilled")
    return F.when(hurt.isNotNull() & killed.isNotNull(), ((hurt > 0) | (killed > 0)).cast("int"))


def hotspot_cells(collisions: DataFrame) -> DataFrame:
    """(lat_cell, lon_cell, n, score): accidents per map cell with the Getis-Ord Gi* score of its neighbourhood.

    An accident counts once per cell, however often its record was sent. The
    score is null where it is not defined: for a single cell, for equal counts
    everywhere, and for a cell that neighbours all others.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    cells = (collisions.where(valid_point(lat, lon) & ((lat != 0) | (lon != 0)))
             .select(F.floor(lat * LAT_CELLS).alias("lat_cell"), F.floor(lon * LON_CELLS).alias("lon_cell"), "collision_id")
             .distinct().groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n")))
    total = cells.agg(F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"),
                      F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    count, n, squares = total["cells"], total["n"] or 0, total["squares"] or 0
    # In whole numbers, so that equal counts give exactly 0.
    spread = math.sqrt(count * squares - n * n) / count if count else 0.0
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (cells.withColumn("i", F.explode(step)).withColumn("j", F.explode(step))
              .select((F.col("lat_cell") + F.col("i")).alias("lat_cell"), (F.col("lon_cell") + F.col("j")).alias("lon_cell"),
                      "n", F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("n")).alias("own")))
    sums = around.groupBy("lat_cell", "lon_cell").agg(
        F.max("own").alias("n"), F.sum("n").alias("t"), F.count(F.lit(1)).alias("w")).where("n IS NOT NULL")
    w = F.col("w").cast("double")
    score = (F.col("t") - (n / count if count else 0.0) * w) / (
        F.lit(spread) * F.sqrt((count * w - w * w) / max(count - 1, 1)))
    defined = F.lit(count > 1 and spread > 0) & (F.col("w") < count)
    return sums.select("lat_cell", "lon_cell", "n", F.when(defined, score).alias("score"))


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells with their accidents and hot-spot score."""
    return hotspot_cells(tables.collisions(spark, data_dir))


def factor_odds(history: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratio of harm per contributing factor, with its 95 % interval.

    Accidents are compared within strata of the same borough, time of day and
    vehicle type; the interval follows Robins, Breslow and Greenland. Rows with
    a missing value or factor 'unknown' are left out.
    """
    strata = ["borough", "time_of_day", "v1type"]
    rows = history.select(*[F.lower(F.trim(F.col(c))).alias(c) for c in ["v1factor", *strata]], harmed().alias("y"))
    cells = rows.dropna().where("v1factor <> 'unknown'").groupBy("v1factor", *strata).agg(
        F.sum("y").alias("a"), F.sum(1 - F.col("y")).alias("b"))
    totals = cells.groupBy(*strata).agg(F.sum("a").alias("hurt"), F.sum("b").alias("safe"))
    a, b, m = (F.col(x).cast("double") for x in ("a", "b", "m"))
    c, d = F.col("hurt") - a, F.col("safe") - b
    parts = (cells.join(totals, strata).withColumn("m", F.col("hurt") + F.col("safe"))
             .select("v1factor", "a", "b", (a * d / m).alias("r"), (b * c / m).alias("s"),
                     ((a + d) / m).alias("p"), ((b + c) / m).alias("q")))
    sums = parts.groupBy("v1factor").agg(
        F.sum(F.col("a") + F.col("b")).alias("n"), F.sum("a").alias("harmed"), F.sum("r").alias("r"), F.sum("s").alias("s"),
        F.sum(F.col("p") * F.col("r")).alias("pr"), F.sum(F.col("p") * F.col("s") + F.col("q") * F.col("r")).alias("mixed"),
        F.sum(F.col("q") * F.col("s")).alias("qs"))
    r, s = F.col("r"), F.col("s")
    odds = F.when(s > 0, r / s)
    width = F.when((r > 0) & (s > 0), 1.96 * F.sqrt(
        F.col("pr") / (2 * r * r) + F.col("mixed") / (2 * r * s) + F.col("qs") / (2 * s * s)))
    return sums.select("v1factor", "n", "harmed", odds.alias("odds_ratio"), (odds * F.exp(-width)).alias("ci_low"),
                       (odds * F.exp(width)).alias("ci_high"))


def factor_injury_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each contributing factor raises the odds of harm, over the saved matched accidents."""
    return factor_odds(tables.read_table(spark, data_dir, "matched_history"))


FACTOR_INJURY_ODDS_SQL = """
WITH t AS (SELECT lower(trim(v1factor)) AS f, lower(trim(borough)) AS g, lower(trim(time_of_day)) AS h, lower(trim(v1type)) AS v,
                  (personsinjured > 0 OR personskilled > 0)::INT AS y
           FROM matched_history WHERE personsinjured IS NOT NULL AND personskilled IS NOT NULL),
k AS (SELECT * FROM t WHERE f <> 'unknown' AND g IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL),
z AS (SELECT g, h, v, count(*)::DOUBLE AS m, sum(y)::DOUBLE AS hurt FROM k GROUP BY ALL),
x AS (SELECT f, m, sum(y)::DOUBLE AS a, count(*)::DOUBLE - sum(y) AS b, any_value(hurt) - sum(y) AS c,
             m - any_value(hurt) - count(*) + sum(y) AS d FROM k JOIN z USING (g, h, v) GROUP BY f, g, h, v, m),
u AS (SELECT f, sum(a + b)::BIGINT AS n, sum(a)::BIGINT AS harmed, sum(a * d / m) AS r, sum(b * c / m) AS s,
             sum((a + d) / m * a * d / m) AS pr, sum((a + d) / m * b * c / m + (b + c) / m * a * d / m) AS mixed,
             sum((b + c) / m * b * c / m) AS qs FROM x GROUP BY f),
w AS (SELECT *, CASE WHEN r > 0 AND s > 0 THEN 1.96 * sqrt(pr / (2 * r * r) + mixed / (2 * r * s) + qs / (2 * s * s)) END AS e FROM u)
SELECT f AS v1factor, n, harmed, CASE WHEN s > 0 THEN r / s END AS odds_ratio,
       CASE WHEN s > 0 THEN r / s * exp(-e) END AS ci_low, CASE WHEN s > 0 THEN r / s * exp(e) END AS ci_high FROM w"""

ACCIDENT_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(latitude * {LAT_CELLS}) AS BIGINT) AS lat_cell, CAST(floor(longitude * {LON_CELLS}) AS BIGINT) AS lon_cell,
                  count(DISTINCT collision_id) AS n FROM collisions
           WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
             AND NOT (latitude = 0 AND longitude = 0) GROUP BY ALL),
g AS (SELECT count(*)::DOUBLE AS k, avg(n) AS mean, sqrt(greatest(avg(n * n) - avg(n) * avg(n), 0)) AS s, min(n) = max(n) AS flat FROM c),
t AS (SELECT c.lat_cell, c.lon_cell, any_value(c.n) AS n, sum(o.n) AS t, count(*)::DOUBLE AS w
      FROM c JOIN c o ON o.lat_cell BETWEEN c.lat_cell - 1 AND c.lat_cell + 1 AND o.lon_cell BETWEEN c.lon_cell - 1 AND c.lon_cell + 1
      GROUP BY 1, 2)
SELECT lat_cell, lon_cell, n, CASE WHEN k > 1 AND w < k AND NOT flat
       THEN (t - mean * w) / (s * sqrt((k * w - w * w) / (k - 1))) END AS score FROM t, g"""


def fit_risk_model(history: DataFrame, before: int = SCORED_YEAR) -> PipelineModel:
    """Learn the chance of harm from accidents of earlier years with known outcome.

    The features are hashed texts, so values never seen in training are valid input.
    They are not standardised, so rare values weigh little.
    """
    train = history.where(F.col("accidentyear") < before).withColumn("label", harmed()).dropna(subset=["label"])
    return Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORICAL_FEATURES, outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(regParam=0.003, maxIter=50, standardization=False)]).fit(_texts(train))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: F.coalesce(F.lower(F.trim(F.col(c))), F.lit("")) for c in CATEGORICAL_FEATURES})


def score_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``, the estimated chance of harm, strictly between 0 and 1."""
    chance = vector_to_array("probability")[1]
    scored = model.transform(_texts(rows))
    return scored.withColumn("probability", F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)))


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the accidents of 2016 with a model of earlier years.

    The model is saved and read back; table ``injury_risk_report`` holds its mean
    logarithmic loss beside that of giving every accident the same chance.
    """
    history = tables.read_table(spark, data_dir, "matched_history")
    path = f"{table_location(spark, 'injury_risk_model')}/version-{uuid.uuid4().hex[:12]}"
    fit_risk_model(history).save(path)
    scored = score_risk(PipelineModel.load(path), history.where(F.col("accidentyear") == SCORED_YEAR))
    out = replace_table(scored.select("record_id", "probability", harmed().alias("outcome")), "injury_risk_scores")
    share = history.where(F.col("accidentyear") < SCORED_YEAR).agg(F.avg(harmed())).first()[0]
    share = min(max(share, MARGIN), 1 - MARGIN)

    def loss(p: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("outcome") == 1, p).otherwise(1 - p)))

    known = out.where("outcome IS NOT NULL")
    replace_table(known.agg(loss(F.col("probability")).alias("model_loss"), loss(F.lit(share)).alias("constant_loss")),
                  "injury_risk_report")
    return out.select("record_id", "probability")
