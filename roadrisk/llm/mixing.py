"""Mix sources to target weights with repeatable weighted sampling.

Each source gets a budget of words. A budget above the source's size takes
complete passes over it first; what is left is filled by weighted sampling
without replacement: every document draws an exponential key divided by its
quality weight, and documents are taken in key order until the budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.text import word_count
from roadrisk.operators.sizing import broadcast_if_small
from roadrisk.session import cut_lineage
from roadrisk.sources.tables import read_table

#: Weights dealt to the sources in name order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mixture as a share of all words.
MIXTURE_SHARE = 1.5
#: Most passes over one source.
MAX_EPOCHS = 2.0
#: Slices of the key range; only the slice where a budget ends is put in order.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIXTURE_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` words to one row per source (source, source_size).

    Targets are proportional to the weights but stop at ``max_epochs`` times
    the source; the excess goes to the others by weight. With sources ordered
    by limit over weight, the common level is found with running sums instead
    of repeated resharing. The windows span one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    s = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_level", (
        F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(full), F.lit(0.0))
    ) / F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    s = s.withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_limit") / F.col("_weight"), F.col("_level")))
                     .over(everything))
    target = F.least("_limit", F.col("_weight") * F.coalesce("_level", F.lit(float("inf"))))
    return s.select("source", "source_size", target.alias("target"))


def quality_weight(text: Column) -> Column:
    """Share of a text's characters that are letters, their marks, digits or white space, 0.05 at least."""
    solid = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\p{L}\p{M}\p{N}]+", ""))
    return F.greatest(F.lit(0.05), 1 - solid / F.greatest(F.length(text), F.lit(1)))


def mix_documents(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                  share: float = MIXTURE_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words taken of every document: doc_id, source, size, source_size, target, taken.

    ``taken`` is 0, a whole number of passes over the document, or, for the one
    document of a source at which the budget ends, the words still missing. So
    each source's sum meets its target to a word. Null and empty texts have
    size 0 and are never taken; a null source is a source of its own; rows that
    repeat an id are documents of their own. The draw depends on id, text size and
    ``seed`` alone.
    """
    size = word_count(F.col("text"))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    sized = docs.select("doc_id", "source", size.alias("size"),
                        F.coalesce(quality_weight(F.col("text")), F.lit(0.05)).alias("_quality"))
    # One pass over the texts; all that follows reads this narrow table.
    sized = cut_lineage(sized.withColumn("_key", -F.log(draw) / F.col("_quality"))
                        .withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES)).drop("_quality"))

    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share,
                             max_epochs)
    targets = targets.withColumn("_epochs", F.floor(F.col("target") / F.nullif("source_size", F.lit(0)))).withColumn(
        "_budget", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_words").over(running), F.lit(0)))
    # The slice where the budget ends: the last one that starts below it.
    targets = targets.withColumnRenamed("source", "_source")
    plan = (targets.join(slices, F.col("_source").eqNullSafe(F.col("source")))
            .groupBy(*targets.columns)
            .agg(F.max(F.when(F.col("_before") < F.col("_budget"), F.struct("_before", "_slice"))).alias("_at"))
            .select(*targets.columns, F.col("_at._slice").alias("_end"), F.col("_at._before").alias("_before")))
    plan, _ = broadcast_if_small(cut_lineage(plan), 200)

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    last = rows.where(F.col("_slice") == F.col("_end"))
    order = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("_room", F.col("_budget") - F.col("_before") - F.coalesce(F.sum("size").over(order), F.lit(0)))
    rest = rows.where(F.coalesce(F.col("_slice") != F.col("_end"), F.lit(True))).withColumn(
        "_room", F.when(F.col("_slice") < F.col("_end"), F.col("size")).otherwise(0))
    part = F.greatest(F.lit(0), F.least("size", "_room"))
    return last.unionByName(rest).select(
        "doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.coalesce("_epochs", F.lit(0)) * F.col("size") + part).cast("long").alias("taken"))


def materialise(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixture as rows: every document as often as the mixture takes it, columns unchanged.

    The document at which a source's budget ends is kept whole. Copies of an id
    that repeats in ``docs`` are told apart by source and size.
    """
    plan = mix_documents(docs, seed).where("taken > 0").groupBy(
        "doc_id", F.col("source").alias("_source"), F.col("size").alias("_size")).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    # Packed, so that no column of the documents meets one of the plan.
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("_document"))
    rows = rows.join(plan.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                     & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    return rows.select("_document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all of ``documents``: how many words of each the mixture takes."""
    return mix_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
