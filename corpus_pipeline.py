"""Prepare a text corpus for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, data_dir) and returns the next stage's
documents. ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm import bpe, mixing, privacy, rules, simhash
from roadrisk.session import checkpoint_root
from roadrisk.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base test or the learned quality rules reject."""
    return rules.kept_documents(docs, rules.fit_rules(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest id."""
    return simhash.distinct_documents(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind in square brackets."""
    return privacy.redact(docs, privacy.fit_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and select documents so that the sources meet their target weights."""
    return mixing.materialise(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text: doc_id, token count and ids as little-endian unsigned 32-bit integers."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return bpe.encode_documents(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
