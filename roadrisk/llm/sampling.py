"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    eligible: Column | None = None) -> DataFrame:
    """At most ``max_rows`` labelled documents as (doc_id, text, label), the lowest id hashes first.

    The ids are chosen before any text is read; the chosen list is at most
    ``max_rows`` ids long, which bounds what is broadcast. An id labelled more
    than once takes its smallest label; a null id or label takes no part.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .where(F.lit(True) if eligible is None else eligible)
              .groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
