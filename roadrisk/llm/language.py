"""Language identification by compression.

Each language is a Zstandard dictionary of raw sample text. A text is
compressed with every dictionary and takes the language that makes it
smallest; a narrow margin marks the guess as unsure.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.sampling import fold
from roadrisk.sources.tables import read_table

#: Documents learned from per language, and the characters taken from each.
SAMPLES = 60
MAX_SAMPLE_CHARS = 20_000
#: Long texts are compressed in pieces, so the dictionary matters to all of the text.
PIECE_BYTES = 2_000
LEVEL = 3
#: A lead of less than this share of the second-best size is unsure.
MIN_MARGIN = 0.01
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")


def _normal(text: str) -> list[str]:
    """The letter runs of a text in lower case; signs and digits say nothing of its language."""
    return LETTERS.findall(text.lower())


def learn_languages(docs: DataFrame, eligible: Column | None = None, samples: int = SAMPLES) -> dict[str, bytes]:
    """Sample words of every language in column ``lang``, from ``samples`` documents at most.

    The documents with the lowest id hashes are taken, chosen by id before
    their texts are fetched. Texts longer than ``MAX_SAMPLE_CHARS`` come after all
    others, and give a passage of that length from a place set by their id. Each
    language's words are shuffled, so a passage quoted from another language
    cannot match as a whole.
    """
    length, key = F.length("text"), F.xxhash64("doc_id")
    begin = F.pmod(key, F.greatest(length - MAX_SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    usable = docs.where(F.col("lang").isNotNull() & (length > 0) & (F.lit(True) if eligible is None else eligible)).select(
        "lang", "doc_id", (length > MAX_SAMPLE_CHARS).alias("long"),
        F.substring("text", begin, F.lit(MAX_SAMPLE_CHARS)).alias("text"))
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id", "long").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= samples).select("doc_id").distinct())
    rows = usable.select("lang", "doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        out.setdefault(r["lang"], []).extend(_normal(r["text"]))
    return {lang: b" ".join(w for _, _, w in sorted(
        (zlib.crc32(b"%d %b" % (i, w)), i, w) for i, w in enumerate(x.encode() for x in found)))
        for lang, found in out.items()}


def _compressors(samples: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for data in samples.values():
        words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
    return out


def identify_languages(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, sure) for every whole text.

    ``score`` grows from 0 to 1 with the lead over the second-best language.
    Texts that are null or without a letter get ``und`` and score 0, and so
    does everything if no language was learned. Ties go to the first language
    by name.
    """
    names = np.array([*samples, UNKNOWN], dtype=object)

    def run(batches):
        tools = _compressors(samples)
        for batch in batches:
            best, lead = [], []
            for t in batch.column("text"):
                data = " ".join(_normal(t.as_py() or "")).encode()
                if not tools or not data:
                    best.append(len(samples))
                    lead.append(0.0)
                    continue
                parts = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(p)) for p in parts) for c in tools])
                first = int(sizes.argmin())
                second = np.delete(sizes, first).min(initial=2 * sizes[first])
                best.append(first)
                lead.append((second - sizes[first]) / second)
            lead = np.array(lead)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(1 - np.exp(-lead / 0.05)),
                 pa.array(lead >= min_margin)], ["doc_id", "lang_pred", "score", "sure"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, sure boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents``, learning from three of four id folds."""
    docs = read_table(spark, data_dir, "documents")
    samples = learn_languages(docs, fold(F.col("doc_id"), 4) != 2)
    return identify_languages(docs, samples).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "sure")
