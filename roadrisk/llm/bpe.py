"""Byte-level BPE over whole documents with a local rank file.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
The rank file is read once by the driver program and sent to the tasks, so
executors need no copy; a vocabulary is a few hundred kilobytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.sources.tables import read_table

#: The pattern the vocabulary was built with: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 100_000
#: A white-space run always starts a new match, so a text may be cut before it.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: Runs of white space this long are matched here; the tokenizer's pattern tries every length of them and can fail.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

_encodings: dict[int, object] = {}


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encoding(rank_file: bytes):
    """The tokenizer of a rank file's content, built once per Python process."""
    import tiktoken

    key = hash(rank_file)
    if key not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        _encodings[key] = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[key]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces that encode independently to the same ids as the whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(codec, text: str) -> bytes:
    """The ids of a whole text.

    A long run of white space is one match by itself, but for its last
    character, which belongs to what follows, if anything does.
    """
    ids, start = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [codec.encode_ordinary(p) for p in pieces(text[start:run.start()])]
        ids.append(codec._encode_single_piece(text[run.start():end]))
        start = end
    ids += [codec.encode_ordinary(p) for p in pieces(text[start:])]
    return np.concatenate([np.asarray(i, dtype="<u4") for i in ids]).tobytes()


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, ids) of every text; a null or empty text has no ids. Special tokens are ordinary text."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in batches:
            ids = [encode_text(codec, t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in batches:
            texts = [codec.decode_bytes(np.frombuffer(i.as_py(), "<u4").tolist()) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again and digest both, one row per document."""
    ranks = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    both = decode_documents(encode_documents(docs, ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, by the rank file in the folder ``$TOKENIZER_DIR``."""
    return token_digests(read_table(spark, data_dir, "documents"))
