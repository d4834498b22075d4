"""Personal data in texts: exact patterns plus a trained character tagger.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. A bidirectional LSTM with CRF transitions, trained on labelled spans,
adds what looks like them but misses their exact form. Every kind holds a digit
or an ``@``, so the tagger reads the surroundings of those characters,
wherever they stand in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.tagger import Tagger, symbols
from roadrisk.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A match can only start at the start of a digit run, which keeps the search linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TRIGGER = re.compile(r"[0-9@]")

#: Characters read on both sides of a digit or @, window length, and step between windows of a long stretch.
CONTEXT, WINDOW, STEP = 16, 64, 32
#: Most documents the tagger is trained on, and the longest of them.
MAX_TRAINING_ROWS, MAX_TRAINING_CHARS = 2_000, 20_000
DECODED_ROWS = 4_096

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks from each @ back over the local part, so long words cost no repeated scans."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        free = m.end() if m else at + 1
        if m:
            yield start, m.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns in order of start, then kind; matches of different kinds may overlap."""
    out = [(a, b, 0) for a, b in _emails(text)]
    if TRIGGER.search(text):
        for m in IP.finditer(text):
            parts = (p.lstrip("0") or "0" for p in m[0].split("."))
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                out.append((*m.span(), 1))
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((*m.span(), 2))
        for m in PHONE.finditer(text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                out.append((*m.span(), 3))
    return sorted(out, key=lambda s: (s[0], s[2]))


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every digit and @ with context on both sides."""
    out, end = [], -CONTEXT
    for m in TRIGGER.finditer(text):
        at = m.start()
        if at + CONTEXT >= end:
            start = max(0, at - CONTEXT) if at - CONTEXT >= end else out[-1] + STEP
            out.append(start)
            end = start + WINDOW
    return out


def _window_symbols(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([codes, np.zeros(WINDOW, dtype=codes.dtype)])
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def train_tagger(texts: list[str], spans: list[list[Span]], rounds: int = 200) -> Tagger:
    """Fit a tagger to labelled spans. Tags: 0 outside, then begin and inside of each kind."""
    inputs, targets = [], []
    for text, found in zip(texts, spans, strict=True):
        if starts := windows(text):
            tags = np.zeros(len(text) + WINDOW, dtype=np.int64)
            for a, b, kind in found:
                tags[a:b] = 2 * kind + 2
                tags[a] = 2 * kind + 1
            inputs.append(_window_symbols(symbols(text), starts))
            targets.append(tags[np.array(starts)[:, None] + np.arange(WINDOW)])
    tagger = Tagger(2 * len(KINDS) + 1)
    return tagger.fit(np.concatenate(inputs), np.concatenate(targets), rounds) if inputs else tagger


def _merge(starts: list[int], tags: np.ndarray, length: int) -> list[Span]:
    """Reconcile overlapping windows: each character takes its tag from the window it is most central in."""
    places = np.array(starts)[:, None] + np.arange(WINDOW)
    central = np.broadcast_to(np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]), places.shape)
    order = np.lexsort((central.ravel(), places.ravel()))
    where, what = places.ravel()[order], tags.ravel()[order]
    last = np.append(where[1:] != where[:-1], True) & (where < length)
    where, what = where[last], what[last]
    where, what = where[what > 0], what[what > 0]
    kind, begins = (what - 1) // 2, (what - 1) % 2 == 0
    fresh = np.concatenate([[True], begins[1:] | (kind[1:] != kind[:-1]) | (np.diff(where) > 1)])[: len(where)]
    firsts = np.flatnonzero(fresh)
    lasts = np.append(firsts[1:], len(where))[: len(firsts)] - 1
    return [(int(where[a]), int(where[b]) + 1, int(kind[a])) for a, b in zip(firsts, lasts, strict=True)]


def _whole_runs(text: str, spans: list[Span]) -> list[Span]:
    """Widen tagged spans to the ends of the letter and digit runs they cut; spans then overlapped are dropped."""
    out, free = [], 0
    for a, b, kind in spans:
        if a < free:
            continue
        while a > free and text[a].isalnum() and text[a - 1].isalnum():
            a -= 1
        while b < len(text) and text[b].isalnum() and text[b - 1].isalnum():
            b += 1
        out.append((a, b, kind))
        free = b
    return out


def find_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int, bool]]]:
    """All spans (start, end, kind, exact) of each text: pattern matches, and tagged spans that overlap none of them."""
    plans = [(i, s) for i, t in enumerate(texts) if (s := windows(t))]
    inputs = [_window_symbols(symbols(texts[i]), s) for i, s in plans]
    tags = np.zeros((0, WINDOW), dtype=np.int64)
    if inputs:
        rows = np.concatenate(inputs)
        tags = np.concatenate([tagger.decode(rows[i:i + DECODED_ROWS]) for i in range(0, len(rows), DECODED_ROWS)])
    tagged, at = {}, 0
    for i, starts in plans:
        tagged[i] = _whole_runs(texts[i], _merge(starts, tags[at:at + len(starts)], len(texts[i])))
        at += len(starts)
    out = []
    for i, text in enumerate(texts):
        exact = pattern_spans(text) if i in tagged else []
        ends = np.maximum.accumulate([b for _, b, _ in exact]) if exact else np.zeros(0)
        begins = np.array([a for a, _, _ in exact])
        more = []
        for a, b, kind in tagged.get(i, []):
            # Among exact spans that start before this one ends, does any reach into it?
            k = int(np.searchsorted(begins, b))
            if TRIGGER.search(text, a, b) and not (k and ends[k - 1] > a):
                more.append((a, b, kind, False))
        out.append(sorted([*((*s, True) for s in exact), *more], key=lambda s: (s[0], s[2])))
    return out


def fit_documents(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Tagger:
    """Train on at most ``max_rows`` documents that hold a digit or @, labelled by the exact patterns.

    A document longer than ``MAX_TRAINING_CHARS`` gives the passage of that length around its first digit or @.
    """
    usable = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.substring(
        "text", F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - MAX_TRAINING_CHARS // 2, F.lit(1)),
        F.lit(MAX_TRAINING_CHARS)).alias("text"))
    # Chosen by id, so that only the chosen texts leave their tasks.
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = sorted(r["text"] for r in usable.join(F.broadcast(chosen), "doc_id").select("text").collect())
    return train_tagger(texts, [pattern_spans(t) for t in texts])


def personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, spans) of every whole text; a null or empty text has no spans.

    Spans are (start, end, kind, exact) in code points, end exclusive, by start
    and then kind. ``exact`` marks pattern matches.
    """
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("exact", pa.bool_())])

    def run(batches):
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            spans = [[{"start": a, "end": b, "kind": KINDS[k], "exact": x} for a, b, k, x in found]
                     for found in find_spans(texts, tagger)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<start:long,end:long,kind:string,exact:boolean>>")


def redact_text(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""
    out, free = [], 0
    for a, b, kind, _ in spans:
        if a >= free:
            out += [text[free:a], f"[{KINDS[kind]}]"]
        free = max(free, b)
    return "".join([*out, text[free:]])


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The same rows and columns with personal data masked in ``text`` and ``n_chars``, if present, recounted."""
    place, counted = docs.columns.index("text"), "n_chars" in docs.columns

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            clean = [None if t is None else redact_text(t, s) for t, s in zip(texts, found, strict=True)]
            yield batch.set_column(place, "text", pa.array(clean, pa.string()))

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if counted else out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all ``documents``: exact matches per kind, their digest, and every span found."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data(docs, fit_documents(docs)).withColumn("_exact", F.filter("spans", lambda s: s["exact"]))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("_exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("_exact"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
