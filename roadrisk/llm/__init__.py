"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface and the job that
applies it to the stored tables: exact top-k vector search, SimHash
near-duplicates, a quality classifier, chat formatting, source mixing,
language identification, byte-level BPE, learned quality rules, personal
data, repeated passages, conversation repair, near-duplicate vectors and
spelling variants.
"""
