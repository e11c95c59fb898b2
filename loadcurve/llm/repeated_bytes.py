"""Removal of repeated byte strings, found by suffix sorting.

Every text is a string of bytes.  A byte goes if a string of 100 bytes that covers it
also starts earlier: in a document with a smaller id, or before in the same one.  So
the first occurrence stays.  Strings go to the suffix array of their anchor (see
``repeats``), which the difference-cover method sorts; equal strings are then
neighbours, and adjacent prefixes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.repeats import find_repeats, numbered, runs, span_cover
from loadcurve.llm.suffixes import equal_prefix_groups, suffix_array
from loadcurve.llm.tables import read_table
from loadcurve.llm.words import mix, ranges, slices, text_bytes

LENGTH = 100
ANCHOR_BYTES = 24

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    at = np.arange(len(data))
    return _BYTE_HASHES[data], offsets, at, at + 1


def judge_bytes(table: pa.Table, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with an earlier occurrence among the segments."""
    count = table["n"].to_numpy().astype(np.int64)
    size = count + length - 1
    first = np.cumsum(size) - size
    data = np.frombuffer(b"".join(table["piece"].to_pylist()), dtype=np.uint8)
    row_of = np.repeat(np.arange(len(count)), size)
    is_start = np.zeros(len(data), dtype=bool)
    is_start[ranges(first, count)] = True

    order = suffix_array(data)
    order = order[is_start[order]]
    group = equal_prefix_groups(data, order, length)
    row = row_of[order]
    doc = table["doc_id"].to_numpy()[row]
    place = table["start"].to_numpy()[row] + order - first[row]
    ranked = np.lexsort((place, doc, group))
    later = np.ones(len(order), dtype=bool)
    later[ranked] = np.concatenate([[False], group[ranked][1:] == group[ranked][:-1]])[:len(order)]
    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[order[later]] = True
    # Runs of neighbouring segments are kept apart by the last bytes of each, which start nothing.
    at, n = runs(repeated[:-1])
    row = row_of[at]
    return row, table["start"].to_numpy()[row] + at - first[row], n


def byte_report(docs: DataFrame) -> DataFrame:
    """What removal leaves of each text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the remaining bytes.  A null text is empty.  Rows that
    share a doc_id or have none are documents of their own, ordered by text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            gone = span_cover(batch.column("spans"), offsets, LENGTH)
            total = np.concatenate([[0], np.cumsum(gone)])
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[offsets < len(data)]
            opens[edges] = gone[edges]
            opened = np.concatenate([[0], np.cumsum(opens)])
            left, kept = offsets - total[offsets], data[~gone]
            digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(left, left[1:])]
            numbers = [np.diff(x).astype(np.int64) for x in (offsets, total[offsets], opened[offsets])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, numbers), pa.array(digests, pa.string())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = numbered(docs.select("doc_id", "text"))
    # Texts are dealt by key twice, to cut segments and to remove spans.  With the same columns
    # and filter both times, Spark shuffles them once; so ids that serve as keys are added afterwards.
    texts = docs.where("key IS NOT NULL").select(F.col("key").alias("doc_id"), "text")
    spans = find_repeats(texts, read_bytes, judge_bytes, LENGTH, ANCHOR_BYTES, keep_first=True)
    left = texts.join(spans, "doc_id", "left").mapInArrow(
        run, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return left.join(docs.select("key", "doc_id"), "key").drop("key").select("doc_id", *left.columns[1:])


def corpus_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of the corpus repeats earlier text."""
    return byte_report(read_table(spark, folder, "documents"))
