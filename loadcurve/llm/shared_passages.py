"""Removal of passages that documents share, found with compressed FM-indexes.

Texts are sequences of words, and a passage is any window of 35 of them that occurs
twice, in two documents or in one.  Windows go to the index of their anchor (see
``repeats``).  There the segments are streamed against the index: backward search
over its wavelet tree gives how far each position matches some other place, and runs
of windows above the threshold are reported.  All words they cover are removed, the
first occurrence included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.fm_index import FMIndex, repeated_windows
from loadcurve.llm.repeats import find_repeats, numbered, runs, span_cover
from loadcurve.llm.tables import read_table
from loadcurve.llm.words import find_words, slices

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(texts)
    return words.hashes(), words.first, words.start, words.end


def judge_words(table: pa.Table, window: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur twice among the segments, weighted by their copies."""
    pieces = table["piece"].combine_chunks()
    pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
    words = find_words(pieces.cast(pa.string()))
    values, names = np.unique(words.hashes(), return_inverse=True)
    # Symbol 0 closes each segment, so no match runs on into the next.
    symbols = np.zeros(len(names) + len(pieces), dtype=np.int64)
    symbols[np.arange(len(names)) + words.owner] = names + 1
    start = words.first[:-1] + np.arange(len(pieces))
    count = table["n"].to_numpy()
    weights = np.repeat(table["copies"].to_numpy(), words.counts + 1)
    index = FMIndex(symbols, len(values) + 1, weights)
    at, n = runs(repeated_windows(index, symbols, start, count, window))
    row = np.searchsorted(start, at, side="right") - 1
    return row, table["start"].to_numpy()[row] + at - start[row], n


def shared_spans(docs: DataFrame) -> DataFrame:
    """``key`` and ``spans`` of (start, n): runs of window starts, counted in words."""
    return find_repeats(docs.select(F.col("key").alias("doc_id"), "text"), read_words, judge_words,
                        WINDOW_WORDS, ANCHOR_WORDS, keep_first=False).withColumnRenamed("doc_id", "key")


def kept_words(texts: pa.Array, spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and removed words of each text, and what is left: bytes and their offsets.

    Kept words are joined by one space.
    """
    words = find_words(texts)
    gone = span_cover(spans, words.first, WINDOW_WORDS)
    stay = np.flatnonzero(~gone)
    owner = words.owner[stay]
    depth = np.zeros(len(words.data) + 2, dtype=np.int64)
    depth[words.start[stay]] += 1
    data = np.append(words.data, 0).astype(np.uint8)
    # The byte after a kept word becomes the space before the next one of the same text.
    joint = words.end[stay]
    linked = np.append(owner[1:] == owner[:-1], False)[:len(stay)]
    data[joint[linked]] = 32
    np.add.at(depth, joint + linked, -1)
    keep = np.cumsum(depth[:-1]) > 0
    left = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    removed = np.bincount(words.owner[gone], minlength=len(texts))
    return words.counts, removed, data[keep], left


def passage_report(docs: DataFrame) -> DataFrame:
    """What removal leaves of each text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words
    joined by one space.  A null text has no words.  Rows that share a doc_id
    or have none are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, removed, data, left = kept_words(batch.column("text"), batch.column("spans"))
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(left, left[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = numbered(docs.select("doc_id", "text"))
    return docs.join(shared_spans(docs), "key", "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_passages(docs: DataFrame) -> DataFrame:
    """The documents without shared passages.

    Texts without any are unchanged.  Others keep their remaining words, joined by one
    space; a document of which nothing is left goes.  Other columns stay as they are.
    """
    def strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])
        parts = []
        for part in slices([batch]):
            _, removed, data, left = kept_words(part.column("text"), part.column("spans"))
            parts.append(pa.array(
                [bytes(data[a:b]).decode() if r else t.as_py()
                 for t, r, a, b in zip(part.column("text"), removed, left, left[1:])], pa.string()))
        return pa.concat_arrays(parts)

    columns = docs.columns
    rows = numbered(docs.select(F.struct(*columns).alias("row"), "doc_id", "text"))
    found = rows.join(shared_spans(rows), "key", "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.arrow_udf(strip, "string")("text", "spans"))
    return found.withColumn("left", text).where("left IS NULL OR left <> '' OR text = ''").select(
        F.col("row").withField("text", F.col("left")).alias("row")).select("row.*")


def corpus_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of the corpus is shared text."""
    return passage_report(read_table(spark, folder, "documents"))
