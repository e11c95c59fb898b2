"""Quality rules for documents, built on compression ratios.

Text that repeats itself compresses far better than prose, and text without
structure (encoded data, random characters) hardly at all.  Each document is
compressed with zstandard as a whole and in fixed chunks, and its ratios must lie
in a band.  Short texts compress worse, so the band of a whole document depends on
its length.  A few base rules come first: too few words, or too many words in
passages that the document itself repeats.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import free_name, read_table
from loadcurve.llm.words import covered, find_words, mix, run_hashes, slices

# Compressed size over size of a whole text: (bytes from, lowest, highest).  Frame
# overhead makes ratios of very short texts exceed one, so they have no upper limit.
# The others lie 0.01 to 0.03 above the highest ratios of German, English, French and
# Spanish prose; random letters and digits come close to these only in short texts.
BANDS = (
    (0, 0.35, np.inf),
    (200, 0.30, 0.90),
    (300, 0.30, 0.82),
    (400, 0.30, 0.77),
    (600, 0.30, 0.72),
    (800, 0.25, 0.70),
    (1200, 0.25, 0.635),
    (1600, 0.25, 0.60),
    (2400, 0.25, 0.58),
    (3200, 0.22, 0.55),
    (4800, 0.22, 0.52),
    (6400, 0.22, 0.51),
    (12800, 0.15, 0.48),
)
CHUNK_BYTES = 4096
CHUNK_BAND = (0.20, 0.54)
# A document fails when at least this share of its chunks leave the band, so one
# table or code listing in a long text does no harm.
CHUNK_SHARE = 0.5

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")

VERDICT = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
           "n_repeat_words: long, ratio: double, n_bad_chunks: long, base_failed: boolean, "
           "kept: boolean>")


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if line in seen:
            repeats += 1
        elif not _BLANK.match(line):
            seen.add(line)
    return repeats


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])


def judge_chunks(text: np.ndarray, press: zstandard.ZstdCompressor) -> tuple[int, int]:
    """How many chunks a text has, and how many of them leave the band.

    What is left after the full chunks is judged as part of the text's last
    ``CHUNK_BYTES``.  If that is mostly a chunk already found bad, it is not counted again.
    A text shorter than a chunk has none; its ratio as a whole says the same.
    """
    full, rest = divmod(len(text), CHUNK_BYTES)
    starts = [k * CHUNK_BYTES for k in range(full)]
    if full and rest:
        starts.append(len(text) - CHUNK_BYTES)
    ratios = [len(press.compress(text[a:a + CHUNK_BYTES])) / CHUNK_BYTES for a in starts]
    bad = [not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in ratios]
    if full and 0 < rest < CHUNK_BYTES / 2 and bad[-2]:
        bad.pop()
    return len(bad), sum(bad)


def measure(texts: pa.Array) -> pa.StructArray:
    """Counts, ratios and the verdict for each text; a null text counts as empty."""
    words = find_words(texts)
    n_words = words.counts
    data, offsets = words.data, words.offsets
    n_bytes = np.diff(offsets)

    word_byte = covered(words.start, words.end, len(data)) if len(words.start) else data != data
    owner = words.owner.astype(np.uint64)
    windows = run_hashes(words.hashes(), REPEAT_WINDOW)
    last = REPEAT_WINDOW - 1
    at = np.flatnonzero(owner[:len(windows)] == owner[last:]) if len(windows) else np.zeros(0, int)
    keys = mix(windows[at] + owner[at] * np.uint64(0xD6E8FEB86659FD93))
    _, name, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[times[name] > 1] if len(at) else at
    repeat = covered(again, again + REPEAT_WINDOW, len(owner))

    press = zstandard.ZstdCompressor(level=3)
    ratio = np.ones(len(texts))
    chunks, bad_chunks = np.zeros((2, len(texts)), dtype=np.int64)
    for i in np.flatnonzero(n_bytes):
        own = data[offsets[i]:offsets[i + 1]]
        ratio[i] = len(press.compress(own)) / len(own)
        chunks[i], bad_chunks[i] = judge_chunks(own, press)

    n_repeat = per_text(repeat, words.first)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    band = np.searchsorted([b[0] for b in BANDS], n_bytes, side="right") - 1
    low, high = (np.array([b[k] for b in BANDS])[band] for k in (1, 2))
    chunks_fail = (chunks > 0) & (bad_chunks >= CHUNK_SHARE * chunks)
    kept = ~base_failed & (ratio >= low) & (ratio <= high) & ~chunks_fail
    columns = {
        "n_words": n_words.astype(np.int64),
        "word_chars": per_text(word_byte & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(_SYMBOLS[data], offsets),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], dtype=np.int64),
        "n_repeat_words": n_repeat,
        "ratio": ratio,
        "n_bad_chunks": bad_chunks,
        "base_failed": base_failed,
        "kept": kept,
    }
    return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def verdict(text: str) -> Column:
    """The measures and verdict of a text column, as one struct."""
    def judge(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([measure(part.column(0)) for part in slices([batch])])

    return F.arrow_udf(judge, VERDICT)(text)


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id`` with every measure and the verdict ``kept``, one row per document."""
    return docs.select("doc_id", verdict("text").alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows whose text passes, with their columns unchanged."""
    name = free_name(docs, "verdict")
    return docs.withColumn(name, verdict("text")).where(F.col(name)["kept"]).drop(name)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the corpus."""
    return quality_report(read_table(spark, folder, "documents"))
