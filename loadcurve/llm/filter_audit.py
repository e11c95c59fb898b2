"""How five text filters interact, whatever order they are applied in.

Each document fails a set of filters: its mask.  Counters of masks per part of the corpus
are all that is needed to tell, for every order of the filters, how many documents each
step removes and how many of these only it would have removed.

Four filters look at the text alone.  The fifth drops a text that a document with a
smaller id has too, which is only known once all files were seen.  So the corpus is
streamed in micro-batches with a state for every text: the smallest id so far and the
counters that its documents went to.  When a smaller id arrives later, the earlier entry
is taken back and entered again as a copy.

State and counters are append-only tables with one folder per micro-batch, written in
overwrite mode: a batch that is repeated after a failure replaces its own rows.  Later
entries of a text always have smaller ids, so its state is the entry with the smallest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.tables import read_table
from loadcurve.llm.words import SLICE_BYTES, find_words, mix, slices
from loadcurve.session import new_workspace
from loadcurve.sources.zones import path_exists
from loadcurve.streaming.jobs import file_stream, run_available

FILTERS = "ABCDE"
COPY = 16  # mask of filter E
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "#$%&*|"
FILES_PER_BATCH = 64

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_BLANK = b" \t\n\v\f\r"
KEY = ["part", "mask", "good", "toxic"]
COUNTS = "part string, mask int, good int, toxic int, n long, batch string"
STATE = "copy string, first long, part string, mask int, good int, toxic int, n long, batch string"
LAST_ID = (1 << 63) - 1


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text: words, capitals, code points and symbols; and the hashes of its words."""
    words = find_words(texts)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])
    data = words.data
    numbers = np.stack([words.counts, total((data >= 65) & (data <= 90)), total((data & 0xC0) != 0x80),
                        total(_SYMBOL[data])])
    return numbers, words.owner, words.hashes()


def distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Number of different hashes of each text."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owner[fresh], minlength=texts)


def parts_of(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a long text between words, into parts of about ``size`` bytes where it has blanks."""
    at = 0
    while len(text) - at > size:
        cut = min((c for c in (text.find(b, at + size) for b in (b" ", b"\n")) if c >= 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Mask of the filters A to D that each text fails; a null text is empty."""
    lengths = texts.cast(pa.large_string())
    if len(texts) == 1 and texts[0].is_valid and len(lengths[0].as_buffer()) > SLICE_BYTES:
        # One very long text: measured part by part, keeping only the different words.
        numbers, seen = np.zeros((4, 1), dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for part in parts_of(lengths[0].as_buffer().to_pybytes()):
            some, _, hashes = measure(pa.array([part], pa.large_binary()).view(pa.large_string()))
            numbers, seen = numbers + some, np.union1d(seen, hashes)
        different = np.array([len(seen)])
    else:
        numbers, owner, hashes = measure(texts)
        different = distinct(owner, hashes, len(texts))
    words, capitals, points, symbols = numbers
    fails = [words < MIN_WORDS, 100 * different < MIN_DISTINCT_PERCENT * words,
             100 * capitals > MAX_CAPITAL_PERCENT * points, symbols > 0]
    return sum(f.astype(np.int32) << k for k, f in enumerate(fails)).astype(np.int32)


def with_masks(docs: DataFrame) -> DataFrame:
    """``id``, ``part``, ``copy`` (a hash of the text) and ``mask`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "part", "copy")), pa.array(failed_filters(batch.column("text")))],
                ["id", "part", "copy", "mask"])

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        F.md5(text.cast("binary")).alias("copy"), text.alias("text")).mapInArrow(
        run, "id long, part string, copy string, mask int")


def count_batch(docs: DataFrame, labels: DataFrame, work: str, batch: str) -> None:
    """Add one micro-batch of documents to the state and the counters under ``work``."""
    spark = docs.sparkSession
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    rows = f"{work}/rows/batch={batch}"
    with_masks(docs).join(marks, "id", "left").select("copy", "id", "part", "mask", *known).write.mode(
        "overwrite").parquet(rows)
    rows = spark.read.parquet(rows)

    # The state of this batch's texts before it: one entry per text, or several with the same id.
    least = rows.groupBy("copy").agg(F.min("id").alias("new"))
    state = f"{work}/texts"
    before = spark.createDataFrame([], STATE)
    if path_exists(spark, state):
        before = spark.read.schema(STATE).parquet(state).where(F.col("batch") < batch)
    before = before.join(least, "copy").withColumn("old", F.min("first").over(Window.partitionBy("copy")))
    before = before.where(F.col("first") == F.col("old"))
    # Texts that get a smaller id, or further documents under the smallest one.
    still = before.where(F.col("old") < F.col("new")).select("copy").distinct()
    firsts = rows.join(least.join(still, "copy", "left_anti").select("copy", F.col("new").alias("id")), ["copy", "id"])
    firsts.groupBy("copy", F.col("id").alias("first"), *KEY).agg(F.count("*").alias("n")).write.mode(
        "overwrite").parquet(f"{state}/batch={batch}")
    firsts = spark.read.schema(STATE).parquet(f"{state}/batch={batch}")

    # Every document enters as a copy; then firsts move out, and earlier firsts move back in.
    entered = rows.groupBy(*KEY).agg(F.count("*").alias("n")).withColumn("mask", F.col("mask") + COPY)
    def moved(entries: DataFrame, sign: int) -> DataFrame:
        return entries.select(
            "part", "good", "toxic", F.explode(F.array(
                F.struct(F.col("mask"), (F.col("n") * sign).alias("n")),
                F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") * -sign).alias("n")))).alias("m")).select(
            "part", "m.mask", "good", "toxic", "m.n")
    changes = entered.unionByName(moved(firsts, 1)).unionByName(moved(before.where(F.col("new") < F.col("old")), -1))
    changes.groupBy(*KEY).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{work}/counts/batch={batch}")


def count_masks(spark: SparkSession, folder: str, work: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream all document files not counted yet, then return the counters: ``part``, ``mask``, ``good``, ``toxic``, ``n``."""
    labels = read_table(spark, folder, "labels")
    stream = file_stream(spark, folder, read_table(spark, folder, "documents").schema, "documents", files_per_batch)
    run_available(stream, lambda docs, number: count_batch(docs, labels, work, f"{number:08d}"), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], COUNTS).drop("batch")
    return spark.read.schema(COUNTS).parquet(f"{work}/counts").groupBy(*KEY).agg(F.sum("n").alias("n"))


def interactions(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, from counters of masks.

    One row per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step and
    ``removed`` by it, ``redundant`` failures of documents removed before, ``unique_fails``
    that no other filter shares, removed documents marked good or toxic, and ``shapley``, the
    filter's removals summed over all orders.
    """
    steps = []
    for order in itertools.permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[f] for f in order), 0
        for step, f in enumerate(order):
            steps.append((name, step + 1, 1 << f, before))
            before |= 1 << f
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    # A part has at most 32 masks, which become one row before the 600 steps are applied to it.
    masks = counts.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    listed = F.lit(0).alias("all")
    every = steps.groupBy(listed).agg(F.collect_list(F.struct("filter_order", "step", "bit", "before")).alias("steps"))
    table = parts.withColumn("all", F.lit(0)).join(F.broadcast(every), "all").select("part", "masks", F.inline("steps"))

    def total(field: str, wanted) -> F.Column:
        return F.aggregate("masks", F.lit(0).cast("long"),
                           lambda sum_, m: sum_ + F.when(wanted(m["mask"]), m[field]).otherwise(F.lit(0)))
    bit, before = F.col("bit"), F.col("before")
    fails = lambda m: m.bitwiseAND(bit) != 0
    gone = lambda m: m.bitwiseAND(before) != 0
    here = lambda m: fails(m) & ~gone(m)
    out = table.select(
        "part", "filter_order", "step", "bit", total("n", lambda m: ~fails(m) & ~gone(m)).alias("kept"),
        total("n", here).alias("removed"), total("n", lambda m: fails(m) & gone(m)).alias("redundant"),
        total("n", lambda m: m == bit).alias("unique_fails"), total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"))
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def corpus_filter_audit(spark: SparkSession, folder: str, work: str | None = None,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """How the filters interact on all documents of a folder.

    ``work`` names a shared folder that keeps the state; a later run with the same one only
    reads new files.  Documents without a source form the part with the empty name.  Ids that
    are equal are not smaller than each other; a null id is larger than any other.
    """
    return interactions(count_masks(spark, folder, work or new_workspace(spark, "filter-audit"), files_per_batch))
