"""Distributed search for text windows that occur more than once.

Indexing a corpus piece by piece and running every document against every piece
takes a time that grows with the square of the corpus.  Here the text decides which
index a window belongs to.  A window's anchor is the smallest hash of the short runs
inside it, so equal windows have equal anchors wherever they stand.  Neighbouring
windows mostly share an anchor and travel together as one segment.

1. Anchors are counted; segments whose anchor occurs once cannot repeat and stop here.
   Most of them do so where they are found, as every task gets a table of marks of the
   anchors that occur again.
2. Equal segments are aggregated to one with a count and its first place.
3. Only these are cut from the texts and sent to the index of their anchor.
4. The index's findings and the places of further copies go back to the documents.

An anchor inside a very common phrase may have more different segments than one task
should hold.  These are split into single windows, each with its own hash as the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.words import mix, range_hashes, ranges, run_hashes, slices, sliding_min
from loadcurve.session import new_workspace

# Different segments per index on average: sorting is fastest while an index stays in cache.
SEGMENTS_PER_INDEX = 2_000
# Anchors with more different segments than this are split into single windows.
SEGMENTS_PER_ANCHOR = 20_000
# Marks for each anchor that occurs again, and all marks at most, which take 32 MB in every worker.
# With fewer marks, fewer segments stop early and more are shuffled before they do; the findings
# are the same.
MARKS_PER_ANCHOR = 128
ANCHOR_MARKS = 1 << 28
# Anchors take many passes over the symbols, which are faster while these stay in cache.
CACHED_BYTES = 1 << 18

# Finds the symbols of each text: hashes, offsets of the texts in them, and the byte
# ranges of the symbols.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
# Judges the segments of one index; see find_repeats().
Judge = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]

_UPPER = np.uint64(0xFFFFFFFF00000000)
SPAN = "doc_id long, start int, n int"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    Spark deletes the shuffle files of a finished job when the driver collects its plan as
    garbage, which may take half an hour.  It is asked to do so now, as jobs of many steps
    would otherwise hold the shuffles of all of them on disk.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``text``: keys are different for every row and rise with doc_id.

    The ids themselves serve as keys unless rows share one or have none.  Then all rows are
    numbered in the order of id, null last, and text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[c for c in docs.columns if c != "doc_id"])
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    order = F.asc_nulls_last("doc_id"), F.md5(F.col("text").cast("binary"))
    return stored(docs.orderBy(*order).withColumn("key", F.monotonically_increasing_id()), "numbered")


def mark_anchors(anchors: DataFrame) -> Broadcast:
    """Set one bit for each anchor, chosen by its lower bits; the table grows with their number."""
    size = min(ANCHOR_MARKS, max(1 << 15, 1 << (MARKS_PER_ANCHOR * anchors.count()).bit_length()))
    mark = F.col("anchor").bitwiseAND(F.lit(size - 1)) + 1
    marks = anchors.select(F.bitmap_bucket_number(mark).alias("part"), F.bitmap_bit_position(mark).alias("bit"))
    # Marks are brought together by part first: partial bitmaps of every task would be far larger.
    parts = marks.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return anchors.sparkSession.sparkContext.broadcast(bits.ravel())


def anchor_segments(docs: DataFrame, read: Reader, window: int, gram: int, marks: Broadcast | None = None) -> DataFrame:
    """Segments of each text: ``n`` windows from symbol ``start`` on that share an ``anchor``.

    ``content`` is a hash of the symbols that the windows cover, and ``times`` is how often
    the anchor leads in the segment.  With ``marks``, only segments whose anchor is marked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=CACHED_BYTES):
            symbols, first, _, _ = read(batch.column("text"))
            grams = run_hashes(symbols, gram)
            # The first of the smallest runs, by the upper half of their hashes.
            ranked = grams & _UPPER | np.arange(len(grams), dtype=np.uint64)
            least = (sliding_min(ranked, window - gram + 1) & ~_UPPER).astype(np.int64)
            # The leading run changes at few places, at least at the texts' first windows.
            some = np.flatnonzero(np.diff(first) >= window)
            begin, stop = first[some], first[some + 1] - window + 1
            moved = np.flatnonzero(least[1:] != least[:-1]) + 1
            text = np.searchsorted(begin, moved, side="right") - 1
            inside = (text >= 0) & (moved < stop[text]) & (moved > begin[text]) if len(some) else moved < 0
            at = np.concatenate([begin, moved[inside]])
            text = np.concatenate([np.arange(len(some)), text[inside]])
            order = np.argsort(at)
            at, text = at[order], text[order]
            anchor = grams[least[at]]
            fresh = np.ones(len(at), dtype=bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            head = np.flatnonzero(fresh)
            # Text that repeats itself meets its anchor again within the segment.
            times = np.diff(np.append(head, len(at)))
            at, text, anchor = at[head], text[head], anchor[head]
            n = np.minimum(np.append(at[1:], len(symbols)), stop[text]) - at
            if marks is not None:
                mark = (anchor & np.uint64(8 * len(marks.value) - 1)).astype(np.int64)
                kept = np.flatnonzero(marks.value[mark >> 3] >> (mark & 7).astype(np.uint8) & 1)
                at, text, anchor, n, times = (x[kept] for x in (at, text, anchor, n, times))
            content = range_hashes(symbols, at, at + n + window - 1)
            text = some[text]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)),
                 pa.array((at - first[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(times.astype(np.int32))],
                ["doc_id", "start", "n", "anchor", "content", "times"])

    return docs.mapInArrow(run, f"{SPAN}, anchor long, content long, times int")


def cut_segments(wanted: DataFrame, read: Reader, window: int, indexes: int) -> DataFrame:
    """Cut the wanted segments from the texts and choose the index of each.

    ``wanted`` has ``doc_id``, ``text`` and ``segments``, a list of segments with
    ``copies`` and ``split``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            symbols, first, begin, end = read(batch.column("text"))
            lists = batch.column("segments")
            part = {f.name: lists.flatten().field(f.name).to_numpy(zero_copy_only=False)
                    for f in lists.type.value_type}
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            split = part["split"].astype(bool)
            copies = np.where(split, part["n"], 1)
            row = np.repeat(np.arange(len(text)), copies)
            start = part["start"][row] + ranges(np.zeros(len(text), int), copies)
            n = np.where(split, 1, part["n"])[row]
            text, at = text[row], first[text[row]] + start
            last = at + n + window - 2
            key = part["anchor"][row].view(np.uint64)
            key[split[row]] = range_hashes(symbols, at[split[row]], last[split[row]] + 1)
            data = batch.column("text").cast(pa.large_binary())
            base = np.frombuffer(data.buffers()[1], np.int64)[data.offset]
            raw = memoryview(data.buffers()[2])
            pieces = [bytes(raw[a:b]) for a, b in zip((begin[at] + base).tolist(), (end[last] + base).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array((mix(key) % np.uint64(indexes)).astype(np.int32)),
                 batch.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(part["copies"][row]), pa.array(pieces, pa.binary())],
                ["index", "doc_id", "start", "n", "copies", "piece"])

    return wanted.mapInArrow(run, f"index int, {SPAN}, copies long, piece binary")


def find_repeats(docs: DataFrame, read: Reader, judge: Judge, window: int, gram: int,
                 keep_first: bool) -> DataFrame:
    """Windows that occur more than once, as ``doc_id`` and a list ``spans`` of (start, n).

    ``docs`` has ``doc_id``, different for every row, and ``text``.  ``judge`` gets the segments of one index with
    their places, copies and bytes, and returns the rows, starts and lengths of runs of
    repeated windows.  With ``keep_first`` the first occurrence does not count as a repeat.
    """
    times = anchor_segments(docs, read, window, gram).groupBy("anchor").agg(F.sum("times").alias("times"))
    again = stored(times.where("times > 1").select("anchor"), "anchors")
    segments = anchor_segments(docs, read, window, gram, mark_anchors(again)).drop("times")
    segments = stored(segments.join(again, "anchor", "left_semi"), "segments")
    unique = stored(
        segments.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n")).alias("first")),
        "unique-segments")
    busy = unique.groupBy("anchor").count().where(F.col("count") > SEGMENTS_PER_ANCHOR).select(
        "anchor", F.lit(True).alias("split"))
    indexes = max(1, -(-unique.count() // SEGMENTS_PER_INDEX))
    wanted = unique.join(busy, "anchor", "left").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("first.start", "first.n", "anchor", "copies",
                                F.coalesce("split", F.lit(False)).alias("split"))).alias("segments"))
    pieces = cut_segments(docs.join(wanted, "doc_id"), read, window, indexes)

    def search(table: pa.Table) -> pa.Table:
        row, start, n = judge(table)
        return pa.table({"doc_id": table["doc_id"].take(pa.array(row)),
                         "start": pa.array(start.astype(np.int32)), "n": pa.array(n.astype(np.int32))})

    found = pieces.groupBy("index").applyInArrow(search, SPAN)
    copied = unique.where("copies > 1").select("anchor", "content", "first")
    copies = segments.join(copied, ["anchor", "content"])
    if keep_first:
        copies = copies.where(F.struct("doc_id", "start", "n") != F.col("first"))
    spans = found.unionByName(copies.select("doc_id", "start", "n"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def span_cover(spans: pa.Array, first: np.ndarray, window: int) -> np.ndarray:
    """Which symbols of a batch lie in a repeated window; ``first`` has the texts' offsets."""
    depth = np.zeros(first[-1] + 1, dtype=np.int64)
    if spans.null_count < len(spans):
        lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = spans.flatten()
        start = np.repeat(first[:-1], lengths) + flat.field("start").to_numpy(zero_copy_only=False)
        depth += np.bincount(start, minlength=len(depth))
        depth -= np.bincount(start + flat.field("n").to_numpy(zero_copy_only=False) + window - 1,
                             minlength=len(depth))
    return np.cumsum(depth[:-1]) > 0
