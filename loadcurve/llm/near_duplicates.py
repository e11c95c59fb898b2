"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of five-word shingles, weighted by how often each
occurs.  Every unit of weight receives darts at random times, the same in every
document that has it; each dart hits one of the signature's coordinates, and the
earliest dart on a coordinate stays.  Two documents agree on a coordinate with a
probability equal to their weighted Jaccard similarity.  A document needs little
more than as many darts as keep all coordinates hit, whatever its length
(Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Documents that agree on a whole band of coordinates are candidates.  A band's
bucket may hold very many, so every document is first compared with a single leader.
Once all members of a bucket are connected, through whatever documents, it is settled.
Documents with too many shingles that no other component has cannot be similar to any and
are settled as well.  The rest is compared within the buckets, in blocks of bounded size,
until every connection that the buckets can bring is decided on the exact shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.components import components
from loadcurve.llm.repeats import stored
from loadcurve.llm.tables import free_name, read_table
from loadcurve.llm.vector_links import groups_within
from loadcurve.llm.words import find_words, mix, ranges, run_hashes, slices
from loadcurve.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 5: a pair right at the threshold is missed once in 3,000 times.
BANDS = 20
BAND_ROWS = 5
# Up to this many texts are looked up in the documents by a broadcast list, about 50 MB.
BROADCAST_TEXTS = 500_000
# Texts of a bucket that one task compares with as many others.
BLOCK_TEXTS = 512
UNITS_AT_ONCE = 1_024

_STEP = np.uint64(0xD1B54A32D192ED03)


def weight_units(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each unit of shingle weight, and the offsets of the texts in them.

    The second occurrence of a shingle in a text is a unit of its own, and so on.  A
    text with fewer words than a shingle is a single shingle; one without words has none.
    """
    words = find_words(texts)
    hashes, n = words.hashes(), words.counts
    runs = run_hashes(hashes, length)
    short = np.flatnonzero((n > 0) & (n < length))
    sizes = np.where(n >= length, n - length + 1, (n > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    units = np.zeros(offsets[-1], dtype=np.uint64)
    full = np.flatnonzero(n >= length)
    units[ranges(offsets[full], sizes[full])] = runs[ranges(words.first[full], sizes[full])]
    for i in short:
        units[offsets[i]] = run_hashes(hashes[words.first[i]:words.first[i + 1]], int(n[i]))[0]

    owner = np.repeat(np.arange(len(n), dtype=np.uint64), sizes)
    keys = mix(units + owner * _STEP)
    order = np.argsort(keys)
    ordered = keys[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
    at = np.arange(len(ordered))
    number = np.empty(len(ordered), dtype=np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(fresh, at, 0)) if len(at) else at
    return mix(units + number * _STEP), offsets


def _gaps(units: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """Time between a unit's darts ``number - 1`` and ``number``: exponential, mean one."""
    bits = mix(units ^ (np.asarray(number, dtype=np.uint64) * _STEP + _STEP)) >> np.uint64(11)
    return -np.log((bits.astype(np.float64) + 0.5) / (1 << 53))


def signatures(units: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each text, as an array of texts by coordinates.

    Texts without units get zeros.
    """
    n = np.diff(offsets)
    out = np.zeros((len(n), size), dtype=np.uint64)
    todo = np.flatnonzero(n)
    margin = 2.0
    while len(todo):
        # Until this time a text gets size * (log(size) + margin) darts on average.
        until = size * (np.log(size) + margin) / n[todo]
        text = np.repeat(np.arange(len(todo)), n[todo])
        unit = units[ranges(offsets[todo], n[todo])]
        time, number, found = np.zeros(len(unit)), 0, []
        while len(unit):
            # Units of short texts get many darts each; throw those of one unit together.
            many = int(min(64, max(1, until[text].min())))
            numbers = np.arange(number, number + many, dtype=np.uint64)
            times = time[:, None] + np.cumsum(_gaps(unit[:, None], numbers), axis=1)
            row, column = np.nonzero(times <= until[text][:, None])
            found.append((text[row], times[row, column], mix(unit[row] + numbers[column] * _STEP + np.uint64(1))))
            left = times[:, -1] <= until[text]
            unit, text, time, number = unit[left], text[left], times[left, -1], number + many
        text, time, dart = (np.concatenate(c) for c in zip(*found))
        late_first = np.argsort(-time)
        slot = text * size + (dart % np.uint64(size)).astype(np.int64)
        kept = np.zeros(len(todo) * size, dtype=np.uint64)
        kept[slot[late_first]] = dart[late_first]  # of several darts the earliest is written last
        kept = kept.reshape(len(todo), size)
        full = (kept != 0).all(axis=1)
        out[todo[full]] = kept[full]
        todo, margin = todo[~full], 2 * margin + np.log(size)
    return out


def band_keys(texts: pa.Array, bands: int, rows: int) -> pa.Array:
    """One key per band for each text; no keys for a text without words."""
    units, offsets = weight_units(texts)
    signature = signatures(units, offsets, bands * rows).reshape(len(texts), bands, rows)
    keys = np.zeros(signature.shape[:2], dtype=np.uint64)
    for k in range(rows):
        keys = mix((keys ^ signature[:, :, k]) * _STEP)
    keys = mix(keys + np.arange(bands, dtype=np.uint64) * _STEP).view(np.int64)
    some = np.diff(offsets) > 0
    ends = np.concatenate([[0], np.cumsum(np.where(some, bands, 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[some].ravel()))


def _by_slices(work, docs: DataFrame, schema: str) -> DataFrame:
    """Replace the text column by what ``work`` makes of it in slices, keeping the other columns."""
    name = schema.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), work(batch.column("text"))], [*kept, name])

    kept = ", ".join(f"{c} {t}" for c, t in docs.dtypes if c != "text")
    return docs.mapInArrow(run, f"{kept}, {schema}")


def _shingle_set(texts: pa.Array) -> pa.Array:
    units, offsets = weight_units(texts)
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array((units >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def _apart(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component; others can connect nothing."""
    roots = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return members.join(roots.where("low < high").select("band"), "band")


def _with_prospects(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Members that may still be similar to one of another component, with ``size`` and ``shared``.

    ``shared`` counts the units of a document that occur in other components too.  Similar
    documents have most units in common, so one with few of these has no link left to find.
    """
    units = members.select("doc", "root").distinct().join(sets, "doc").select(
        "doc", "root", F.size("units").alias("size"), F.explode("units").alias("unit"))
    spread = units.groupBy("unit").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    shared = units.join(spread.where("low < high").select("unit"), "unit", "left_semi").groupBy("doc").agg(
        F.first("size").alias("size"), F.count("*").alias("shared"))
    sized = stored(members.join(shared, "doc"), "prospects")
    smallest = sized.groupBy("band").agg(F.min("size").alias("smallest"))
    other = F.greatest("smallest", F.col("size") * similarity)
    return sized.join(smallest, "band").where(F.col("shared") >= _common_units(F.col("size"), other, similarity))


def _common_units(size: Column | np.ndarray, other: Column | np.ndarray, similarity: float) -> Column | np.ndarray:
    """How many units two sets of these sizes have in common at least, if they are similar."""
    return (size + other) * (similarity / (1 + similarity)) - 1e-6


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``doc``, ``leader`` whose shingle sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    distance = 1 - common / (F.size("x") + F.size("y") - common)
    judged = pairs.join(sets.select("doc", F.col("units").alias("x")), "doc").join(
        sets.select(F.col("doc").alias("leader"), F.col("units").alias("y")), "leader")
    return judged.where(distance <= 1 - similarity + 1e-9).drop("x", "y")


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members under the roots that new links ``a``, ``b`` between roots give them."""
    merged = components(links).select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return members.join(merged, "root", "left").select("band", "doc", F.coalesce("new_root", "root").alias("root"))


def near_duplicate_links(keyed: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
                         similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts of at least this similarity.

    ``keyed`` has ``doc`` and ``bands``, each text once; ``sets_of`` gives ``doc`` and ``units``
    for a table of ``doc``.  Two texts that are similar enough are connected by these links,
    if not by one of their own.
    """
    members = keyed.select("doc", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("others")).where("others > 1")
    members = stored(members.join(shared, "band").select(
        "band", "doc", F.sum("others").over(Window.partitionBy("doc")).alias("met")), "bands")
    sets = stored(sets_of(members.select("doc").distinct()), "shingles")

    # Most groups are settled by one comparison per document, with one leader over all its bands:
    # of those that lead its buckets, the one that meets most others in its own.
    heads = members.groupBy("band").agg(F.max(F.struct("met", "doc")).alias("head"))
    pairs = members.join(heads, "band").where("doc <> head.doc").groupBy("doc").agg(
        F.max("head").alias("head")).select("doc", F.col("head.doc").alias("leader"))
    links = stored(_similar(pairs, sets, similarity).select(F.col("leader").alias("a"), F.col("doc").alias("b")), "links")
    rest = stored(_apart(_merged(members.select("band", "doc", F.col("doc").alias("root")), links)), "open-bands")
    rest = _apart(_with_prospects(rest, sets, similarity)).select("band", "doc", "root")

    # What may still be similar is compared within its buckets, block by block.
    blocks = F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks")
    rest = stored(rest.join(rest.groupBy("band").agg(blocks), "band"), "open-bands")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("own")
    rest = rest.select("*", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = rest.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       "own", "doc", "root").join(sets, "doc")
    late = rest.groupBy("band", "low", "high").applyInArrow(
        lambda table: _links_of_block(table, similarity), "a long, b long").distinct()
    return links.unionByName(stored(late, "links"))


def _links_of_block(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the roots of two blocks of a bucket, or within one: enough to connect what is similar."""
    own, root = table["own"].to_numpy(), table["root"].to_numpy()
    x, y = (np.flatnonzero(own == table[c][0].as_py()) for c in ("low", "high"))
    units = table["units"].combine_chunks()
    units = units.chunk(0) if isinstance(units, pa.ChunkedArray) else units
    size = units.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(own)), size)
    # Only units that occur in several texts can be common; they are counted by matrix products.
    _, name, times = np.unique(units.flatten().to_numpy(), return_inverse=True, return_counts=True)
    often = times > 1
    name, owner = (np.cumsum(often) - 1)[name[often[name]]], owner[often[name]]
    order = np.argsort(name, kind="stable")
    name, owner = name[order], owner[order]
    common = np.zeros((len(x), len(y)), dtype=np.float32)
    for start in range(0, int(often.sum()), UNITS_AT_ONCE):
        a, b = np.searchsorted(name, [start, start + UNITS_AT_ONCE])
        has = np.zeros((len(own), UNITS_AT_ONCE), dtype=np.float32)
        has[owner[a:b], name[a:b] - start] = 1
        common += has[x] @ has[y].T
    hit = (common >= _common_units(size[x][:, None], size[y], similarity)) & (root[x][:, None] != root[y])
    groups = groups_within(hit)
    group, roots = np.concatenate(groups), np.concatenate([root[x], root[y]])
    some = group >= 0
    least = np.full(len(x) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group[some], roots[some])
    links = np.unique(np.stack([least[group[some]], roots[some]], axis=1), axis=0)
    links = links[links[:, 0] != links[:, 1]]
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the doc_id and a hash of the text, which together identify a document."""
    return docs.withColumn(name, F.struct("doc_id", F.md5(F.col("text").cast("binary")).alias("copy")))


def _distinct_texts(docs: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``copy``, ``first``, ``bands`` and ``doc`` of each text: its hash, smallest doc_id, band keys and number.

    Band keys are made in the pass that hashes the texts, so no text is shuffled for them.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id", F.md5(F.col("text").cast("binary")).alias("copy"), "text")
    keyed = _by_slices(lambda t: band_keys(t, bands, rows), texts, "bands array<long>")
    copies = keyed.groupBy("copy").agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    return stored(copies.withColumn("doc", F.monotonically_increasing_id()), "texts")


def _groups(docs: DataFrame, similarity: float) -> DataFrame:
    """``copy``, ``first`` and ``class_id`` of each text, and whether it is the ``head`` of its group.

    The class is the smallest doc_id of the group, and the head is a text that has it.
    """
    copies = _distinct_texts(docs)

    def sets_of(wanted: DataFrame) -> DataFrame:
        heads = copies.join(wanted, "doc").select(F.struct(F.col("first").alias("doc_id"), "copy").alias("row"), "doc")
        texts = _with_row_key(docs.select("doc_id", "text").where("text IS NOT NULL"), "row").select("row", "text")
        texts = texts.join(bounded_broadcast(stored(heads, "involved"), BROADCAST_TEXTS), "row").select("doc", "text")
        return _by_slices(_shingle_set, texts, "units array<int>").dropDuplicates(["doc"])

    roots = components(near_duplicate_links(copies.select("doc", "bands"), sets_of, similarity))
    grouped = copies.select("copy", "first", "doc").join(roots.select(F.col("node").alias("doc"), "root"), "doc", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "doc"))
    # Groups of one text need no look at others.
    linked = roots.select("root").distinct().join(grouped, "root")
    heads = linked.groupBy("root").agg(F.min(F.struct(F.col("first").isNull().alias("none"), "first", "copy")).alias("h"))
    return grouped.join(heads, "root", "left").select(
        "copy", "first", F.coalesce("h.first", "first").alias("class_id"),
        F.coalesce(F.col("h.copy") == F.col("copy"), F.lit(True)).alias("head"))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest doc_id of its group.

    Rows with equal texts are one group, and so are groups connected by similar texts.
    Null and wordless texts resemble nothing; equal wordless texts are copies, nulls are not.
    Different texts may share a doc_id or have none; each is compared.  The class is null
    only where no row of the group has a doc_id.
    """
    classes = _groups(docs, similarity).select("copy", "class_id")
    return _with_row_key(docs, "row").select("doc_id", "row.copy").join(classes, "copy", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of every group of near-duplicates, the one with the smallest doc_id.

    A row without a doc_id stays if its group has no other.  Different texts that share a
    doc_id are different documents.  Rows with a null text are no duplicates and all stay.
    """
    name = free_name(docs, "row")
    kept = _groups(docs, similarity).where("head").select(F.struct(F.col("first").alias("doc_id"), "copy").alias(name))
    texts = _with_row_key(docs.where("text IS NOT NULL"), name).join(kept, name, "left_semi")
    return texts.dropDuplicates([name]).drop(name).unionByName(docs.where("text IS NULL"))


def corpus_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates for every document of the corpus."""
    return duplicate_classes(read_table(spark, folder, "documents"))
