"""Near-duplicate vectors by an exact metric range join.

Vectors count as near-duplicates if they share a label and their cosine reaches a
threshold.  On unit vectors that is a range of the Euclidean distance, so the triangle
inequality applies.  Every vector belongs to the cell of its nearest pivot.  If a vector
of cell ``b`` has a partner in cell ``a``, it is at most twice the range farther from
pivot ``a`` than from its own; only then is it sent to cell ``a`` as a guest.  Cells are
joined independently, and large ones in blocks, so no task holds a whole group of copies.

A block yields one row per linked vector: how many partners it has there, and the smallest
member of its group there.  So groups of near-copies are counted and connected
without writing out their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.components import components
from loadcurve.llm.nearest_vectors import distances, matrix
from loadcurve.llm.repeats import stored
from loadcurve.llm.tables import read_table

SIMILARITY = 0.93
# Cells get about this many vectors each, until there are as many pivots as allowed.
CELL_VECTORS = 2_048
MAX_PIVOTS = 256
BLOCK_VECTORS = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = matrix(column).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of tiny and huge components finite
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def choose_pivots(vectors: DataFrame, count: int) -> list[np.ndarray]:
    """Pivots for every vector length in a bounded sample, each far from those before it."""
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(8 * count).select("x").toArrow()["x"].combine_chunks()
    sample = sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample
    lengths = sample.value_lengths().to_numpy(zero_copy_only=False)
    chosen = []
    for length in np.unique(lengths):
        points = unit_rows(sample.take(pa.array(np.flatnonzero(lengths == length))))
        picked = [0]
        far = distances(points, points[:1])[:, 0]
        while len(picked) < count and far.max() > 1e-6:
            picked.append(int(far.argmax()))
            far = np.minimum(far, distances(points, points[picked[-1:]])[:, 0])
        chosen.append(points[picked])
    return chosen


def assign_cells(vectors: DataFrame, pivots: list[np.ndarray], reach: float) -> DataFrame:
    """Add the ``cell`` of each vector and the cells where it is a guest, all before its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                home, guests = np.zeros(part.num_rows, dtype=np.int32), [[]] * part.num_rows
                own = [p for p in pivots if p.shape[1] == length]
                if own:
                    far = distances(unit_rows(part.column("x")), own[0])
                    home = far.argmin(1).astype(np.int32)
                    near = far.min(1, keepdims=True) + 2 * reach + 1e-6 >= far
                    near &= np.arange(far.shape[1]) < home[:, None]
                    guests = [np.flatnonzero(row).astype(np.int32) for row in near]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home), pa.array(guests, pa.list_(pa.int32()))],
                    [*part.schema.names, "cell", "guests"])

    kept = ", ".join(f"{c} {t}" for c, t in vectors.dtypes)
    return vectors.mapInArrow(run, f"{kept}, cell int, guests array<int>")


def groups_within(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the connected groups of a two-sided graph: one number per row and column, or -1."""
    row_group, column_group = np.full(hit.shape[0], -1), np.full(hit.shape[1], -1)
    for number, start in enumerate(np.flatnonzero(hit.any(1))):
        rows = np.array([start]) if row_group[start] < 0 else np.zeros(0, dtype=int)
        while len(rows):
            row_group[rows] = number
            columns = np.flatnonzero(hit[rows].any(0) & (column_group < 0))
            column_group[columns] = number
            rows = np.flatnonzero(hit[:, columns].any(1) & (row_group < 0))
    return row_group, column_group


def compare_block(table: pa.Table, similarity: float) -> pa.Table:
    """Partners of the vectors of one block: ``node``, ``root`` of its group here, ``links``.

    Hosts meet visitors.  Two vectors of the same cell meet twice, as each is a host once, so
    only hosts count them; a guest is never a host here and counts for itself.
    """
    role, node, copies = (table[c].to_numpy() for c in ("role", "node", "copies"))
    x = unit_rows(table["x"])
    host, visitor = np.flatnonzero(role == 0), np.flatnonzero(role > 0)
    hit = np.zeros((len(host), len(visitor)), dtype=bool)
    for a in range(0, len(host), 512):
        hit[a:a + 512] = x[host[a:a + 512]] @ x[visitor].T >= similarity
    hit &= node[host][:, None] != node[visitor]
    links = np.zeros(len(node), dtype=np.int64)
    for a in range(0, len(host), 512):
        links[host[a:a + 512]] = hit[a:a + 512] @ copies[visitor]
        links[visitor] += copies[host[a:a + 512]] @ hit[a:a + 512]
    links[role == 1] = 0
    group = np.full(len(node), -1)
    group[host], group[visitor] = groups_within(hit)
    some = np.flatnonzero(group >= 0)
    root = np.full(len(host) + 1, np.iinfo(np.int64).max)
    np.minimum.at(root, group[some], node[some])
    return pa.table({"node": node[some], "root": root[group[some]], "links": links[some]})


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every linked vector's ``node``, a ``root`` it is connected with, and ``links``, in one row per block.

    ``vectors`` has ``node``, ``copies``, ``label`` and ``x``: different vectors with a direction.
    """
    count = vectors.count()
    if count == 0:
        return vectors.sparkSession.createDataFrame([], "node long, root long, links long")
    pivots = choose_pivots(vectors, min(MAX_PIVOTS, 4 + count // CELL_VECTORS))
    reach = float(np.sqrt(max(0.0, 2 - 2 * similarity)))
    placed = stored(assign_cells(vectors, pivots, reach).withColumn("length", F.size("x")), "vector-cells")

    cell = ["label", "length", "cell"]
    stays = F.array_append(F.transform("guests", lambda c: F.struct(c.alias("cell"), F.lit(2).alias("role"))),
                           F.struct("cell", F.lit(1).alias("role")))
    placed = placed.withColumn("stay", F.explode(stays)).withColumns(
        {"cell": F.col("stay.cell"), "role": F.col("stay.role")}).drop("stay", "guests")
    blocks = lambda rows: F.ceil(rows / BLOCK_VECTORS).cast("int")
    sizes = placed.groupBy(cell).agg(blocks(F.count_if(F.col("role") == 1)).alias("host_blocks"),
                                     blocks(F.count("*")).alias("visitor_blocks")).where("host_blocks > 0")
    place = lambda name, of: F.pmod(F.xxhash64("node", F.lit(name)), F.col(of)).cast("int")
    every = lambda of: F.sequence(F.lit(0), F.col(of) - 1)
    as_visitor = F.transform(every("host_blocks"), lambda h: F.struct(
        h.alias("host_block"), place("visitor", "visitor_blocks").alias("visitor_block"), F.col("role").alias("role")))
    as_host = F.transform(every("visitor_blocks"), lambda v: F.struct(
        place("host", "host_blocks").alias("host_block"), v.alias("visitor_block"), F.lit(0).alias("role")))
    seats = F.when(F.col("role") == 1, F.concat(as_visitor, as_host)).otherwise(as_visitor)
    seated = placed.join(sizes, cell).select(*cell, "node", "copies", "x", F.explode(seats).alias("seat"))
    return seated.select(*cell, "seat.*", "node", "copies", "x").groupBy(*cell, "host_block", "visitor_block").applyInArrow(
        lambda table: compare_block(table, similarity), "node long, root long, links long")


def vector_classes(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Two rows are linked if their
    labels are equal and not null, their vectors have the same length and the cosine is at
    least ``similarity``.  ``n_links`` counts a row's partners; ``component_id`` is the
    smallest vec_id it is connected with.  Null, zero and not finite vectors have no links.
    Equal vectors are compared once, as one.  Different vectors may share a vec_id or have
    none: each is a vector of its own, and the component is null only where no row has an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("x"))
    linkable = F.col("label").isNotNull() & usable(F.col("x"))
    copy = F.struct("label", F.size("x").alias("length"), F.xxhash64("x").alias("a"),
                    F.xxhash64(F.lit(1), "x").alias("b"))
    rows = rows.withColumn("copy", F.when(linkable, copy))
    different = rows.where("copy IS NOT NULL").groupBy("copy").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("x").alias("x"))
    # Numbers rise with the first id, null last, so the smallest of a group has its smallest id.
    different = stored(different.orderBy(F.asc_nulls_last("first"), "copy").withColumn(
        "node", F.monotonically_increasing_id()), "different-vectors")
    linked = stored(linked_vectors(different.select("node", "copies", "copy.label", "x"), similarity), "vector-links")
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    names = different.select(F.col("node").alias("root"), F.col("first").alias("component_id"))
    found = different.select("copy", "node", "first", "copies").join(
        linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        roots.join(names, "root").select("node", "component_id"), "node", "left").select(
        "copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"))
    out = rows.select("vec_id", "copy").join(found, "copy", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicates for every embedding."""
    return vector_classes(read_table(spark, folder, "embeddings"))
