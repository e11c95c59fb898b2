"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, which puts it in
an annulus around that pivot.  For a query, the triangle inequality bounds its distance
from a whole annulus from below, and so its inner product with any vector there from
above.  Annuli are visited in the order of these bounds.  The first few give each query
a provisional k-th score; then only annuli whose bound reaches it are visited, and the
search stops.  No vector is skipped that could be among the best, so the result is exact.

Pivots are a bounded sample; all vectors are indexed.  Annuli and queries are split
into blocks of bounded size, each pair of which is one small matrix product.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.tables import read_table
from loadcurve.session import checkpoint_root

PIVOTS = 24
RINGS = 4
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
TOP = 20
SCALE = 64

SCORES = "query_id long, vec_id long, score long"


def integer_components(vector: Column, scale: int = SCALE) -> Column:
    """Each component as ``floor(scale * x)``; null if any is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal-length lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def index_vectors(vectors: DataFrame, pivots: np.ndarray, width: float, rings: int = RINGS) -> DataFrame:
    """Add the nearest pivot's annulus, the distance from that pivot and the norm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                far = distances(x, pivots)
                pivot = far.argmin(1)
                near = far[np.arange(len(x)), pivot]
                ring = np.minimum(near / width, rings - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array((pivot * rings + ring).astype(np.int32)), pa.array(near),
                     pa.array(np.sqrt((x * x).sum(1)))], [*batch.schema.names, "annulus", "far", "norm"])

    return vectors.mapInArrow(run, "vec_id long, x array<double>, annulus int, far double, norm double")


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``x``, whole numbers as array<double>.  Ties go to the
    smaller vec_id.  Null and empty vectors take no part.  Only vectors of equal length have
    an inner product, so each length among the queries is indexed and searched on its own.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), "x").where("x IS NOT NULL AND size(x) > 0")
    lengths = vectors.where(is_query).select(F.size("x").alias("length")).distinct().collect()
    found = [_matches_of_one_length(vectors.where(F.size("x") == n), is_query, k) for n, in sorted(lengths)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return functools.reduce(DataFrame.unionByName, found)


def _matches_of_one_length(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``top_matches`` for vectors that all have the same length."""
    points = matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(16 * PIVOTS).toArrow()["x"])
    pivots = points[:PIVOTS]
    width = float(distances(points, pivots).min(1).max()) / RINGS + 1e-9
    indexed = index_vectors(vectors, pivots, width).checkpoint()

    # One row per annulus: a fixed number, whatever the size of the table.
    about = indexed.groupBy("annulus").agg(
        F.count("*"), F.min("far"), F.max("far"), F.max("norm"), F.count_if(is_query)).collect()
    name, count, low, high, norm, asked = (np.array(c) for c in zip(*about))
    query_blocks = max(1, -(-int(asked.sum()) // BLOCK_QUERIES))
    blocks = np.ones(PIVOTS * RINGS, dtype=np.int64)
    blocks[name] = -(-count // BLOCK_VECTORS)

    def visit(first: bool):
        """Send each query to the first annuli by bound, or to the others that can matter."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                q = matrix(batch.column("x"))
                apart = distances(q, pivots)[:, name // RINGS]
                gap = np.maximum(0, np.maximum(apart - high, low - apart))
                bound = ((q * q).sum(1)[:, None] + norm ** 2 - gap ** 2) / 2 + 1e-3
                order = np.argsort(-bound, axis=1, kind="stable")
                seen = np.cumsum(count[order], axis=1) - count[order]
                opening = np.empty(bound.shape, dtype=bool)
                np.put_along_axis(opening, order, seen <= 4 * k, axis=1)
                least = batch.column("least").to_numpy(zero_copy_only=False)
                chosen = opening if first else ~opening & (bound >= least[:, None])
                row, column = np.nonzero(chosen)
                copies = blocks[name[column]]
                row, column = np.repeat(row, copies), np.repeat(column, copies)
                block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                picked = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[column].astype(np.int32)), pa.array(block.astype(np.int32)),
                     *(batch.column(c).take(picked) for c in ("part", "vec_id", "x", "least"))],
                    ["annulus", "block", "part", "query_id", "q", "least"])
        return run

    def score(asked: pa.Table, there: pa.Table) -> pa.Table:
        ids, q = asked["query_id"].to_numpy(), matrix(asked["q"])
        others, least = there["vec_id"].to_numpy(), asked["least"].to_numpy()
        found = []
        if len(ids) and len(others):
            x = matrix(there["x"])
            for a in range(0, len(ids), 512):
                own = slice(a, a + 512)
                s = q[own] @ x.T
                s[ids[own][:, None] == others] = -np.inf
                if len(others) > k:
                    cut = -np.partition(-s, k - 1, axis=1)[:, k - 1]
                    cut = np.maximum(cut, least[own])
                else:
                    cut = least[own]
                row, column = np.nonzero((s >= cut[:, None]) & (s > -np.inf))
                # Of many that tie for the last place only the smallest ids can matter.
                order = np.lexsort((others[column], -s[row, column], row))
                row, column = row[order], column[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, column = row[place < k], column[place < k]
                found.append((ids[own][row], others[column], s[row, column].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    def search(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInArrow(visit(first), "annulus int, block int, part int, query_id long, "
                                                "q array<double>, least double")
        split = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("annulus") + 1)
        there = indexed.select("annulus", F.pmod(F.xxhash64("vec_id"), split).cast("int").alias("block"),
                               F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"),
                               "vec_id", "x")
        keys = ["annulus", "block", "part"]
        return sent.groupBy(keys).cogroup(there.groupBy(keys)).applyInArrow(score, SCORES)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(query_blocks)).cast("int").alias("part")
    queries = indexed.where(is_query).select("vec_id", "x", part)
    opened = search(queries.withColumn("least", F.lit(float("-inf"))), True)
    opened = opened.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank").checkpoint()
    least = opened.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    queries = queries.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    rest = search(queries, False)
    return opened.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.select("vec_id", integer_components(F.col("embedding")).alias("x"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
