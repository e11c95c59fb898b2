"""Mixing of sources to target weights by capped water-filling.

Each source should make up a share of the mix that is proportional to its weight,
but none may be repeated more than a maximum number of times.  A source that hits
this limit stays there and its excess goes to the others by weight, until no
source exceeds its limit.  A target of 2.4 times a source's size then means two
whole repetitions of every document and a third one of a seeded selection.

The selection takes documents in the order of a seeded hash until the source's
target is met, so the mix is off by less than one document per source.  It is
found from a histogram of that order; only documents in the one hash bin where the
target falls are ranked.  No source is ever gathered in one task, and unless there are
very many sources the texts themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.tables import free_name, read_table
from loadcurve.llm.words import WORD_PATTERN
from loadcurve.operators.joins import bounded_broadcast
from loadcurve.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
SEED = 17
BINS = 4096
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Target size of every source.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Weights are
    dealt in turn to the sources in code-point order, null last.  With sources
    sorted by limit over weight, those that reach their limit come first, so one
    pass of running sums finds the level at which the rest share what is left.
    """
    every = Window.partitionBy()
    ordered = Window.orderBy("level", "rank")
    w = F.array(*[F.lit(float(x)) for x in weights])
    limits = (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.get(w, (F.col("rank") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * max_epochs)
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every))
    )
    before = F.coalesce(
        F.sum("limit").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    shared = limits.withColumn("share", (F.col("total") - before) / rest)
    first_open = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "rank", "share")))
    return shared.withColumn("open", first_open.over(every)).select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("weight") * F.col("open.share"), "limit")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
             seed: int = SEED) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``copies`` says how often the mix holds the document.  Sizes are in words; a
    null text has none, and null is a source of its own.  Columns of these names
    are replaced.  The result depends on the rows and the seed alone.
    """
    # Documents are ordered by (order, doc_id); rows with the same id and text share one fate.
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        order.alias("order"))
    sized = sized.withColumn("bin", F.shiftrightunsigned("order", 64 - BINS.bit_length() + 1))
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    targets = source_targets(
        bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0)).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    # "part" words are still missing after the whole repetitions.
    running = Window.partitionBy("source").orderBy("bin")
    filled = bins.withColumn("upto", F.sum("words").over(running))
    t, b = targets.alias("t"), filled.alias("b")
    last_bin = (
        t.join(b, F.col("t.source").eqNullSafe(F.col("b.source")))
        .where((F.col("upto") > F.col("part")) & (F.col("upto") - F.col("words") <= F.col("part")))
        .select("t.source", "bin", (F.col("part") - F.col("upto") + F.col("words")).alias("missing"))
    )
    s, e = sized.alias("s"), last_bin.alias("e")
    ranked = s.join(e, F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s.bin") == F.col("e.bin")))
    ranked = ranked.select("s.source", "s.order", "s.doc_id", "s.size", "missing").withColumn(
        "reached", F.sum("size").over(
            Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(
                Window.unboundedPreceding, 0)))
    # A document is in if at least half of it fits.
    inside = F.col("reached") - F.col("size") / 2 <= F.col("missing")
    edges = ranked.where(inside).groupBy("source").agg(F.max(F.struct("order", "doc_id")).alias("edge"))
    last_bin = last_bin.select("source", "bin")
    plan = targets
    for extra in (last_bin, edges):
        right = extra.withColumnRenamed("source", "other")
        plan = plan.join(right, F.col("source").eqNullSafe(F.col("other")), "left").drop("other")

    # One row per source: sent to the documents if their number is small, else joined.
    mine = free_name(docs, "mix")
    checkpoint_root(docs.sparkSession)
    plan = bounded_broadcast(plan.select(F.struct("*").alias(mine)).checkpoint(), BROADCAST_SOURCES)
    out = docs.drop("size", "source_size", "target", "copies").join(
        plan, F.col("source").eqNullSafe(F.col(f"{mine}.source")), "left")
    p = F.col(mine)
    bin_ = F.shiftrightunsigned(order, 64 - BINS.bit_length() + 1)
    # Signed hashes sort within a bin as their unsigned forms do.
    early = (bin_ < p["bin"]) | (
        (bin_ == p["bin"]) & F.coalesce(F.struct(order.alias("order"), "doc_id") <= p["edge"], F.lit(False)))
    extra = F.when((p["part"] > 0) & F.coalesce(early, F.lit(True)), 1).otherwise(0)
    return out.select(
        "*", word_count(F.col("text")).alias("size"), p["source_size"].alias("source_size"),
        p["target"].alias("target"), (p["whole"] + extra).cast("int").alias("copies")).drop(mine)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as planned, with its columns unchanged."""
    columns = docs.columns
    renamed = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", "text")
    mixed = plan_mix(renamed, weights, max_epochs, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the whole corpus takes."""
    planned = plan_mix(read_table(spark, folder, "documents"))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
