"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Shards own many points of a ring and a document belongs to the next point
clockwise.  No shard takes more than its capacity: documents that find theirs
full continue clockwise to the next shard with room.  Capacities are the shards'
even shares, so their counts differ by one at most, while most documents stay
where plain consistent hashing puts them.

The ring has a fixed number of cells.  Only counts per cell are needed to decide
how many documents of each arc go where; then every document finds its place from
its rank in its own cell.  All of this is DataFrame work, and no window or group
is larger than one cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.tables import read_table

SHARDS = 8
POINTS_PER_SHARD = 32
CELL_BITS = 16


def ring(spark: SparkSession, shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """The ring's points in clockwise order: ``arc``, ``cell`` and the shards met from there on.

    ``prefers`` starts with the shard that owns the arc and holds each shard once.
    """
    nodes = spark.range(shards * points).select(
        F.floor(F.col("id") / points).cast("int").alias("shard"),
        # Ids run shard by shard, so a new shard leaves the points of the others in place.
        F.shiftrightunsigned(F.xxhash64(F.lit("point"), "id"), 64 - CELL_BITS).alias("cell"))
    nodes = nodes.groupBy("cell").agg(F.min("shard").alias("shard"))
    listed = nodes.agg(F.sort_array(F.collect_list(F.struct("cell", "shard"))).alias("nodes"))
    return listed.select("nodes", F.posexplode("nodes").alias("arc", "node")).select(
        "arc", "node.cell",
        F.array_distinct(F.concat(
            F.expr("slice(nodes, arc + 1, size(nodes)).shard"),
            F.expr("slice(nodes, 1, arc).shard"),
            F.sequence(F.lit(0), F.lit(shards - 1)))).alias("prefers"))


def deal_arcs(arcs: DataFrame, shards: int) -> DataFrame:
    """Deal the documents of each arc out to shards with room.

    ``arcs`` has ``arc``, ``prefers`` and ``n``, one row per point of the ring.  In
    turn k every arc offers what it has left to its k-th preferred shard, in ring
    order.  Full shards stay full, so after as many turns as there are shards all is
    placed.  Returns for each arc its ``parts``: ranks from ``from`` on, ``n`` of
    them, go to ``shard``, there from slot ``slot`` on.
    """
    ringed = arcs.agg(F.sort_array(F.collect_list(F.struct("arc", "n", "prefers"))).alias("arcs"))
    total = "aggregate(arcs, 0L, (s, a) -> s + a.n)"
    return ringed.selectExpr("arcs", f"{total} AS total").selectExpr(f"""
        aggregate(
          flatten(transform(sequence(0, {shards} - 1), turn ->
            transform(arcs, a -> struct(a.arc AS arc, a.prefers[turn] AS shard)))),
          named_struct(
            'room', transform(sequence(0, {shards} - 1),
                              s -> total div {shards} + IF(s < total % {shards}, 1L, 0L)),
            'used', transform(sequence(0, {shards} - 1), s -> 0L),
            'left', transform(arcs, a -> a.n),
            'done', transform(arcs, a -> 0L),
            'parts', CAST(array() AS array<struct<arc: int, shard: int, from: bigint, n: bigint,
                                                  slot: bigint>>)),
          (state, offer) -> IF(
            least(state.left[offer.arc], state.room[offer.shard]) = 0, state,
            named_struct(
              'room', transform(state.room, (x, i) -> IF(
                i = offer.shard, x - least(x, state.left[offer.arc]), x)),
              'used', transform(state.used, (x, i) -> IF(
                i = offer.shard, x + least(state.room[i], state.left[offer.arc]), x)),
              'left', transform(state.left, (x, i) -> IF(
                i = offer.arc, x - least(x, state.room[offer.shard]), x)),
              'done', transform(state.done, (x, i) -> IF(
                i = offer.arc, x + least(state.left[i], state.room[offer.shard]), x)),
              'parts', concat(state.parts, array(named_struct(
                'arc', offer.arc, 'shard', offer.shard, 'from', state.done[offer.arc],
                'n', least(state.left[offer.arc], state.room[offer.shard]),
                'slot', state.used[offer.shard]))))),
          state -> state.parts) AS parts""").selectExpr("inline(parts)").groupBy("arc").agg(
              F.collect_list(F.struct("from", "n", "shard", "slot")).alias("parts"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row a ``shard`` and a ``slot``, gapless from 0 in each shard.

    Returns ``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``.  A null text has no bytes.  Repeated rows are dealt out
    like any others.  The assignment depends on the rows alone.
    """
    spark = docs.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - CELL_BITS).alias("cell")
    counts = docs.select(cell).groupBy("cell").agg(F.count("*").alias("n"))
    points = ring(spark, shards)

    # A cell belongs to the first point at or after it; those past the last, to the first.
    backwards = Window.orderBy(F.desc("cell"), F.desc("is_point")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marks = counts.select("cell", "n", F.lit(None).cast("int").alias("arc"), F.lit(0).alias("is_point"))
    marks = marks.unionByName(points.select("cell", F.lit(0).alias("n"), "arc", F.lit(1).alias("is_point")))
    owner = F.coalesce(F.last("arc", ignorenulls=True).over(backwards), F.lit(0))
    cells = marks.withColumn("owner", owner).where("is_point = 0").select(
        "cell", "n", F.col("owner").alias("arc"))
    earlier = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    loads = cells.groupBy("arc").agg(F.sum("n").alias("n"))
    arcs = points.join(loads, "arc", "left").select(
        "arc", F.coalesce("n", F.lit(0)).alias("n"), "prefers")
    places = cells.join(deal_arcs(arcs, shards), "arc").select("cell", "before", "parts")

    rows = docs.select(
        "doc_id", cell,
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    in_cell = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("place", F.row_number().over(in_cell) - 1).join(places, "cell")
    ranked = ranked.withColumn("place", F.col("place") + F.col("before"))
    part = F.filter("parts", lambda p: (F.col("place") >= p["from"]) & (F.col("place") < p["from"] + p["n"]))
    return ranked.withColumn("part", F.get(part, F.lit(0))).select(
        "doc_id", "size", "text_crc32", F.col("part.shard").alias("shard"),
        (F.col("part.slot") + F.col("place") - F.col("part.from")).alias("slot"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the whole corpus out to eight shards of equal counts."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
