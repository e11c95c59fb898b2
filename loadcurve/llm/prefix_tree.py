"""The tree of conversation beginnings, and totals of its subtrees.

Conversations that begin with the same turns share a path from the root.  Such a tree tells
how many tokens a training or serving run saves by keeping shared beginnings.

1. Turns are numbered and each beginning gets a key.  Turns are dealt out by range, so
   a conversation may spread over tasks; counts and keys are carried from one to the next.
2. Subtree totals come from parallel tree contraction.  A round rakes leaves into their
   parents and compresses chains: a node with a single child steps aside and hangs the child
   on its own parent.  So long chains shrink as fast as bushy trees.
3. Nodes that stepped aside wait for the total of one other node.  Following these pointers
   in doubling steps expands the tree again and gives every subtree its total.

Every step is a join or an aggregate by node; children are aggregated before they meet
their parent, so a very common first turn does no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.repeats import stored

NODE = ["depth", "a", "b"]
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: the key of the beginning that ends with it, and of the one before.

    ``depth`` counts turns; ``a`` and ``b`` identify the content, ``up_a`` and ``up_b`` that of
    the parent; ``size`` is the turn's text in bytes and ``last`` marks the final turn.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    # Within a range the turns keep their order; a long conversation spans several ranges.
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at"),
        F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.octet_length("text").cast("long").alias("size"))
    dealt = stored(dealt, "turns")
    piece, earlier = ["conv_id", "range"], Window.partitionBy("conv_id").orderBy("range")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(piece).agg(F.count("*").alias("n"))
    counts = counts.select(*piece, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                           F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"))
    inside = Window.partitionBy(piece).orderBy("at")
    placed = dealt.withColumn("depth", F.row_number().over(inside)).join(counts, piece).withColumn(
        "depth", F.col("depth") + F.col("offset"))
    # A beginning is the set of its turns with their places, whose hashes are combined by XOR.
    placed = placed.withColumns({"own_a": F.xxhash64("depth", "a", "b"), "own_b": F.xxhash64("b", "a", "depth")})
    carried = placed.groupBy(piece).agg(F.bit_xor("own_a").alias("x"), F.bit_xor("own_b").alias("y")).select(
        *piece, *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"carried_{c}") for c in "xy"])
    keyed = placed.withColumns({"a": F.bit_xor("own_a").over(inside), "b": F.bit_xor("own_b").over(inside)}).join(
        carried, piece)
    xor = lambda *c: F.col(c[0]).bitwiseXOR(F.col(c[1]))
    keyed = keyed.withColumns({"a": xor("a", "carried_x"), "b": xor("b", "carried_y")})
    return keyed.select("conv_id", *NODE, xor("a", "own_a").alias("up_a"), xor("b", "own_b").alias("up_b"), "size",
                        (F.col("depth") == F.col("turns")).alias("last"))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids of each node, in one pass over sorted rows.

    The ids run through the digest one after the other; no group is held in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist(done, pa.schema(
                [("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
            done.clear()
            return out
        for batch in batches:
            for *key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b",%d" % conv)
                    continue
                if node is not None:
                    done.append({**dict(zip(NODE, node)), "ends_sha256": digest.hexdigest()})
                node, digest = key, hashlib.sha256(b"%d" % conv)
            yield flush()
        if node is not None:
            done.append({**dict(zip(NODE, node)), "ends_sha256": digest.hexdigest()})
            yield flush()

    return ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        run, "depth long, a long, b long, ends_sha256 string")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of each node, by parallel tree contraction.

    ``tree`` has ``id``, ``up`` (the parent's id, null for roots), ``depth`` and the values.
    """
    # "v" is a node's own value and all raked into it; "w" belongs to nodes that stepped aside above it.
    v, w = [f"v_{c}" for c in values], [f"w_{c}" for c in values]
    live = tree.select("id", "up", "depth", *[F.col(c).alias(x) for c, x in zip(values, v)],
                       *[F.lit(0).cast("long").alias(x) for x in w])
    gone, number = [], 0
    while True:
        children = live.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
            F.count("*").alias("children"), F.min("id").alias("child"))
        # Of consecutive depths every second is odd, then every second of the rest, and so on.
        turn = F.shiftright("depth", number % 32).bitwiseAND(F.lit(1)) == 1
        state = live.join(children, "id", "left")
        state = stored(state.withColumns({
            "leaf": F.col("children").isNull(),
            "ready": F.coalesce((F.col("children") == 1) & F.col("up").isNotNull() & turn, F.lit(False))}), "tree")
        gone.append(state.where("leaf").select("id", F.lit(None).cast("long").alias("next"), *v))
        if state.where("NOT leaf").isEmpty():
            break
        # A node steps aside unless its only child is a leaf or steps aside itself.
        child = state.where("NOT leaf AND NOT ready").select(F.col("id").alias("child"), *[F.col(x).alias(f"c{x}") for x in w])
        aside = stored(state.where("ready").join(child, "child"), "stepped-aside")
        gone.append(aside.select("id", F.col("child").alias("next"), *[(F.col(x) + F.col(f"c{y}")).alias(x) for x, y in zip(v, w)]))
        moved = aside.select(F.col("child").alias("id"), F.col("up").alias("new_up"), F.lit(True).alias("moved"),
                             *[(F.col(x) + F.col(y)).alias(f"m{y}") for x, y in zip(v, w)])
        raked = state.where("leaf AND up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
            *[F.sum(F.col(x) + F.col(y)).alias(f"r{x}") for x, y in zip(v, w)])
        add = lambda x, y: (F.col(x) + F.coalesce(y, F.lit(0))).alias(x)
        live = state.where("NOT leaf").join(aside.select("id"), "id", "left_anti").join(moved, "id", "left").join(
            raked, "id", "left").select(
            "id", F.when(F.col("moved"), F.col("new_up")).otherwise(F.col("up")).alias("up"), "depth",
            *[add(x, f"r{x}") for x in v], *[add(x, f"m{x}") for x in w])
        number += 1

    # Expand: each node's pointer leads to nodes that left later, so chains halve until none is left.
    totals = gone[0]
    for part in gone[1:]:
        totals = totals.unionByName(part)
    totals = stored(totals, "totals")
    while not totals.where("next IS NOT NULL").isEmpty():
        after = totals.select(F.col("id").alias("next"), F.col("next").alias("then"), *[F.col(x).alias(f"n{x}") for x in v])
        open_ = totals.where("next IS NOT NULL").join(after, "next").select(
            "id", F.col("then").alias("next"), *[(F.col(x) + F.col(f"n{x}")).alias(x) for x in v])
        totals = stored(totals.where("next IS NULL").unionByName(open_), "totals")
    return totals.select("id", *[F.col(x).alias(c) for x, c in zip(v, values)])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are
    empty, a null turn comes first, and equal turns are ordered by role and text.  Turns
    without a conv_id belong to no conversation.  ``conversations`` may name further
    conv_ids, those without turns included; without any conversation there is no tree.

    Returns ``conv_id`` (the smallest member) and ``depth``, which identify a node;
    ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves`` and ``saved_tokens``
    of its subtree, the latter summing the bytes of last texts that members need not repeat;
    and ``ends_sha256`` of the members that end there.
    """
    rows = stored(beginnings(turns), "beginnings")
    every = rows.select("conv_id").distinct()
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")
        every = every.unionByName(named).distinct()
    start = [F.lit(0).cast("long").alias(c) for c in NODE]
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *start, "conv_id", "n_convs", F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"),
        F.lit(0).cast("long").alias("size"))
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.any_value(c).alias(c) for c in ("up_a", "up_b", "size")]).unionByName(root)
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
                                                F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("id").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    silent = every.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = rows.where("last").select(*NODE, "conv_id").unionByName(silent.select(*start, "conv_id"))
    nodes = nodes.join(children, NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left").join(
        member_digests(ends), NODE, "left")
    nodes = stored(nodes.select(
        "id", "up", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256")), "nodes")
    own = nodes.select("id", "up", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       F.col("saved").alias("saved_tokens"))
    return nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
