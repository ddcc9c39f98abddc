"""Conversations as a trie: what they share from their first turn on.

A node stands for a sequence of turns that some conversation begins with.  Its key
is the exclusive-or of a digest of each turn and its place, so that the keys of a
conversation of any length follow from sums over stretches of it.

What a node has below it is added up by bands of ``BAND`` depths.  First each node
adds to the nodes above it in its band.  Then the bands' topmost nodes, which
form a trie of their own that is ``BAND`` times lower, are completed in the same way,
and add their totals to the band above.  So a node is copied ``BAND`` times at most, and
the number of turns of adding grows with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certlake.llm.stored import stored
from certlake.operators.ordering import number_in_order

BAND = 8
#: Turns of a conversation whose keys are summed up in one task.
STRETCH_BITS = 12
#: Conversations with numbers that differ only in these bits are listed together.
LIST_BITS = 12

KEY = ["a", "b"]
WORD = r"[^\x20\x09-\x0D]+"


def _running_keys(turns: DataFrame) -> DataFrame:
    """Add each turn's key (a, b), from all digests (da, db) up to it."""
    turns = turns.withColumn("stretch", F.shiftright("position", STRETCH_BITS))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    sums = turns.groupBy("conv_id", "stretch").agg(F.bit_xor("da").alias("a"), F.bit_xor("db").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("conv_id", "stretch", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b"))
    keyed = turns.withColumns({"a": F.bit_xor("da").over(so_far), "b": F.bit_xor("db").over(so_far)})
    keyed = keyed.join(before.where("stretch > 0"), ["conv_id", "stretch"], "left")
    none = F.lit(0).cast("long")
    return keyed.withColumns({k: F.col(k).bitwiseXOR(F.coalesce(f"before_{k}", none)) for k in KEY})


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes that each conversation passes: its key, that of the node above, and words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    small = stored(turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "turns")
    placed = number_in_order(small, ["turn", "content"], within=["conv_id"])
    placed = stored(placed.select("conv_id", "position", "words", F.xxhash64("position", "content").alias("da"), F.xxhash64("content", "position").alias("db")), "turns")
    keyed = _running_keys(placed).select(
        "conv_id", (F.col("position") + 1).alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("da")).alias("above_a"), F.col("b").bitwiseXOR(F.col("db")).alias("above_b"), "words"
    )
    none = F.lit(0).cast("long")
    roots = conversations.where("conv_id is not null").select("conv_id").union(small.select("conv_id")).distinct()
    roots = roots.select("conv_id", none.alias("depth"), none.alias("a"), none.alias("b"), F.lit(None).cast("long").alias("above_a"), F.lit(None).cast("long").alias("above_b"), none.alias("words"))
    return stored(roots.unionByName(keyed), "steps")


def _sums(values: list[str]) -> list[Column]:
    return [F.sum(v).alias(v) for v in values]


def totals_below(nodes: DataFrame, steps: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over each node and all nodes below it: (a, b, depth, sums).

    ``nodes`` are (conv_id, depth, a, b, values), with any conversation that
    passes the node; ``steps`` has all nodes that these conversations pass.
    """
    band = F.floor(F.col("depth") / BAND).cast("long")
    above = steps.select("conv_id", band.alias("band"), F.col("depth").alias("up"), "a", "b")
    inside = nodes.select("conv_id", "depth", band.alias("band"), *values).join(above, ["conv_id", "band"]).where("up <= depth")
    totals = stored(inside.groupBy(*KEY, F.col("up").alias("depth")).agg(*_sums(values)), "totals")
    if totals.where(F.col("depth") >= BAND).isEmpty():
        return totals
    tops, top = totals.where(F.col("depth") % BAND == 0), (F.col("depth") / BAND).cast("long")
    owners = nodes.where(F.col("depth") % BAND == 0).select("conv_id", *KEY)
    higher = steps.where(F.col("depth") % BAND == 0).withColumn("depth", top)
    complete = totals_below(tops.join(owners, KEY).withColumn("depth", top), higher, values)
    # A complete top adds to every node of the band above that leads to it.
    handed = complete.where("depth > 0").join(owners, KEY).select("conv_id", (F.col("depth") - 1).alias("band"), *values)
    handed = handed.join(above, ["conv_id", "band"]).select(*KEY, F.col("up").alias("depth"), *values)
    return stored(totals.unionByName(handed).groupBy(*KEY, "depth").agg(*_sums(values)), "totals")


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the rising, comma-joined conv_ids of each key.

    The ids are joined in pieces; a task then reads the pieces of a key one after
    another, however many there are.
    """
    pieces = ends.groupBy(*KEY, F.shiftright("conv_id", LIST_BITS).alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if key == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    found.append((*key, state.hexdigest()))
                key, state = (a, b), sha256(ids.encode())
            yield rows(found)
        if key:
            yield rows([(*key, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], names=[*KEY, "ends_sha256"])

    in_order = stored(pieces, "ends").repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return in_order.select(*KEY, "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, those with one number by a digest
    of their content.  A null role or text is empty.
    Rows that repeat are turns of their own; rows without conv_id are left out.
    ``conversations`` (conv_id) may name more, which have no turns.

    A row is a node: conv_id (the smallest that passes it), depth,
    parent_conv_id (that of the node above), n_convs (conversations that pass),
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (words that the subtree's nodes hold once instead of for each
    conversation) and ends_sha256 (digest of the conversations that end here).
    The root has depth 0; without conversations there are no nodes.
    """
    steps = _steps(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    facts = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.max(c).alias(c) for c in ("words", "above_a", "above_b"))]
    nodes = stored(steps.groupBy(*KEY, "depth").agg(*facts), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    none = F.lit(0).cast("long")
    nodes = stored(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", none)), "nodes")
    values = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    totals = totals_below(nodes.withColumns(values), steps, list(values)).drop("depth")
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("end")).select("conv_id", "end.a", "end.b")
    # Both sides are stored, so that a node with very many children can be split.
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["above_a", "above_b"], "left")
        .join(totals, KEY)
        .join(_list_digests(ends), KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
