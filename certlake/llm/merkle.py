"""A dataset manifest that proves each record: a tree of digests with versions.

Records are the leaves of a tree for each group; the groups' roots are the leaves
of a last tree, whose root stands for the whole dataset.  A changed record makes a
new version of the tree that copies only the nodes between its leaf and the root
and shares all others.

Trees are cut into bands of some levels.  A block of a band, the
aligned stretch of nodes under one root, fits one task.  Blocks hand their roots
to the band above, as deep as the data needs.  On the way down, each block learns
what lies beside its own path to the top, so that versions of a leaf are finished
where the leaf is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certlake.llm.stored import stored
from certlake.operators.ordering import number_in_order

BLOCK_LEVELS = 12

NODE_SCHEMA = "tree long, total long, position long, digest string"
PATH_SCHEMA = "tree long, block long, above array<string>, subroot string, root string"
PROOF_SCHEMA = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
    "version_root string, copied array<string>"
)


def record_digest(values: Sequence[Column | str]) -> Column:
    """SHA-256 of a record: each value as byte count, colon and text, null as a dash."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """A block's levels from its nodes up to its root; ``total`` nodes are in the tree."""
    levels = [nodes]
    for _ in range(min(height, (total - 1).bit_length())):
        nodes = [_parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _beside(levels: list[list[str]], at: int) -> list[str]:
    """What node ``at`` is hashed with on each level: ``<`` a left, ``>`` a right sibling, or nothing."""
    path = []
    for nodes in levels[:-1]:
        other = at ^ 1
        path.append(("<" if at & 1 else ">") + nodes[other] if other < len(nodes) else "")
        at >>= 1
    return path


def _copies(node: str, path: list[str]) -> list[str]:
    """``node`` and all nodes above it."""
    nodes = [node]
    for other in path:
        node = _parent(other[1:], node) if other.startswith("<") else _parent(node, other[1:])
        nodes.append(node)
    return nodes


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names=list(names))


def _roots(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's root, as a node of the band above."""
    for batch in batches:
        rows = [
            (r["tree"], -(-r["total"] >> height), r["block"], _levels(r["digests"], r["total"], height)[-1][0]) for r in batch.to_pylist()
        ]
        yield _batch(rows, NODE_SCHEMA)


def _paths_down(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies beside the way to the top, for each node of a block."""
    for batch in batches:
        for r in batch.to_pylist():
            levels, base = _levels(r["digests"], r["total"], height), r["block"] << height
            yield _batch([(r["tree"], base + i, _beside(levels, i) + r["above"], r["subroot"], r["root"]) for i in range(len(levels[0]))], PATH_SCHEMA)


def _proofs(height: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof and version of each leaf."""
    for batch in batches:
        for r in batch.to_pylist():
            levels, rows = _levels([x["digest"] for x in r["nodes"]], r["total"], height), []
            for i, node in enumerate(r["nodes"]):
                path = _beside(levels, i) + r["above"]
                copies = _copies(node["changed"] or node["digest"], path)
                changed = node["changed"] not in (None, node["digest"])
                proof = _parent(*(x[1:] for x in path))
                rows.append((node["doc_id"], node["digest"], r["subroot"], r["root"], proof, copies[-1], copies if changed else None))
            yield _batch(rows, PROOF_SCHEMA)


def _blocks(nodes: DataFrame, height: int, *more: str) -> DataFrame:
    """Gather (tree, total, position, digest) into aligned blocks, in order."""
    members = F.array_sort(F.collect_list(F.struct("position", "digest", *more)))
    return stored(nodes.groupBy("tree", "total", F.shiftright("position", height).alias("block")).agg(members.alias("nodes")), "blocks")


def _digests(blocks: DataFrame, *more: str) -> DataFrame:
    return blocks.select("tree", "total", "block", F.col("nodes.digest").alias("digests"), *more)


def _grow(blocks: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """All bands from ``blocks`` up, and the single node that each tree ends in."""
    bands = [blocks]
    while True:
        nodes = stored(_digests(bands[-1]).mapInArrow(partial(_roots, height), NODE_SCHEMA), "roots")
        if nodes.where("total > 1").isEmpty():
            return bands, nodes
        bands.append(_blocks(nodes, height))


def _descend(bands: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """Paths of the lowest band's blocks, from those of the highest band's."""
    for band in reversed(bands[1:]):
        paths = stored(_digests(band.join(paths, ["tree", "block"]), "above", "subroot", "root").mapInArrow(partial(_paths_down, height), PATH_SCHEMA), "paths")
    return paths


def prove_records(leaves: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``leaves`` (doc_id, group, digest, changed) and prove each.

    In a group, leaves are ordered by doc_id, then digest, nulls first; groups by
    their value, null first.  Two neighbours make a node, and so does what is
    left alone while there are others.  ``changed`` is the digest that the record
    has now, or null if nobody has changed it.

    Returns doc_id, leaf, subroot (of its group), root, proof_sha256 (digest of all
    that the leaf is hashed with, from below), version_root (the root with the
    changed leaf and all others as they were) and copied (the version's own
    nodes from leaf to root; null if nothing changed).  Repeated rows are
    leaves of their own, and an empty table stays empty.  A task works on blocks of
    2 ** ``height`` leaves.
    """
    leaves = stored(leaves.select("doc_id", "group", "digest", "changed"), "leaves")
    groups = stored(number_in_order(leaves.select("group").distinct(), ["group"], name="tree"), "groups")
    with_tree = leaves.join(groups, leaves["group"].eqNullSafe(groups["group"])).select("doc_id", "digest", "changed", "tree")
    placed = number_in_order(with_tree, ["doc_id", "digest"], within=["tree"])
    # A row for each block, so that the leaves of a large group aren't dealt by group.
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("total") - 1, height)))
    totals = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("total")).withColumn("block", block)
    placed = placed.withColumn("block", F.shiftright("position", height)).join(totals, ["tree", "block"])
    bands, subroots = _grow(_blocks(placed, height, "doc_id", "changed"), height)

    # The groups' roots are the leaves of one more tree.
    top = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("total"), F.col("tree").alias("position"), "digest")
    top_bands, root = _grow(_blocks(top, height), height)
    nothing = F.array().cast("array<string>")
    start = root.select("tree", F.lit(0).cast("long").alias("block"), nothing.alias("above"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    lowest = _descend(top_bands, start, height)
    over = _digests(top_bands[0].join(lowest, ["tree", "block"]), "above", "subroot", "root").mapInArrow(partial(_paths_down, height), PATH_SCHEMA)
    over = over.select(F.col("block").alias("tree"), "above", "root").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    paths = _descend(bands, stored(over.select("tree", F.lit(0).cast("long").alias("block"), "above", "subroot", "root"), "paths"), height)
    return bands[0].join(paths, ["tree", "block"]).select("total", "nodes", "above", "subroot", "root").mapInArrow(partial(_proofs, height), PROOF_SCHEMA)
