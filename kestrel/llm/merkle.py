"""A Merkle manifest of a corpus: one hash that stands for every document, and proofs for each of them.

The documents of a source are the leaves of its tree, and the roots of all
sources are the leaves of one more. Trees are cut into superblocks of a few
levels. A superblock's nodes are reduced together to its root, level of
superblocks by level. On the way back down, each superblock is cogrouped with the
nodes outside it that its members' proofs need. Its task then reduces its own
levels again, joins the proofs and folds them, so no task sees more of a tree
than one superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

FAN = 16
# Levels that a superblock spans: it has at most FAN ** LEVELS members.
LEVELS = 3

NODES = "tree string, at long, size long, name string, hash string"
PATHS = "tree string, at long, name string, hash string, runs array<string>, places array<int>, subroot string, root string"
PROOFS = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(*columns: Column) -> Column:
    """Hash of some values in order, each with its length before it, so that no two rows give the same input."""
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
              for text in (column.cast("string") for column in columns)]
    return F.sha2(F.concat(*fields), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's place ``at`` in its tree, by ``order``, and the tree's ``size``.

    Rows are sorted over all partitions and numbered within each. Only how many
    nodes of a tree each partition has goes through a window.
    """
    ranged = cut_lineage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("row", F.monotonically_increasing_id())) \
        .withColumn("slice", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    slices = ranged.groupBy("tree", "slice").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "slice", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("slice")) - F.col("n") - F.col("first")).alias("shift"))
    return ranged.join(slices, ["tree", "slice"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "slice", "shift")


def _reduced(hashes: list[str], size: int, levels: int) -> list[list[str]]:
    """A superblock's levels from its members to its root, in a tree that has ``size`` nodes on the members' level."""
    found = [hashes]
    while size > 1 and len(found) <= levels:
        below = found[-1]
        found.append([_hash("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return found


def _paths(found: list[list[str]], place: int) -> tuple[list[str], list[int]]:
    """The runs of nodes that one member's path passes within its superblock, and its place in each."""
    runs, places = [], []
    for level in found[:-1]:
        runs.append("".join(level[place // FAN * FAN:(place // FAN + 1) * FAN]))
        places.append(place % FAN)
        place //= FAN
    return runs, places


def _split(runs: list[str], places: list[int]) -> list[tuple[str, str]]:
    """What stands before and after the path's own node in each run."""
    width = 64
    return [(run[:width * place], run[width * (place + 1):]) for run, place in zip(runs, places)]


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, then the roots of their superblocks, and so on up to one node for each tree."""
    members = FAN ** levels

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        first = block.iloc[0]
        size = int(first["size"])
        root = _reduced(block["hash"].tolist(), size, levels)[-1][0]
        return pd.DataFrame([(first["tree"], first["at"] // members, -(-size // members), None, root)],
                            columns=["tree", "at", "size", "name", "hash"])

    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = tables[-1].select("tree", "at", "size", "hash")
        tables.append(cut_lineage(below.groupBy("tree", F.floor(F.col("at") / members)).applyInPandas(reduce, NODES)))
    return tables


def _exchanged(nodes: DataFrame, outer: DataFrame, levels: int):
    """Nodes and the outer nodes that their proofs need, cogrouped by superblock."""
    block = F.floor(F.col("at") / FAN ** levels).alias("block")
    return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", F.col("at").alias("block")))


def _descend(tables: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """Paths from every node of ``tables[0]`` to the root, given those of the nodes above the last table."""
    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at", ignore_index=True)
        found = _reduced(block["hash"].tolist(), int(block["size"].iloc[0]), levels)
        top = above.iloc[0]
        local = [_paths(found, place) for place in range(len(block))]
        return block[["tree", "at", "name", "hash"]].assign(
            runs=[runs + list(top["runs"]) for runs, _ in local], places=[places + list(top["places"]) for _, places in local],
            subroot=top["subroot"], root=top["root"])

    for nodes in reversed(tables):
        outer = _exchanged(nodes.select("tree", "at", "size", "name", "hash"), outer, levels).applyInPandas(extend, PATHS)
    return outer


def verify_documents(docs: DataFrame, received: str, levels: int = LEVELS) -> DataFrame:
    """Prove for every document whether its text, as received, is the one in the manifest.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, from
    which the manifest is made, and a column ``received`` with the text to check.
    A row of the result has the document's ``leaf``, its source's ``subroot``, the
    ``root``, a hash of the other nodes on its way there (``proof_sha256``), and the
    root that the received text leads to.

    Nulls are values of their own, also as a source or an id. Repeated rows are
    leaves of their own, and rows with equal ids are ordered by their hash. An
    empty table gives an empty result. Other columns are ignored.
    """
    def leaf(text: str) -> Column:
        return leaf_hash(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)))

    # Trees are named by their source, with a sign before it that sets an empty name apart from none.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    hashed = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf("text").alias("hash"),
                                     F.when(~F.col(received).eqNullSafe(F.col("text")), leaf(received)).alias("changed")))
    leaves = _numbered(hashed, "doc_id", "hash")
    sources = _climb(leaves, levels)
    roots = _climb(_numbered(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "name"), levels)

    outer = roots[-1].select("tree", "at", F.lit(None).cast("string").alias("name"), "hash", F.array().cast("array<string>").alias("runs"),
                             F.array().cast("array<int>").alias("places"), F.lit(None).cast("string").alias("subroot"),
                             F.col("hash").alias("root"))
    outer = _descend(roots[:-1], outer, levels).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.lit(None).cast("string").alias("name"), "hash", "runs", "places",
        F.col("hash").alias("subroot"), "root")
    outer = cut_lineage(_descend(sources[1:-1], outer, levels))

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at", ignore_index=True)
        found = _reduced(block["hash"].tolist(), int(block["size"].iloc[0]), levels)
        top = above.iloc[0]
        outside = _split(top["runs"], top["places"])
        proofs, folded = [], []
        for place, node in enumerate(block["received"]):
            siblings = _split(*_paths(found, place)) + outside
            proofs.append(_hash("".join(before + after for before, after in siblings)))
            for before, after in siblings:
                node = _hash(before + node + after)
            folded.append(node)
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["hash"], "subroot": top["subroot"], "root": top["root"],
            "proof_sha256": proofs, "folded_root": folded, "verified": [node == top["root"] for node in folded]})

    # Ids go through pandas as text, because it keeps whole numbers beside nulls as inexact ones.
    members = leaves.select("tree", "at", "size", F.col("doc_id").cast("string").alias("doc_id"), "hash",
                            F.coalesce("changed", "hash").alias("received"))
    return _exchanged(members, outer, levels).applyInPandas(finish, PROOFS).withColumn("doc_id", F.col("doc_id").cast("long"))
