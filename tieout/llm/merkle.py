"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

A row's leaf is the SHA-256 of its fields. The leaves of a group (a language) form a tree
of eight children a node, in id order; the groups' roots form the tree above them. A proof
is the siblings from a leaf to the root: whoever holds a row, its proof and the root can
tell whether the row is unchanged without reading the rest.

Leaves are cut into superblocks of 4,096 consecutive ones. A superblock is reduced to
one node by one task, the nodes are cut into superblocks again, and so on up to the root:
every round leaves 4,096 times fewer. On the way down, each superblock is cogrouped with
the few outer nodes it needs, the siblings of its own node, which its task joins with the
siblings inside. So a proof is finished, and folded back to the root to verify it, where
the leaf is; no task sees more than one superblock.

Defined cases: a null field counts as ``-``; a null group is a group of its own, before
all others; rows with the same id are ordered by their leaves; an only leaf is its group's
root, and an only group's root is the root; an empty table has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.ordering import numbered
from tieout.llm.tables import stored

FAN, DEPTH = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields, each with its length in bytes, so that none runs into the next."""
    field = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(field, fields)), 256)


def reduced(nodes: list[str], whole: bool, depth: int) -> list[list[str]]:
    """All levels above and including ``nodes``: up to one node if they are a ``whole`` tree, else ``depth`` more."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= depth:
        last = levels[-1]
        levels.append([digest(last[k: k + FAN]) for k in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    """What stands left and right of a leaf's ancestors in their runs, level by level."""
    out = []
    for level in levels[:-1]:
        start = place - place % FAN
        out.append((level[start:place], level[place + 1: start + FAN]))
        place //= FAN
    return out


def fold(node: str, path: Iterable[tuple[Sequence[str], Sequence[str]]]) -> str:
    for left, right in path:
        node = digest([*left, node, *right])
    return node


_PATH = "array<struct<left:array<string>,right:array<string>>>"


def _superblocks(nodes: DataFrame, depth: int) -> DataFrame:
    """``nodes`` (tree, at, digest and more) with their ``block``, and whether it is the ``whole`` tree; stored."""
    sizes = nodes.groupBy("tree").agg((F.max("at") < FAN**depth).alias("whole"))
    return stored(nodes.join(sizes, "tree").withColumn("block", F.floor(F.col("at") / FAN**depth)), "merkle-blocks")


def _levels(rows: pd.DataFrame, depth: int) -> list[list[str]]:
    return reduced(rows["digest"].tolist(), bool(rows["whole"].iloc[0]), depth)


def climb(nodes: DataFrame, depth: int) -> tuple[list[DataFrame], DataFrame]:
    """Superblocks of ``nodes``, of the nodes above them and so on, and each tree's root (tree, digest)."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "at": rows["block"].iloc[:1], "digest": _levels(rows, depth)[-1]})

    rounds, roots = [], None
    while True:
        rounds.append(_superblocks(nodes, depth))
        blocks = rounds[-1].select("tree", "at", "digest", "block", "whole")
        above = stored(blocks.groupBy("tree", "block").applyInPandas(top, "tree long, at long, digest string"), "merkle-nodes")
        split = blocks.where("not whole").select("tree").distinct()
        done = above.join(split, "tree", "left_anti").select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        if split.isEmpty():
            return rounds, roots
        nodes = above.join(split, "tree", "left_semi")


def descend(rounds: list[DataFrame], depth: int, outer: DataFrame, each: Callable[[pd.DataFrame, list, str], pd.DataFrame], schema: str) -> DataFrame:
    """``each`` leaf superblock with the whole path of every leaf, and the root.

    ``outer`` has the ``path`` from each tree's root to the ``root`` of all.
    """
    def joined(finish: Callable) -> Callable:
        def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            rows, rest = rows.sort_values("at"), [(list(x["left"]), list(x["right"])) for x in above["path"].iloc[0]]
            levels = _levels(rows, depth)
            return finish(rows, [siblings(levels, k) + rest for k in range(len(rows))], above["root"].iloc[0])
        return join

    def onward(rows: pd.DataFrame, paths: list, root: str) -> pd.DataFrame:
        return pd.DataFrame({"of": rows["tree"], "node": rows["at"], "path": [[{"left": a, "right": b} for a, b in p] for p in paths], "root": root})

    known = None
    for k, blocks in reversed(list(enumerate(rounds))):
        above = blocks.where("whole").select("tree").distinct().join(outer, "tree").select(F.col("tree").alias("of"), F.lit(0).cast("long").alias("node"), "path", "root")
        above = above if known is None else above.unionByName(known)
        pairs = blocks.groupBy("tree", "block").cogroup(above.groupBy("of", "node"))
        if k:
            known = stored(pairs.applyInPandas(joined(onward), f"of long, node long, path {_PATH}, root string"), "merkle-paths")
    return pairs.applyInPandas(joined(each), schema)


def verified(docs: DataFrame, copy: DataFrame | None = None, fields: Sequence[str] = FIELDS, doc_id: str = "doc_id", group: str = "lang", depth: int = DEPTH) -> DataFrame:
    """The manifest of ``docs``, and whether each row of ``copy`` still proves to belong to it.

    One row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (digest of all siblings in order), ``folded_root`` (what the copy's
    leaf and the original siblings lead to) and ``verified``. Rows of the copy are found by
    id, of several the smallest leaf; a row that it lacks leads nowhere and isn't verified.
    A task holds up to 8 ** ``depth`` leaves.
    """
    leaf_of = lambda df: leaf([F.col(f"`{c}`") for c in fields])
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{group}`").alias("part"), leaf_of(docs).alias("digest"))
    rows = numbered(stored(rows, "leaves"), ["part", "id", "digest"], "place")
    trees = rows.groupBy("part").agg(F.min("place").alias("start"))
    trees = stored(numbered(trees, ["part"], "tree").withColumnRenamed("part", "own"), "merkle-trees")
    rows = rows.join(trees, F.col("part").eqNullSafe(F.col("own"))).select("tree", (F.col("place") - F.col("start")).alias("at"), "id", "digest")
    if copy is None:
        rows = rows.withColumn("claimed", F.col("digest"))
    else:
        claims = copy.groupBy(F.col(f"`{doc_id}`").alias("copied")).agg(F.min(leaf_of(copy)).alias("claimed"))
        rows = rows.join(claims, F.col("id").eqNullSafe(F.col("copied")), "left").drop("copied")
    # ids travel as text, as pandas would round large ones next to a null
    rounds, subroots = climb(rows.withColumn("id", F.col("id").cast("string")), depth)

    above, top = climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest"), depth)
    start = top.select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    joined = lambda rows, paths, root: pd.DataFrame({
        "tree": rows["at"], "subroot": rows["digest"], "path": [[{"left": a, "right": b} for a, b in p] for p in paths], "root": root})
    outer = stored(descend(above, depth, start, joined, f"tree long, subroot string, path {_PATH}, root string"), "merkle-groups")

    def prove(rows: pd.DataFrame, paths: list, root: str) -> pd.DataFrame:
        folded = [fold(x, p) if isinstance(x, str) else None for x, p in zip(rows["claimed"], paths)]
        proofs = [digest(x for left, right in p for x in (*left, *right)) for p in paths]
        return pd.DataFrame({"tree": rows["tree"], "id": rows["id"], "leaf": rows["digest"], "root": root, "proof_sha256": proofs, "folded_root": folded})

    found = descend(rounds, depth, outer.select("tree", "path", "root"), prove, "tree long, id string, leaf string, root string, proof_sha256 string, folded_root string")
    return found.join(outer.select("tree", "subroot"), "tree").select(
        F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
