"""Near duplicates among embeddings by dual traversal of cover trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import stored
from spokewise.llm.components import connected_components
from spokewise.sources.tables import read_table

# Distinct vectors in one block; every pair of blocks with equal label is one task's work.
BLOCK = 2048
# Nodes with as few points as this are compared point by point.
LEAF = 48


@dataclass
class Node:
    """Points of a cover tree within ``radius`` of the point ``centre``."""

    centre: int
    radius: float
    points: np.ndarray
    children: list[Node]


def cover_tree(x: np.ndarray) -> Node:
    """Nested cover of unit vectors: the radius halves from level to level.

    Each level takes centres one after another among the points not yet
    covered, and each centre covers the points within the level's radius. A
    node also keeps the true distance to its farthest point, which is the
    bound used for pruning.
    """

    def build(points: np.ndarray, centre: int, reach: float) -> Node:
        away = np.sqrt(np.maximum(2 - 2 * (x[points] @ x[centre]), 0))
        node = Node(centre, float(away.max()), points, [])
        if len(points) > LEAF and node.radius > 1e-7:
            while reach >= node.radius:
                reach /= 2
            rest = points
            while len(rest):
                near = 2 - 2 * (x[rest] @ x[rest[0]]) <= reach * reach
                near[0] = True
                node.children.append(build(rest[near], int(rest[0]), reach / 2))
                rest = rest[~near]
        return node

    return build(np.arange(len(x)), 0, 2.0)


def dual_traversal(x: np.ndarray, a: Node, y: np.ndarray, b: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (into ``x`` and ``y``) of all unit vectors with at least this cosine.

    Two nodes are left out together when their centres are farther apart than
    the threshold distance plus both covering radii.
    """
    limit = math.sqrt(max(2 - 2 * cosine, 0)) + 1e-9
    stack = [(a, b)]
    while stack:
        p, q = stack.pop()
        if not p.children and not q.children:
            i, j = np.nonzero(x[p.points] @ y[q.points].T >= cosine)
            if len(i):
                yield p.points[i], q.points[j]
            continue
        ps, qs = p.children or [p], q.children or [q]
        away = np.sqrt(np.maximum(2 - 2 * (x[[n.centre for n in ps]] @ y[[n.centre for n in qs]].T), 0))
        reach = np.array([n.radius for n in ps])[:, None] + np.array([n.radius for n in qs])[None, :]
        near = away <= limit + reach
        singles = np.array([len(n.points) == 1 for n in ps])[:, None] & np.array([len(n.points) == 1 for n in qs])[None, :]
        i, j = np.nonzero(near & singles)
        if len(i):
            i, j = np.array([n.centre for n in ps])[i], np.array([n.centre for n in qs])[j]
            found = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
            yield i[found], j[found]
        stack.extend((ps[i], qs[j]) for i, j in zip(*np.nonzero(near & ~singles)))


def linked_vectors(
    vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors with equal label whose cosine is at least ``cosine``, and group them.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own id). Rows link with nothing
    if the label is null, or the vector is null, empty, zero, or holds a null,
    NaN or infinite component; vectors of different lengths don't link. An
    empty table gives an empty result; other columns are ignored.

    Equal vectors are merged first, with their number as weight, so a vector
    copied any number of times is compared once. Each label's distinct vectors
    are dealt into blocks of about ``BLOCK``. A task builds a cover tree for
    each of two blocks and walks both at once. It returns link counts and only
    as many links as connect what it found.
    """
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
        F.transform(vector, lambda v: v.cast("double") + F.lit(0.0)).alias("vector"),
    )
    usable = (
        F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    same = ["label", "vector"]
    distinct = rows.filter(usable).groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("weight"))
    distinct = stored(distinct, "distinct-vectors").withColumn("length", F.size("vector"))
    blocks = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    dealt = (
        distinct.join(blocks, ["label", "length"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "label", "length", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            "own", "first", "weight", "vector",
        )
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("first", kind="stable")
        sides = [block[block["own"] == k] for k in sorted({block["low"].iat[0], block["high"].iat[0]})]
        out = []
        units = []
        for side in sides:
            x = np.vstack(side["vector"].to_numpy()) if len(side) else np.empty((0, 1))
            x = x / np.abs(x).max(axis=1, keepdims=True) if len(x) else x
            units.append(x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x)
        if all(len(u) for u in units):
            trees = [cover_tree(u) for u in units]
            ids, weights = [s["first"].to_numpy() for s in sides], [s["weight"].to_numpy() for s in sides]
            counts = [np.zeros(len(u), dtype=np.int64) for u in units]
            least = [i.copy() for i in ids]
            links = []
            for i, j in dual_traversal(units[0], trees[0], units[-1], trees[-1], cosine):
                if len(sides) == 1:
                    i, j = i[i != j], j[i != j]
                np.add.at(counts[0], i, weights[-1][j])
                if len(sides) == 2:
                    np.add.at(counts[1], j, weights[0][i])
                links.append((i, j))
            pairs = [np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in zip(*links)] or [np.empty(0, dtype=np.int64)] * 2
            changed = len(pairs[0]) > 0
            while changed:  # smallest id reachable within these blocks
                before = [v.copy() for v in least]
                np.minimum.at(least[0], pairs[0], least[-1][pairs[1]])
                np.minimum.at(least[-1], pairs[1], least[0][pairs[0]])
                changed = any((v != w).any() for v, w in zip(before, least))
            out = [pd.DataFrame({"first": i, "n": c, "least": v})[c > 0] for i, c, v in zip(ids, counts, least)]
        return pd.concat(out) if out else pd.DataFrame({"first": [], "n": [], "least": []}, dtype="int64")

    found = stored(
        dealt.groupBy("label", "length", "low", "high").applyInPandas(compare, "first long, n long, least long"),
        "vector-links",
    )
    counts = found.groupBy("first").agg(F.sum("n").alias("n"))
    linked = connected_components(found.select(F.col("first").alias("a"), F.col("least").alias("b")))
    classes = (
        distinct.join(counts, "first", "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select(
            *same, (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    known = rows.filter(usable).join(classes, same).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
