"""Near-duplicate vectors: every pair within a cosine threshold, by cover trees.

On unit vectors a cosine threshold is a distance. Vectors are dealt to the
nearest of a few centres, in blocks of bounded size with a covering radius.
Pairs of blocks that their radii can't rule out meet in one task each, where a
tree of nodes with halving radii is built for either side. Both trees are
walked together: a pair of nodes whose covering radii keep it apart is dropped,
all others end in exact comparisons of their vectors.

A task returns link counts and a spanning set of links, never the pairs.
Vectors without clusters leave little to rule out; comparing them grows with
the square of the table, spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators.components import connected_components
from postsift.llm.vectors import matrix, usable_vectors

#: Centres of the top level and the most vectors of a block.
CENTRES, BLOCK = 12, 6000
#: Vectors of a node that are compared at a time, and children above which halving a radius parts nothing.
LEAF, CHILDREN = 1024, 32


@dataclass
class Node:
    """Rows of a block within ``radius`` of ``centre``; without children its rows are compared."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (rows @ centre)))


def grow(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
    """A cover tree of some rows of unit vectors."""
    node = Node(centre, float(distances(vectors[rows], centre).max(initial=0)) + 1e-7, rows)
    if len(rows) > 64 and node.radius > 1e-3:
        left, parts = rows, []
        while len(left) and len(parts) <= CHILDREN:
            middle = vectors[left[0]]
            near = distances(vectors[left], middle) <= node.radius / 2
            parts.append((left[near], middle))
            left = left[~near]
        if not len(left):
            node.children = [grow(vectors, part, middle) for part, middle in parts]
    if not node.children and len(rows) > LEAF:
        node.children = [Node(centre, node.radius, rows[i : i + LEAF]) for i in range(0, len(rows), LEAF)]
    return node


def meeting_leaves(a: Node, b: Node, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the pairs of leaves that may hold vectors within ``reach`` of each other."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if distances(a.centre[None], b.centre)[0] > a.radius + b.radius + reach:
            continue
        if a.children and (len(a.rows) >= len(b.rows) or not b.children):
            waiting += [(child, b) for child in a.children]
        elif b.children:
            waiting += [(a, child) for child in b.children]
        else:
            yield a.rows, b.rows


def links_between(ids: np.ndarray, vectors: np.ndarray, sides: np.ndarray, cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Links of each row to the other side (or, with one side, to any other row), and links that span their groups."""
    first = np.flatnonzero(sides == 0)
    second = np.flatnonzero(sides == 1) if (sides == 1).any() else first
    counts, spanning = np.zeros(len(ids), dtype=np.int64), []
    if not len(first):
        return counts, spanning
    trees = [grow(vectors, rows, vectors[rows[0]]) for rows in (first, second)]
    for a, b in meeting_leaves(*trees, np.sqrt(2 - 2 * cosine) + 1e-7):
        linked = vectors[a] @ vectors[b].T >= cosine
        if second is first:
            linked &= a[:, None] != b[None, :]
        if not linked.any():
            continue
        counts[a] += linked.sum(axis=1)
        if second is not first:
            counts[b] += linked.sum(axis=0)
        none = np.iinfo(np.int64).max
        left, right = ids[a].copy(), np.full(len(b), none)
        while True:  # the smallest id that links lead to within these leaves
            reached = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0))
            lower = np.minimum(left, np.where(linked, reached[None, :], none).min(axis=1))
            if (reached == right).all() and (lower == left).all():
                break
            left, right = lower, reached
        spanning += [np.stack([ids[a], left], 1), np.stack([ids[b], right], 1)[right < none]]
    return counts, spanning


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``table``.

    ``n_links`` counts the other vectors with at least this cosine,
    ``component_id`` is the smallest id that links lead to, its own included,
    and ``kept`` marks that row. Vectors that can't be compared, as in
    ``usable_vectors``, link with nothing. Rows that repeat an id are vectors of
    their own, with their links added up. An empty table gives an empty result.
    """
    usable = usable_vectors(table, id_col, vector_col)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    units = usable.select("id", F.transform("vector", lambda x: x / length).alias("unit"))
    centres = [r.unit for r in units.orderBy(F.xxhash64("id"), "id").limit(CENTRES).collect()]
    if not centres:
        return table.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    dot = lambda centre: F.aggregate(F.zip_with("unit", F.lit(centre), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    nearest = F.array_max(F.array(*(F.struct(dot(c).alias("cosine"), F.lit(i).alias("cell")) for i, c in enumerate(centres))))
    dealt = units.withColumn("near", nearest).select("id", "unit", "near.*").checkpoint()
    cells = {r.cell: r for r in dealt.groupBy("cell").agg(F.count("*").alias("n"), F.min("cosine").alias("least")).collect()}
    parts = {cell: ceil(r.n / BLOCK) for cell, r in cells.items()}
    radius = {cell: np.sqrt(max(0, 2 - 2 * r.least)) for cell, r in cells.items()}
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    blocks = [(cell, part) for cell in sorted(cells) for part in range(parts[cell])]
    apart = lambda c, d: np.linalg.norm(np.subtract(centres[c], centres[d])) > radius[c] + radius[d] + reach
    pairs = [(i, j) for i, a in enumerate(blocks) for j, b in enumerate(blocks) if i <= j and not apart(a[0], b[0])]
    sides = [(*blocks[i], n, 0) for n, (i, j) in enumerate(pairs)] + [(*blocks[j], n, 1) for n, (i, j) in enumerate(pairs) if i != j]
    plan = table.sparkSession.createDataFrame(sides, "cell int, part int, pair int, side int")
    parts_of = F.create_map(*(F.lit(x) for item in parts.items() for x in item))
    met = dealt.withColumn("part", F.pmod(F.xxhash64("id"), parts_of[F.col("cell")]).cast("int")).join(F.broadcast(plan), ["cell", "part"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        counts, spanning = links_between(ids, matrix(group["unit"]), group["side"].to_numpy(), cosine)
        some = np.flatnonzero(counts)
        links = np.unique(np.concatenate([np.empty((0, 2), np.int64), *spanning]), axis=0)
        links = links[links[:, 0] != links[:, 1]]
        columns = [[ids[some], links[:, 0]], [ids[some], links[:, 1]], [counts[some], np.zeros(len(links), np.int64)]]
        return pa.table([np.concatenate(c) for c in columns], names=["a", "b", "n"])

    found = met.select("pair", "side", "id", "unit").groupBy("pair").applyInArrow(compare, "a bigint, b bigint, n bigint").checkpoint()
    counts = found.groupBy(F.col("a").alias("_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "_id")
    own = F.col(id_col)
    return (
        table.select(id_col)
        .join(counts.join(groups, "_id", "left"), own == F.col("_id"), "left")
        .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", own).alias("component_id"))
        .withColumn("kept", own.eqNullSafe(F.col("component_id")))
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
