"""Exact top-k search by inner product with a pair of cover trees.

The data vectors are dealt to blocks of neighbours, each with a cover tree: a
node knows a centre, the radius that covers its vectors and children around
centres that lie far apart. The queries get a tree of their own. A pair of nodes
is dropped when even the best inner product that both radii allow is below the
worst k-th score among its queries; what is left is compared exactly. Queries
are handled in batches of bounded size, each sent to all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.llm.sharing import shared
from maintspend.session import checkpoint_dir

LEAF = 64  # vectors that are compared without a further split
WIDTH = 8  # most children of a node
NO_SCORE = np.iinfo(np.int64).min
TREE_SCHEMA = "block bigint, ids array<bigint>, vectors array<bigint>, first array<bigint>, last array<bigint>, " \
              "centre array<bigint>, child array<bigint>, child_end array<bigint>, radius array<double>"


def scaled_vector(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component as array<bigint>; null if a component is null, NaN or infinite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


@dataclass
class CoverTree:
    """Vectors in tree order; node i holds those from ``first[i]`` to ``last[i]``, its children are
    the nodes ``child[i]`` to ``child_end[i]`` (none for a leaf)."""

    ids: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    child: np.ndarray
    child_end: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        points = vectors.astype(float)
        order, nodes = np.arange(len(ids)), [[0, len(ids), 0, 0, 0, 0.0]]
        for node in nodes:  # grows while it is read
            lo, hi, centre = node[:3]
            members = order[lo:hi]
            away = np.linalg.norm(points[members] - points[centre], axis=1)
            node[5] = float(away.max(initial=0))
            if hi - lo <= LEAF or not node[5]:
                continue
            centres, nearest = [centre], np.zeros(hi - lo, int)
            while len(centres) < WIDTH and away.max() > node[5] / 2:
                centres.append(int(members[away.argmax()]))
                other = np.linalg.norm(points[members] - points[centres[-1]], axis=1)
                nearest[other < away] = len(centres) - 1
                away = np.minimum(away, other)
            order[lo:hi] = members[np.argsort(nearest, kind="stable")]
            ends = lo + np.cumsum(np.bincount(nearest, minlength=len(centres)))
            node[3:5] = len(nodes), len(nodes) + len(centres)
            nodes += [[a, b, c, 0, 0, 0.0] for a, b, c in zip([lo, *ends[:-1].tolist()], ends.tolist(), centres)]
        place = np.argsort(order)
        table = np.array(nodes, float)
        first, last, centre, child, child_end = table[:, :5].astype(np.int64).T
        return cls(ids[order], vectors[order], first, last, place[centre], child, child_end, table[:, 5])


def _bounds(a: CoverTree, b: CoverTree, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Upper bound of the inner products between node i of one tree and node j of the other."""
    x, y = a.vectors[a.centre[i]].astype(float), b.vectors[b.centre[j]].astype(float)
    rest = a.radius[i] * np.linalg.norm(y, axis=1) + b.radius[j] * np.linalg.norm(x, axis=1) + a.radius[i] * b.radius[j]
    dot = np.einsum("ij,ij->i", x, y)
    return dot + rest + 1e-9 * (np.abs(dot) + rest) + 1e-6


def dual_search(queries: CoverTree, data: CoverTree, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k best data vectors of each query (scores, ids), as far as they reach its ``floor``.

    Missing places have score ``NO_SCORE``. A query never finds its own id; ties
    go to the smaller id.
    """
    scores = np.full((len(queries.ids), k), NO_SCORE)
    ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)
    # Sums of products below 2**53 are exact in floating point, which multiplies matrices faster.
    largest = float(np.abs(queries.vectors).max(initial=0)) * float(np.abs(data.vectors).max(initial=0))
    kind = float if largest * max(1, data.vectors.shape[1]) < 2 ** 53 else np.int64
    left, right = queries.vectors.astype(kind), data.vectors.astype(kind)
    worst = np.array([floor[a:b].min(initial=np.iinfo(np.int64).max) for a, b in zip(queries.first, queries.last)])
    i, j, leaves = np.zeros(1, int), np.zeros(1, int), []
    while len(i):
        bound = _bounds(queries, data, i, j)
        kept = bound >= worst[i]
        i, j, bound = i[kept], j[kept], bound[kept]
        q_leaf, d_leaf = queries.child[i] == 0, data.child[j] == 0
        both = q_leaf & d_leaf
        leaves += zip(bound[both].tolist(), i[both].tolist(), j[both].tolist())
        split_q = ~q_leaf & (d_leaf | (queries.radius[i] >= data.radius[j]))
        split_d = ~both & ~split_q
        pairs = [(c, y) for x, y in zip(i[split_q], j[split_q]) for c in range(queries.child[x], queries.child_end[x])]
        pairs += [(x, c) for x, y in zip(i[split_d], j[split_d]) for c in range(data.child[y], data.child_end[y])]
        i, j = np.array(pairs, int).reshape(-1, 2).T
    for bound, x, y in sorted(leaves, reverse=True):
        a, b = slice(queries.first[x], queries.last[x]), slice(data.first[y], data.last[y])
        least = np.maximum(scores[a, -1], floor[a])
        if bound < least.min():
            continue
        found = (left[a] @ right[b].T).astype(np.int64)
        found[queries.ids[a, None] == data.ids[None, b]] = NO_SCORE
        rows = np.flatnonzero((found >= least[:, None]).any(axis=1))
        if not len(rows):
            continue
        all_scores = np.hstack([scores[a][rows], found[rows]])
        all_ids = np.hstack([ids[a][rows], np.broadcast_to(data.ids[b], (len(rows), found.shape[1]))])
        best = np.lexsort((all_ids, -all_scores.astype(float) if kind is float else ~all_scores), axis=-1)[:, :k]
        scores[queries.first[x] + rows] = np.take_along_axis(all_scores, best, 1)
        ids[queries.first[x] + rows] = np.take_along_axis(all_ids, best, 1)
    return scores, ids


def build_blocks(vectors: DataFrame, block: int = 4096, pivots: int = 256) -> DataFrame:
    """Cover trees over neighbourhoods of at most about ``block`` vectors, one row each.

    ``vectors`` has columns ``id`` and ``v`` (array<bigint>). Neighbourhoods
    form around ``pivots`` vectors picked by hash; they shape the blocks, not the
    results. Crowded ones, such as repeats of one vector, are split by id.
    """
    centres = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    corners = np.array([r.v for r in centres], float)
    lengths = (corners ** 2).sum(axis=1) / 2

    @F.arrow_udf("int")
    def nearest(v: pa.Array) -> pa.Array:
        points = v.flatten().to_numpy().reshape(len(v), -1).astype(float)
        return pa.array((points @ corners.T - lengths).argmax(axis=1), pa.int32())

    placed = vectors.withColumn("pivot", nearest("v"))
    sizes = dict(placed.groupBy("pivot").count().collect())
    parts = F.element_at(F.lit([sizes.get(p, 0) // block + 1 for p in range(len(centres))]), F.col("pivot") + 1)
    keyed = placed.select("id", "v", (F.col("pivot").cast("bigint") * (1 << 40) + F.pmod(F.xxhash64("id"), parts))
                          .alias("block"))

    def tree(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        built = CoverTree.build(rows["id"].to_numpy(), np.stack(rows["v"].to_numpy()))
        return pd.DataFrame([[key[0]] + [getattr(built, f.name).ravel() for f in fields(built)]],
                            columns=["block", *(f.name for f in fields(built))])

    return keyed.groupBy("block").applyInPandas(tree, TREE_SCHEMA)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, batch: int = 1 << 15) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have columns ``id`` (bigint, unique) and ``v`` (array<bigint> of
    one length, as from ``scaled_vector``); rows with a null vector take no part.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, a query is no match of itself, and with fewer than ``k``
    other vectors all are returned. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vectors, queries = (t.select("id", "v").filter("v IS NOT NULL") for t in (vectors, queries))
    blocks = build_blocks(vectors, max(1, 4096)).checkpoint() if vectors.take(1) else None
    n_batches = queries.count() // batch + 1
    results = []
    for part in range(n_batches if blocks is not None else 0):
        rows = queries.filter(F.pmod(F.xxhash64("id"), F.lit(n_batches)) == part).collect()
        if not rows:
            continue
        tree = CoverTree.build(np.array([r.id for r in rows]), np.array([r.v for r in rows]))
        # A sixteenth of the blocks gives every query a k-th score that the final one can't fall below.
        first = F.pmod(F.xxhash64("block"), F.lit(16)) == 0
        early = _search(blocks.filter(first), tree, k, np.full(len(rows), NO_SCORE)).checkpoint()
        reached = dict(_ranked(early, k).filter(F.col("rank") == k).select("query_id", "score").collect())
        floor = np.array([reached.get(i, NO_SCORE) for i in tree.ids.tolist()])
        results += [early, _search(blocks.filter(~first), tree, k, floor)]
    if not results:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return _ranked(reduce(DataFrame.union, results), k)


def _search(blocks: DataFrame, tree: CoverTree, k: int, floor: np.ndarray) -> DataFrame:
    common_data = shared((tree, floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = common_data.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, *nodes = (c[row].values.to_numpy() for c in batch.columns[1:])
                data = CoverTree(ids, vectors.reshape(len(ids), -1), *nodes)
                scores, found = dual_search(queries, data, k, least)
                q, place = np.nonzero(scores > NO_SCORE)
                yield pa.record_batch({"query_id": pa.array(queries.ids[q]), "vec_id": pa.array(found[q, place]),
                                       "score": pa.array(scores[q, place])})

    return blocks.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
