"""Connected components of a graph given as a table of links.

Alternating stars: every node links its larger neighbours to its smallest one
(large star), then its smaller neighbours and itself to the smallest (small
star), until nothing changes; each node then points at the smallest node it can
reach. Before the first round each partition replaces its links by a spanning
forest, so dense groups enter the shuffles with one link per node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintspend.session import checkpoint_dir


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from every node of this partition to the smallest node it reaches within it."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [n for n in parent if root(n) != n]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i:i + 100_000]
        yield pa.record_batch({"src": pa.array(part, pa.int64()),
                               "dst": pa.array([root(n) for n in part], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` has two bigint columns, in any order and with any repeats; links
    with a null end and links of a node to itself say nothing and are ignored.
    Returns ``node``, ``component`` for every node that is not itself the
    smallest of its component; an empty input gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.col(a).cast("bigint").alias("src"), F.col(b).cast("bigint").alias("dst"))
    stars = pairs.filter("src <> dst").mapInArrow(_spanning_forest, "src bigint, dst bigint") \
        .distinct().checkpoint()
    before = None
    while True:
        # src > dst in every row from here on.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state
        both = stars.union(stars.select("dst", "src"))
        stars = _to_smallest(both, F.col("dst") > F.col("src"))
        stars = _to_smallest(stars, F.lit(True)).checkpoint()


def _to_smallest(links: DataFrame, kept) -> DataFrame:
    """Point the neighbours (``dst``, where ``kept``) of each ``src``, and ``src`` itself, at its smallest neighbour."""
    least = links.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    moved = links.filter(kept).join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least).filter("src <> dst").distinct()
