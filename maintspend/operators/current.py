"""Current state of delivery logs and other keep-one-row-per-key reductions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``.

    Remaining ties are broken by the other columns, so the result is
    deterministic and exact copies count once. Written as ``max(struct)``, a
    plain aggregate: Spark combines it map-side before the shuffle, so a key
    that holds a large share of the rows still reaches the reducer as one
    partial row per input partition. Columns in ``drop`` are left out.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_row")
    out = [c for c in df.columns if c not in drop]
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in out]
    )
