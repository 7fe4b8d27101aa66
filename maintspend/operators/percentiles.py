"""Exact percentiles of groups of any size.

Spark's own ``percentile`` keeps all different values of a group in one task. Here
values are counted first, wherever they are, and a coarse histogram of the counts
tells in which narrow range of values each percentile lies. Only the values in
those ranges are then put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_STEPS = 256  # ranges per factor e: neighbouring ones are 0.4 % apart


def value_range_of(value: Column) -> Column:
    """Number of the range that holds ``value``; never falls as the value rises."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * _STEPS)).cast("int")


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, points: Mapping[str, float]) -> DataFrame:
    """Per group of ``keys`` (nulls equal) the continuous percentiles of ``value`` named in ``points``, and ``n``.

    A percentile p lies at position p·(n−1) among the ordered values, between two of them
    by linear interpolation. Nulls don't count; groups without values have no row.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_c")) \
        .withColumn("_range", value_range_of(F.col("_v")))
    group = [F.col(k) for k in keys] or [F.lit(0)]
    # A group has some thousand ranges at most, whatever its size.
    by_range = Window.partitionBy(*group).orderBy("_range")
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_c")) \
        .withColumn("_to", F.sum("_c").over(by_range)).withColumn("_from", F.col("_to") - F.col("_c")) \
        .withColumn("n", F.sum("_c").over(Window.partitionBy(*group)))
    places = F.array(*[f(F.lit(p) * (F.col("n") - 1)) for p in points.values() for f in (F.floor, F.ceil)])
    wanted = ranges.withColumn("_places", F.filter(places, lambda i: (i >= F.col("_from")) & (i < F.col("_to")))) \
        .filter(F.size("_places") > 0).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"), "_from", "n")
    same = F.col("_range") == F.col("_r")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    to = F.col("_from") + F.sum("_c").over(Window.partitionBy(*group, "_range").orderBy("_v"))
    near = counts.join(wanted, same).withColumn("_to", to)

    def at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("_to") - F.col("_c")) & (place < F.col("_to")), F.col("_v")))
    found = []
    for name, p in points.items():
        place = F.lit(p) * (F.col("n") - 1)
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        found.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return near.groupBy(*keys).agg(*found, F.max("n").alias("n"))
