"""Price benchmarks per labour type, part and region, and savings per item.

Benchmarks are grouped aggregates with exact continuous percentiles (linear
interpolation at position p·(n−1)). Spark's ``percentile`` keeps a value→count
map per group and merges partial maps after the shuffle, so a hot group costs
memory in its distinct values, not in its rows. ``approx=True`` swaps in
``percentile_approx`` (bounded memory per group, stated rank error);
``BenchmarkParams(large_groups=True)`` stays exact and spreads the values of a large group
over tasks, as the scheduled rebuild of the stored benchmarks does.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.functions.columns import APPROVED, PENDING
from maintspend.operators.flatten import with_items
from maintspend.operators.percentiles import exact_percentiles

LABOR_KEYS = ["labor_type", "region_code", "asset_family"]
PART_KEYS = ["part_desc", "part_variant", "region_code"]

SAVINGS_COLUMNS = [
    "order_id", "item_id", "kind", "tx_ts", "median_labor", "median_part", "sav_labor",
    "sav_part", "sav_total", "labor_above", "part_above",
]

LARGE_GROUP = 100_000  # rows of a group whose values still fit one task with ease


@dataclass(frozen=True)
class BenchmarkParams:
    min_samples: int = 3
    # percentile_approx accuracy: rank error at most n / accuracy.
    approx_accuracy: int = 10_000
    # Find exact percentiles of groups above LARGE_GROUP rows by distributed counts, so that their
    # values don't meet in one task; takes more steps, which pays off for large tables.
    large_groups: bool = False


def _percentiles(value: str, approx: bool, accuracy: int) -> Column:
    if approx:
        return F.percentile_approx(value, [0.5, 0.7], accuracy)
    return F.percentile(value, [0.5, 0.7])


def _benchmark(
    rows: DataFrame, keys: list[str], value: str, suffix: str, params: BenchmarkParams,
    approx: bool, with_sum: bool = False,
) -> DataFrame:
    if params.large_groups and not approx:
        large = F.broadcast(rows.groupBy(*keys).count().filter(F.col("count") > LARGE_GROUP)).alias("l")
        in_large = reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys])
        small = _benchmark(rows.alias("r").join(large, in_large, "left_anti"), keys, value, suffix,
                           replace(params, large_groups=False), approx, with_sum)
        rows = rows.alias("r").join(large, in_large, "left_semi")
        points = exact_percentiles(rows, keys, value, {f"median_{suffix}": 0.5, f"p70_{suffix}": 0.7}).drop("n")
        sums = [F.sum(value).alias(f"sum_{suffix}")] if with_sum else []
        totals = rows.groupBy(*keys).agg(F.avg(value).alias(f"mean_{suffix}"), *sums, F.count("*").alias("n")) \
            .filter(F.col("n") >= params.min_samples)
        same = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys])
        return small.union(totals.alias("t").join(points.alias("p"), same).select(
            *[f"t.{k}" for k in keys], f"median_{suffix}", f"p70_{suffix}", f"mean_{suffix}",
            *([f"sum_{suffix}"] if with_sum else []), "n"))
    aggs = [
        _percentiles(value, approx, params.approx_accuracy).alias("_q"),
        F.avg(value).alias(f"mean_{suffix}"),
        F.count(F.lit(1)).alias("n"),
    ]
    if with_sum:
        aggs.insert(2, F.sum(value).alias(f"sum_{suffix}"))
    out = rows.groupBy(*keys).agg(*aggs).filter(F.col("n") >= params.min_samples)
    cols = [*keys, F.col("_q")[0].alias(f"median_{suffix}"), F.col("_q")[1].alias(f"p70_{suffix}"),
            f"mean_{suffix}"]
    if with_sum:
        cols.append(f"sum_{suffix}")
    return out.select(*cols, "n")


def ref_labor(items: DataFrame, params: BenchmarkParams = BenchmarkParams(),
              approx: bool = False) -> DataFrame:
    """Labour benchmark per (labor_type, region_code, asset_family), exact text."""
    rows = items.filter(
        (F.col("labor_value") > 0) & F.col("labor_type").isNotNull()
        & (F.col("labor_type") != "N/A") & F.col("region_code").isNotNull()
    )
    return _benchmark(rows, LABOR_KEYS, "labor_value", "labor", params, approx)


def ref_part(items: DataFrame, params: BenchmarkParams = BenchmarkParams(),
             approx: bool = False) -> DataFrame:
    """Part benchmark per (part_desc, part_variant, region_code); a null variant is its own group."""
    rows = items.filter(
        (F.col("part_value") > 0) & F.col("part_desc").isNotNull() & F.col("region_code").isNotNull()
    )
    return _benchmark(rows, PART_KEYS, "part_value", "part", params, approx)


def ref_total(items: DataFrame, params: BenchmarkParams = BenchmarkParams(),
              approx: bool = False) -> DataFrame:
    """Approved-total benchmark per (labor_type, region_code, asset_family), with the sum."""
    rows = items.filter((F.col("approved") > 0) & F.col("region_code").isNotNull())
    return _benchmark(rows, LABOR_KEYS, "approved", "total", params, approx, with_sum=True)


def _blank_key(cols: list[str]) -> Column:
    """Join key where null and '' are the same value.

    One struct, unlike the columns that benchmarks are grouped by: so both sides of a join are
    shuffled for the join alone, and Spark splits partitions of very frequent keys at run time.
    """
    return F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])


def _unique_on_blank_key(bench: DataFrame, keys: list[str], median: str, key: str) -> DataFrame:
    """One benchmark row per key once null and '' are merged (largest sample wins),
    so that a lookup can never double an item."""
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in keys]
    best = bench.select(*blank, "n", median).groupBy(*keys).agg(F.max(F.struct("n", median)).alias("_b"))
    return best.select(_blank_key(keys).alias(key), F.col(f"_b.{median}").alias(median))


def with_savings(items: DataFrame, labor_bench: DataFrame, part_bench: DataFrame) -> DataFrame:
    """Items plus benchmark medians and savings columns (null for non-savings rows).

    A savings row is an APPROVED item with labour or part value above zero.
    sav_labor = max(0, median_labor − labor_value), sav_part likewise,
    sav_total = max(0, quoted − approved) + sav_labor + sav_part.
    """
    # The benchmark tables are small in practice, but computed inline their size is
    # only known at run time: AQE turns these joins into broadcast joins from the
    # runtime statistics. Benchmarks read back from storage are broadcast by the
    # planner's file-size check.
    lab = _unique_on_blank_key(labor_bench, LABOR_KEYS, "median_labor", "_labor_key")
    prt = _unique_on_blank_key(part_bench, PART_KEYS, "median_part", "_part_key")
    eligible = (F.col("status") == APPROVED) & (
        (F.coalesce(F.col("labor_value"), F.lit(0.0)) > 0)
        | (F.coalesce(F.col("part_value"), F.lit(0.0)) > 0)
    )
    base = items.select("*", _blank_key(LABOR_KEYS).alias("_labor_key"), _blank_key(PART_KEYS).alias("_part_key"),
                        F.coalesce(eligible, F.lit(False)).alias("_saving"))
    joined = base.join(lab, "_labor_key", "left").join(prt, "_part_key", "left")
    zero = F.lit(0.0)
    lab_v = F.coalesce(F.col("labor_value"), zero)
    prt_v = F.coalesce(F.col("part_value"), zero)
    sav_labor = F.greatest(zero, F.coalesce(F.col("median_labor"), zero) - lab_v)
    sav_part = F.greatest(zero, F.coalesce(F.col("median_part"), zero) - prt_v)
    discount = F.greatest(zero, F.coalesce(F.col("quoted"), zero) - F.coalesce(F.col("approved"), zero))
    on = F.col("_saving")
    return joined.select(
        *items.columns,
        F.when(on, F.col("median_labor")).alias("median_labor"),
        F.when(on, F.col("median_part")).alias("median_part"),
        F.when(on, sav_labor).alias("sav_labor"),
        F.when(on, sav_part).alias("sav_part"),
        F.when(on, discount + sav_labor + sav_part).alias("sav_total"),
        F.when(on, F.coalesce((F.col("labor_value") > F.coalesce(F.col("median_labor"), zero))
                              .cast("int"), F.lit(0))).alias("labor_above"),
        F.when(on, F.coalesce((F.col("part_value") > F.coalesce(F.col("median_part"), zero))
                              .cast("int"), F.lit(0))).alias("part_above"),
        on.alias("is_saving"),
    )


def savings_per_item(items: DataFrame, labor_bench: DataFrame | None = None,
                     part_bench: DataFrame | None = None) -> DataFrame:
    """One savings row per approved item with labour or part value."""
    labor_bench = ref_labor(items) if labor_bench is None else labor_bench
    part_bench = ref_part(items) if part_bench is None else part_bench
    return with_savings(items, labor_bench, part_bench).filter("is_saving").select(*SAVINGS_COLUMNS)


def savings_totals(savings: DataFrame) -> DataFrame:
    return savings.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("sav_labor").alias("sav_labor_sum"),
        F.sum("sav_part").alias("sav_part_sum"),
        F.sum("sav_total").alias("sav_total_sum"),
        F.avg("sav_total").alias("sav_total_mean"),
    )


_GRAINS = {"day": "day", "week": "week", "month": "month", "year": "year"}


def savings_by_period(savings: DataFrame, grain: str = "month", periods: int = 12) -> DataFrame:
    """Savings sums per day/week (Monday)/month/year, the newest ``periods`` periods."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, got {grain!r}")
    return (
        savings.filter(F.col("tx_ts").isNotNull())
        .groupBy(F.date_trunc(_GRAINS[grain], "tx_ts").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("sav_labor").alias("sav_labor_sum"),
            F.sum("sav_part").alias("sav_part_sum"),
            F.sum("sav_total").alias("sav_total_sum"),
        )
        .orderBy(F.col("period").desc())
        .limit(periods)
    )


def ref_labor_lookup(labor_bench: DataFrame, requests: DataFrame) -> DataFrame:
    """Median for each requested (labor_type, region_code, asset_family): the exact
    group's, else the mean median of that type and region, else null."""
    exact = labor_bench.select(*LABOR_KEYS, F.col("median_labor").alias("_exact"))
    by_region = labor_bench.groupBy("labor_type", "region_code").agg(
        F.avg("median_labor").alias("_mean")
    )
    return (
        requests.select(*LABOR_KEYS)
        .join(exact, LABOR_KEYS, "left")
        .join(by_region, ["labor_type", "region_code"], "left")
        .select(*LABOR_KEYS, F.coalesce("_exact", "_mean").alias("median_labor"),
                F.col("_exact").isNotNull().alias("exact"))
    )


def ref_part_lookup(part_bench: DataFrame, requests: DataFrame) -> DataFrame:
    """Median of the matching part group per request; null and '' variants match."""
    bench = _unique_on_blank_key(part_bench, PART_KEYS, "median_part", "_part_key")
    return (
        requests.select(*PART_KEYS, _blank_key(PART_KEYS).alias("_part_key"))
        .join(bench, "_part_key", "left")
        .select(*PART_KEYS, "median_part")
    )


def negotiation_worklist(items: DataFrame, total_bench: DataFrame) -> DataFrame:
    """Pending items quoted above the median approved total of their labour type, region and asset family.

    Items without a benchmark aren't listed. A tenth of a cent absorbs rounding noise.
    """
    pending = items.filter((F.col("status") == PENDING) & (F.col("quoted") > 0))
    excess = F.col("quoted") - F.col("median_total")
    return pending.join(total_bench.select(*LABOR_KEYS, "median_total", "p70_total"), LABOR_KEYS).filter(excess > 0.001).select(
        "order_id", "item_id", "customer_name", "merchant", "part", "labor_type", "tx_ts", "quoted", "median_total", "p70_total",
        excess.alias("excess"))


def part_median(items: DataFrame) -> DataFrame:
    """Median approved value per upper-cased, trimmed part name."""
    return (
        items.filter((F.col("approved") > 0) & F.col("part").isNotNull())
        .groupBy(F.upper(F.trim("part")).alias("part_key"))
        .agg(F.percentile("approved", 0.5).alias("median_approved"), F.count(F.lit(1)).alias("n"))
    )


# DuckDB statements of the benchmarks and savings over the flat items, used to
# test the Spark jobs (prefix with ``flatten.with_items``).
_REF_LABOR_BODY = """
SELECT labor_type, region_code, asset_family,
       quantile_cont(labor_value, 0.5) AS median_labor, quantile_cont(labor_value, 0.7) AS p70_labor,
       avg(labor_value) AS mean_labor, count(*) AS n
FROM items
WHERE labor_value > 0 AND labor_type IS NOT NULL AND labor_type <> 'N/A' AND region_code IS NOT NULL
GROUP BY labor_type, region_code, asset_family HAVING count(*) >= 3
"""

_REF_PART_BODY = """
SELECT part_desc, part_variant, region_code,
       quantile_cont(part_value, 0.5) AS median_part, quantile_cont(part_value, 0.7) AS p70_part,
       avg(part_value) AS mean_part, count(*) AS n
FROM items
WHERE part_value > 0 AND part_desc IS NOT NULL AND region_code IS NOT NULL
GROUP BY part_desc, part_variant, region_code HAVING count(*) >= 3
"""

_REF_TOTAL_BODY = """
SELECT labor_type, region_code, asset_family,
       quantile_cont(approved, 0.5) AS median_total, quantile_cont(approved, 0.7) AS p70_total,
       avg(approved) AS mean_total, sum(approved) AS sum_total, count(*) AS n
FROM items
WHERE approved > 0 AND region_code IS NOT NULL
GROUP BY labor_type, region_code, asset_family HAVING count(*) >= 3
"""

_SAVINGS_BODY = f"""
, rl AS ({_REF_LABOR_BODY}), rp AS ({_REF_PART_BODY})
, savings AS (
SELECT i.order_id, i.item_id, i.kind, i.tx_ts, rl.median_labor, rp.median_part,
       greatest(0.0, coalesce(rl.median_labor, 0) - coalesce(i.labor_value, 0)) AS sav_labor,
       greatest(0.0, coalesce(rp.median_part, 0) - coalesce(i.part_value, 0)) AS sav_part,
       greatest(0.0, coalesce(i.quoted, 0) - coalesce(i.approved, 0))
         + greatest(0.0, coalesce(rl.median_labor, 0) - coalesce(i.labor_value, 0))
         + greatest(0.0, coalesce(rp.median_part, 0) - coalesce(i.part_value, 0)) AS sav_total,
       CASE WHEN i.labor_value > coalesce(rl.median_labor, 0) THEN 1 ELSE 0 END AS labor_above,
       CASE WHEN i.part_value > coalesce(rp.median_part, 0) THEN 1 ELSE 0 END AS part_above
FROM items i
LEFT JOIN rl ON coalesce(i.labor_type, '') = coalesce(rl.labor_type, '')
            AND coalesce(i.region_code, '') = coalesce(rl.region_code, '')
            AND coalesce(i.asset_family, '') = coalesce(rl.asset_family, '')
LEFT JOIN rp ON coalesce(i.part_desc, '') = coalesce(rp.part_desc, '')
            AND coalesce(i.part_variant, '') = coalesce(rp.part_variant, '')
            AND coalesce(i.region_code, '') = coalesce(rp.region_code, '')
WHERE i.status = 'APPROVED' AND (coalesce(i.labor_value, 0) > 0 OR coalesce(i.part_value, 0) > 0))
"""

REF_LABOR_SQL = with_items(_REF_LABOR_BODY)
REF_PART_SQL = with_items(_REF_PART_BODY)
REF_TOTAL_SQL = with_items(_REF_TOTAL_BODY)
SAVINGS_PER_ITEM_SQL = with_items(_SAVINGS_BODY + "SELECT * FROM savings")
SAVINGS_TOTALS_SQL = with_items(_SAVINGS_BODY + """
SELECT count(*) AS n_items, sum(sav_labor) AS sav_labor_sum, sum(sav_part) AS sav_part_sum,
       sum(sav_total) AS sav_total_sum, avg(sav_total) AS sav_total_mean FROM savings""")
PART_MEDIAN_SQL = with_items("""
SELECT upper(trim(part)) AS part_key, quantile_cont(approved, 0.5) AS median_approved, count(*) AS n
FROM items WHERE approved > 0 AND part IS NOT NULL GROUP BY 1""")
SAVINGS_BY_PERIOD_SQL = with_items(_SAVINGS_BODY + """
SELECT date_trunc('month', tx_ts) AS period, count(*) AS n_items, sum(sav_labor) AS sav_labor_sum,
       sum(sav_part) AS sav_part_sum, sum(sav_total) AS sav_total_sum
FROM savings WHERE tx_ts IS NOT NULL GROUP BY 1 ORDER BY period DESC LIMIT 12""")
REF_LABOR_LOOKUP_SQL = with_items(f"""
, rl AS ({_REF_LABOR_BODY})
, req AS (SELECT DISTINCT labor_type, region_code, asset_family FROM items)
, mean AS (SELECT labor_type, region_code, avg(median_labor) AS m FROM rl GROUP BY 1, 2)
SELECT req.labor_type, req.region_code, req.asset_family, coalesce(rl.median_labor, mean.m) AS median_labor,
       rl.median_labor IS NOT NULL AS exact
FROM req
LEFT JOIN rl ON req.labor_type = rl.labor_type AND req.region_code = rl.region_code
            AND req.asset_family = rl.asset_family
LEFT JOIN mean ON req.labor_type = mean.labor_type AND req.region_code = mean.region_code""")
REF_PART_LOOKUP_SQL = with_items(f"""
, rp AS ({_REF_PART_BODY})
, req AS (SELECT DISTINCT part_desc, part_variant, region_code FROM items WHERE part_desc IS NOT NULL)
SELECT req.part_desc, req.part_variant, req.region_code, rp.median_part
FROM req LEFT JOIN rp ON req.part_desc = rp.part_desc
                     AND coalesce(req.part_variant, '') = coalesce(rp.part_variant, '')
                     AND req.region_code = rp.region_code""")

# The rebuilt savings table equals the savings of the stored items.
PRICING_REBUILD_SQL = SAVINGS_PER_ITEM_SQL
NEGOTIATION_WORKLIST_SQL = with_items(f"""
, rt AS ({_REF_TOTAL_BODY})
SELECT order_id, item_id, customer_name, merchant, part, labor_type, tx_ts, quoted, median_total, p70_total,
       quoted - median_total AS excess
FROM items JOIN rt USING (labor_type, region_code, asset_family)
WHERE status = 'PENDING' AND quoted > 0 AND quoted - median_total > 0.001""")
