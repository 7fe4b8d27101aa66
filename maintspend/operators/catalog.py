"""Option lists and ranges for the dashboard filters (distinct values, top-k)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.functions.columns import CORRECTIVE, NO_LABOR, NO_PART, month_label
from maintspend.operators.filters import in_month, parse_day
from maintspend.operators.flatten import with_items
from maintspend.operators.percentiles import exact_percentiles
from maintspend.operators.ranking import top_rows


def _corrective(items: DataFrame) -> DataFrame:
    return items.filter(F.col("kind") == CORRECTIVE)


def _non_blank(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def has_data(items: DataFrame) -> bool:
    """Whether there is at least one row (reads at most one row)."""
    return len(items.take(1)) > 0


def split_kind(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The corrective and the preventive rows, for views kept per kind."""
    return (items.filter(F.col("kind") == CORRECTIVE), items.filter(F.col("kind") == "PREVENTIVE"))


def opt_customers(items: DataFrame) -> DataFrame:
    """Distinct customer names ranked in ascending binary order. The list is
    bounded by the customer dimension, so one ordered window over it is cheap."""
    names = _corrective(items).filter(_non_blank("customer_name")).select("customer_name").distinct()
    return names.select("customer_name", F.row_number().over(
        Window.orderBy(F.col("customer_name").cast("binary"))).alias("rank"))


def opt_months(items: DataFrame) -> DataFrame:
    """Months with data in either kind, newest first, with Portuguese labels."""
    months = items.filter(F.col("tx_ts").isNotNull()) \
        .select(F.date_trunc("month", "tx_ts").alias("m")).distinct()
    return months.select(
        F.date_format("m", "yyyy-MM").alias("period"), F.year("m").alias("year"),
        F.month("m").alias("month"), month_label(F.col("m")).alias("label"),
        F.row_number().over(Window.orderBy(F.col("m").desc())).alias("rank"),
    )


def range_months(items: DataFrame, date_from: str | None, date_to: str | None) -> DataFrame:
    """The calendar months that a range of dates touches, each with its number of items.

    The dates are texts that start with 'YYYY-MM-DD'. A missing or unreadable
    date, or a range that ends before it starts, touches no month.
    """
    def day(text: str | None) -> dt.date | None:
        try:
            return parse_day(text[:10]) if text else None
        except ValueError:
            return None

    first, last = day(date_from), day(date_to)
    months = []
    while first and last and (first.year, first.month) <= (last.year, last.month):
        months.append((f"{first:%Y-%m}",))
        first = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    asked = items.sparkSession.createDataFrame(months, "month string")
    counts = items.groupBy(F.date_format("tx_ts", "yyyy-MM").alias("month")).agg(F.count("*").alias("items"))
    return asked.join(counts, "month", "left").select("month", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))



def _top_by_count(rows: DataFrame, col: str, n: int, name: str) -> DataFrame:
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = top_rows(counts, [F.col("n").desc(), F.col(col).asc()], n, "rank")
    return top.select("rank", F.col(col).alias(name), "n")


def opt_parts(items: DataFrame, n: int = 200) -> DataFrame:
    return _top_by_count(_corrective(items).filter(_non_blank("part")), "part", n, "part")


def opt_labor(items: DataFrame, n: int = 100) -> DataFrame:
    return _top_by_count(_corrective(items).filter(_non_blank("labor_type")), "labor_type", n,
                         "labor_type")


def opt_keys(items: DataFrame) -> DataFrame:
    rows = _corrective(items).filter(F.col("part").isNotNull() | F.col("labor_type").isNotNull())
    key = F.concat(F.coalesce("part", F.lit(NO_PART)), F.lit(" + "),
                   F.coalesce("labor_type", F.lit(NO_LABOR)))
    return rows.select(key.alias("key")).distinct()


def opt_plans(header: DataFrame, n: int = 100) -> DataFrame:
    return header.filter(_non_blank("plan")).select("plan").distinct().orderBy("plan").limit(n)


def value_range(items: DataFrame) -> DataFrame:
    """Min, max and median approved value (> 0) of corrective items; 0 / 50000 / 5000
    when there is none."""
    rows = _corrective(items).filter(F.col("approved") > 0)
    bounds = rows.agg(F.min("approved").alias("a"), F.max("approved").alias("b"), F.count(F.lit(1)).alias("n"))
    median = exact_percentiles(rows, [], "approved", {"c": 0.5}).select("c")
    agg = bounds.unionByName(median, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("a", "b", "c", "n")])
    some = F.col("n") > 0
    return agg.select(
        F.when(some, F.col("a")).otherwise(F.lit(0.0)).alias("min_value"),
        F.when(some, F.col("b")).otherwise(F.lit(50000.0)).alias("max_value"),
        F.when(some, F.col("c")).otherwise(F.lit(5000.0)).alias("median_value"),
    )


def tooltip_top(items: DataFrame, month: dt.datetime | None = None) -> DataFrame:
    """Top 5 customers, 5 parts and 3 labour types by corrective item count, in one
    pass: names are stacked into (list, name) pairs, counted once, and cut per list
    with ``row_number`` (a group limit before the shuffle)."""
    rows = _corrective(items)
    if month is not None:
        rows = rows.filter(in_month(F.col("tx_ts"), month))
    pairs = rows.selectExpr(
        "stack(3, 'customer', customer_name, 'part', part, 'labor', labor_type) AS (list, name)")
    # Customers may be blank; parts and labour types may not.
    kept = pairs.filter(F.col("name").isNotNull() & ((F.col("list") == "customer") | (F.col("name") != "")))
    counts = kept.groupBy("list", "name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("list").orderBy(F.col("n").desc(), F.col("name").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 5)
    return ranked.filter((F.col("list") != "labor") | (F.col("rank") <= 3)) \
        .select("list", "rank", "name", "n")


def date_bounds(months: DataFrame) -> DataFrame:
    """First day of the earliest month and last day of the newest one."""
    first = F.to_date(F.concat(F.col("period"), F.lit("-01")))
    return months.agg(F.min(first).alias("min_date"), F.last_day(F.max(first)).alias("max_date"))


# DuckDB statements of the option lists, used to test the Spark jobs.
OPT_MONTHS_SQL = with_items("""
SELECT strftime(m, '%Y-%m') AS period, CAST(year(m) AS INTEGER) AS year,
       CAST(month(m) AS INTEGER) AS month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(m)] || ' ' || CAST(year(m) AS VARCHAR) AS label,
       CAST(row_number() OVER (ORDER BY m DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT date_trunc('month', tx_ts) AS m FROM items WHERE tx_ts IS NOT NULL)""")
OPT_PARTS_SQL = with_items("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, part) AS INTEGER) AS rank, part, count(*) AS n
FROM items WHERE kind = 'CORRECTIVE' AND part IS NOT NULL AND part <> ''
GROUP BY part ORDER BY rank LIMIT 200""")
OPT_KEYS_SQL = with_items("""
SELECT DISTINCT coalesce(part, 'SEM PEÇA') || ' + ' || coalesce(labor_type, 'SEM MO') AS key
FROM items WHERE kind = 'CORRECTIVE' AND (part IS NOT NULL OR labor_type IS NOT NULL)""")
VALUE_RANGE_SQL = with_items("""
SELECT coalesce(min(approved), 0.0) AS min_value, coalesce(max(approved), 50000.0) AS max_value,
       coalesce(quantile_cont(approved, 0.5), 5000.0) AS median_value
FROM items WHERE kind = 'CORRECTIVE' AND approved > 0""")
OPT_CUSTOMERS_SQL = with_items("""
SELECT customer_name, CAST(row_number() OVER (ORDER BY encode(customer_name)) AS INTEGER) AS rank
FROM (SELECT DISTINCT customer_name FROM items
      WHERE kind = 'CORRECTIVE' AND customer_name IS NOT NULL AND customer_name <> '')""")
OPT_LABOR_SQL = with_items("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, labor_type) AS INTEGER) AS rank, labor_type,
       count(*) AS n
FROM items WHERE kind = 'CORRECTIVE' AND labor_type IS NOT NULL AND labor_type <> ''
GROUP BY labor_type ORDER BY rank LIMIT 100""")
OPT_PLANS_SQL = with_items("""
SELECT DISTINCT kind AS plan FROM items WHERE kind = 'PREVENTIVE' ORDER BY plan LIMIT 100""")
TOOLTIP_TOP_SQL = with_items("""
, c AS (SELECT * FROM items WHERE kind = 'CORRECTIVE')
, cu AS (SELECT 'customer' AS list, customer_name AS name, count(*) AS n FROM c
         WHERE customer_name IS NOT NULL GROUP BY 2)
, pa AS (SELECT 'part' AS list, part AS name, count(*) AS n FROM c
         WHERE part IS NOT NULL AND part <> '' GROUP BY 2)
, la AS (SELECT 'labor' AS list, labor_type AS name, count(*) AS n FROM c
         WHERE labor_type IS NOT NULL AND labor_type <> '' GROUP BY 2)
, ranked AS (SELECT list, CAST(row_number() OVER (PARTITION BY list ORDER BY n DESC, name) AS INTEGER) AS rank,
                    name, n FROM (SELECT * FROM cu UNION ALL SELECT * FROM pa UNION ALL SELECT * FROM la))
SELECT * FROM ranked WHERE (list = 'labor' AND rank <= 3) OR (list <> 'labor' AND rank <= 5)""")
DATE_BOUNDS_SQL = with_items("""
SELECT CAST(min(date_trunc('month', tx_ts)) AS DATE) AS min_date,
       last_day(CAST(max(date_trunc('month', tx_ts)) AS DATE)) AS max_date
FROM items WHERE tx_ts IS NOT NULL""")
