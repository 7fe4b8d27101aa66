"""Chart-ready views of the KPI evolution: axis labels, period texts and the
series a chart draws. They work on the evolution table (one row per bucket),
so they cost nothing next to the evolution itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maintspend.functions.columns import MONTH_NAMES_PT, round_half_up

# Portuguese month names in lower case, January to December (axis labels use
# their first three letters).
MONTH_NAMES_PT_LOWER = tuple(name.lower() for name in MONTH_NAMES_PT)


def _name(names: tuple[str, ...], ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(ts))


def _day_month(ts: Column) -> Column:
    return F.date_format(ts, "dd/MM")


def x_label(grain: str, bucket: Column) -> Column:
    """Axis label: week 'dd/MM', biweekly or fortnight 'dd/MM/yy', month 'set 2025'."""
    if grain == "week":
        return F.date_format(bucket, "dd/MM")
    if grain in ("biweekly", "fortnight"):
        return F.date_format(bucket, "dd/MM/yy")
    return F.concat(F.substring(_name(MONTH_NAMES_PT_LOWER, bucket), 1, 3), F.lit(" "),
                    F.year(bucket).cast("string"))


def period_text(grain: str, bucket: Column) -> Column:
    """Hover text: 'Sem. dd/MM a dd/MM' for weeks (+6 days), 'Qz. dd/MM a dd/MM'
    for 'biweekly' (week buckets shown with a 15-day span, +14 days) and true
    fortnights (+13 days), '<Mês> yyyy' for months."""
    spans = {"week": ("Sem. ", 6), "biweekly": ("Qz. ", 14), "fortnight": ("Qz. ", 13)}
    if grain in spans:
        prefix, days = spans[grain]
        end = F.date_add(F.to_date(bucket), days)
        return F.concat(F.lit(prefix), _day_month(bucket), F.lit(" a "), _day_month(end))
    return F.concat(_name(MONTH_NAMES_PT, bucket), F.lit(" "), F.year(bucket).cast("string"))


def with_bucket_labels(evo: DataFrame, grain: str = "month") -> DataFrame:
    """The evolution with quarter label ('Qtr n'), axis label and period text."""
    b = F.col("bucket")
    return evo.withColumn("quarter_label", F.concat(F.lit("Qtr "), F.quarter(b).cast("string"))) \
        .withColumn("x_label", x_label(grain, b)).withColumn("period_text", period_text(grain, b))


def chart_series(evo: DataFrame, grain: str = "month") -> DataFrame:
    """Series of the evolution chart: quoted volume and savings over both kinds,
    orders per kind and in total, rates in percent (2 decimals), partial flag."""
    c = F.col
    pct = F.lit(100.0)
    return with_bucket_labels(evo, grain).select(
        "bucket", "x_label", "period_text",
        (c("quoted_corr") + c("quoted_prev")).alias("volume"),
        (c("sav_corr") + c("sav_prev")).alias("savings"),
        (c("orders_corr") + c("orders_prev")).alias("orders"), "orders_corr", "orders_prev",
        round_half_up(pct * c("rate_all"), 2).alias("rate_all_pct"),
        round_half_up(pct * c("rate_corr"), 2).alias("rate_corr_pct"),
        round_half_up(pct * c("rate_prev"), 2).alias("rate_prev_pct"),
        round_half_up(pct * c("silent_rate_all"), 2).alias("silent_rate_all_pct"),
        "partial",
    )


def last_buckets(evo: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest buckets, oldest first (the report's recent series)."""
    newest = evo.orderBy(F.col("bucket").desc()).limit(n)
    return newest.withColumn("_pos", F.row_number().over(Window.orderBy("bucket"))) \
        .orderBy("_pos").drop("_pos")


def _chart_series_sql() -> str:
    from maintspend.operators.evolution import _MONTH, _evolution_sql

    return _evolution_sql(_MONTH, body="""
SELECT bucket,
       substr(['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro',
               'outubro', 'novembro', 'dezembro'][month(bucket)], 1, 3) || ' ' || CAST(year(bucket) AS VARCHAR)
         AS x_label,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(bucket)] || ' ' || CAST(year(bucket) AS VARCHAR)
         AS period_text,
       quoted_corr + quoted_prev AS volume, sav_corr + sav_prev AS savings,
       orders_corr + orders_prev AS orders, orders_corr, orders_prev,
       CAST(round(CAST(100 * rate_all AS DECIMAL(38, 9)), 2) AS DOUBLE) AS rate_all_pct,
       CAST(round(CAST(100 * rate_corr AS DECIMAL(38, 9)), 2) AS DOUBLE) AS rate_corr_pct,
       CAST(round(CAST(100 * rate_prev AS DECIMAL(38, 9)), 2) AS DOUBLE) AS rate_prev_pct,
       CAST(round(CAST(100 * silent_rate_all AS DECIMAL(38, 9)), 2) AS DOUBLE) AS silent_rate_all_pct,
       partial
FROM evo""")


# DuckDB statement of the monthly chart series, used in tests.
CHART_SERIES_SQL = _chart_series_sql()
