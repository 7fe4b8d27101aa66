"""Column expressions shared by the jobs: business rules written as built-in
Spark functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRECTIVE = "CORRECTIVE"
PREVENTIVE = "PREVENTIVE"
APPROVED = "APPROVED"
CANCELLED = "CANCELLED"
PENDING = "PENDING"

# Placeholders written by the flatten when a lookup has no value.
NO_PART = "SEM PEÇA"
NO_LABOR = "SEM MO"
NO_MERCHANT = "Não Informado"
NO_REGION = "N/A"
DEFAULT_VARIANT = "GENERICA"
SYSTEM_APPROVER = "SISTEMA (Automático)"
AUTO_MESSAGE = "Aprovação Automática"
MANUAL_REASON = "Aprovação Manual"
UNKNOWN_ENTITY = "Não Informado"
SCHEDULED_ACCOUNT = "Scheduled Service Authorization"

# Asset families that count as equipment rather than vehicles.
EQUIPMENT_FAMILIES = ("MACHINE", "GENSET", "FORKLIFT")

# Approver names that mean "no person approved this".
NOT_A_PERSON = ("NAO INFORMADO", "SISTEMA")

# LIKE patterns of the automatic-approval message ('_' matches one character,
# so accented and plain spellings both match).
AUTO_LIKE_PATTERNS = ("%aprova__o autom_tica%", "%aprovacao automatica%")

# Plain substrings used by the older all-items-automatic rule.
AUTO_SUBSTRINGS = ("aprovação automática", "aprovacao automatica")

# Portuguese month names, January to December, for period labels.
MONTH_NAMES_PT = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 or null (ANSI-safe)."""
    return F.when(den.isNotNull() & (den != 0), num / den).otherwise(F.lit(0.0))


def norm_text(col: Column) -> Column:
    """Upper-case, trimmed text: the key for case- and padding-insensitive matching."""
    return F.upper(F.trim(col))


def auto_text(message: Column) -> Column:
    """True when the approval message reads as an automatic approval; null stays null."""
    low = F.lower(message)
    return low.like(AUTO_LIKE_PATTERNS[0]) | low.like(AUTO_LIKE_PATTERNS[1])


def auto_substring(message: Column) -> Column:
    """Older rule: the message contains one of the plain automatic-approval phrases."""
    low = F.lower(F.coalesce(message, F.lit("")))
    return low.contains(AUTO_SUBSTRINGS[0]) | low.contains(AUTO_SUBSTRINGS[1])


def human_approver(approver: Column) -> Column:
    """A named person approved: not null, not blank, not a system placeholder."""
    return (
        approver.isNotNull()
        & (F.trim(approver) != "")
        & ~norm_text(approver).isin(*NOT_A_PERSON)
    )


def negotiator(approver: Column, approved: Column, quoted: Column) -> Column:
    """Who negotiated a price cut: the approver (or 'Sistema'), when one happened."""
    cut = F.coalesce(approved, F.lit(0.0)) < F.coalesce(quoted, F.lit(0.0)) - F.lit(0.01)
    return F.when(cut, F.coalesce(F.nullif(F.trim(approver), F.lit("")), F.lit("Sistema")))


def part_labor_key(part: Column, labor: Column) -> Column:
    """Traffic-light key 'part + labour'."""
    return F.concat(F.coalesce(part, F.lit("")), F.lit(" + "), F.coalesce(labor, F.lit("")))


def short_label(text: Column, width: int = 25) -> Column:
    """Trimmed text cut to ``width`` characters with '...' when longer."""
    t = F.trim(text)
    return F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)


def entity_or_unknown(col: Column) -> Column:
    """Display name: '' and null become 'Não Informado'."""
    return F.when(col.isNull() | (col == ""), F.lit(UNKNOWN_ENTITY)).otherwise(col)


def is_equipment(asset_family: Column) -> Column:
    return F.coalesce(asset_family, F.lit("")).isin(*EQUIPMENT_FAMILIES)


def month_label(ts: Column) -> Column:
    """'<Portuguese month name> <year>' of a timestamp."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return F.concat(F.element_at(names, F.month(ts)), F.lit(" "), F.year(ts).cast("string"))


def not_cancelled(status: Column) -> Column:
    """status != 'CANCELLED'; a null status fails, as in SQL."""
    return F.coalesce(status != CANCELLED, F.lit(False))


def day_start(value) -> Column:
    """Midnight of a date or timestamp literal, as a timestamp."""
    return F.to_timestamp(F.to_date(F.lit(value)))


def round_half_up(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with halves going up, on the decimal value.

    Spark's ``round`` on a double rounds its shortest decimal text, so a value
    computed as 26.349999999999998 for 26.35 would go down; passing through a
    nine-decimal DECIMAL first removes that binary noise.
    """
    return F.round(value.cast("decimal(38,9)"), digits).cast("double")
