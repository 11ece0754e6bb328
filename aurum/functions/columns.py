"""Scalar column expressions shared by the analyses.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that the expressions stay inside whole-stage code generation.  Money and
ratios are computed in decimals and rounded half away from zero before the
final cast to ``double``, so results do not depend on the order in which
partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_WEEK = 7 * MICROS_PER_DAY

# A literal, not NULL, default for missing labels.
UNKNOWN = "Unknown"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round an exact decimal half away from zero, then cast to double."""
    return F.round(col(c), places).cast("double")


def exact(c: Column | str) -> Column:
    """Cast a count or an integer to a decimal so ratios stay exact."""
    return col(c).cast("decimal(20,0)")


def safe_ratio(
    num: Column | str,
    den: Column | str,
    num_type: str = "decimal(28,6)",
    den_type: str = "decimal(28,6)",
) -> Column:
    """Decimal ratio with a zero or NULL divisor giving NULL.

    Spark sizes a decimal quotient from the operand types and keeps as few
    as 6 decimals when both are wide, which can round a value twice.  The
    operands are narrowed to types that hold the data first, so the quotient
    keeps 10 or more decimals before the final rounding.
    """
    return F.try_divide(col(num).cast(num_type), col(den).cast(den_type))


def count_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """r``places`` of ``num / den`` for integer counts; NULL when ``den`` is 0."""
    return round_half_up(F.try_divide(exact(num), exact(den)), places)


def mean_of(total: Column | str, count: Column | str, places: int) -> Column:
    """r``places`` of an exact decimal sum (at most 6 decimals) divided by a row count."""
    return round_half_up(safe_ratio(total, count, den_type="decimal(20,0)"), places)


def label_or_unknown(c: Column | str, default: str = UNKNOWN) -> Column:
    return F.coalesce(col(c), F.lit(default))


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def week_label(ts: Column | str) -> Column:
    """Calendar year and Monday-based week number, ``yyyy-WW`` with WW 00-53.

    Days before the first Monday of a year fall in week 00, so a week that
    spans New Year is split between two labels.  This is not the ISO week.
    """
    t = col(ts)
    week = F.floor((F.dayofyear(t) + F.lit(6) - F.weekday(t)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(t), week)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Exact fractional days from ``start`` to ``end`` as a decimal."""
    return exact(elapsed_micros(start, end)) / F.lit(MICROS_PER_DAY).cast("decimal(12,0)")


def elapsed_days_double(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` as the double nearest the exact ratio.

    Whole microseconds are exact in a double, so one division rounds once;
    casting the decimal quotient instead would round twice.
    """
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def elapsed_weeks(start: Column | str, end: Column | str) -> Column:
    """Whole 7-day periods from ``start`` to ``end``, exact to the microsecond."""
    micros = elapsed_micros(start, end)
    week = F.lit(MICROS_PER_WEEK)
    # Subtracting the floor remainder first makes the division exact integer arithmetic.
    return ((micros - F.pmod(micros, week)) / week).cast("bigint")


def fee(amount: Column | str = "amount", rate: Column | str = "fee_rate") -> Column:
    """Platform earnings of an order: traded value times the fee rate (exact decimal)."""
    return col(amount) * col(rate)


def export_date(file_name: Column | str) -> Column:
    """First valid ``yyyy-MM-dd`` in an export file's name, NULL if it has none."""
    dates = F.transform(
        F.regexp_extract_all(col(file_name), F.lit(r"(?=(\d{4}-\d{2}-\d{2}))"), F.lit(1)),
        lambda text: F.try_to_date(text, "yyyy-MM-dd"),
    )
    return F.get(F.array_compact(dates), F.lit(0))


def price_times_grams(price: Column | str = "unit_price", grams: Column | str = "quantity") -> Column:
    """Price per gram times grams, rounded once to 2 places; NULL beyond 32 digits before the point.

    Factors below 10^13 and 10^12 are narrowed to types whose product is exact
    in 38 digits. Larger ones lose digits only after the sixth decimal.
    """
    p, g = col(price), col(grams)
    exactly = F.round(p.try_cast("decimal(19,6)") * g.try_cast("decimal(18,6)"), 2)
    return F.coalesce(exactly.cast("decimal(38,6)"), F.round(F.try_multiply(p, g), 2).cast("decimal(38,6)"))


# Frequency bands by order count, highest threshold first.
FREQUENCY_BANDS = [(10, "Power Trader"), (4, "Regular Trader"), (2, "Occasional Trader")]
ONE_TIME = "One-Time Buyer"

# Recency bands by whole days since the last order (≤ is U+2264, dashes are U+2013).
RECENCY_BANDS = [(30, "Active (≤30d)"), (90, "Warm (31–90d)"), (180, "At Risk (91–180d)")]
CHURNED = "Churned (>180d)"

# Value tier labels for tiles 1 to 5 (dashes are U+2013).
TIER_LABELS = ["Top 20%", "Upper-Mid 20–40%", "Mid 40–60%", "Lower-Mid 60–80%", "Bottom 20%"]

VERIFIED = "Verified"
UNVERIFIED = "Unverified"


def frequency_band(orders: Column | str) -> Column:
    c = col(orders)
    out = None
    for threshold, label in FREQUENCY_BANDS:
        out = F.when(c >= threshold, label) if out is None else out.when(c >= threshold, label)
    return out.otherwise(ONE_TIME)


def recency_band(days: Column | str) -> Column:
    c = col(days)
    out = None
    for threshold, label in RECENCY_BANDS:
        out = F.when(c <= threshold, label) if out is None else out.when(c <= threshold, label)
    return out.otherwise(CHURNED)


def tier_label(tile: Column | str) -> Column:
    """Label of a 1-based value tile; tiles beyond the labels give NULL."""
    return F.element_at(F.array(*[F.lit(x) for x in TIER_LABELS]), col(tile).cast("int"))


def verification_label(level: Column | str) -> Column:
    """``Verified`` for an identity-check level of 1 or more, else ``Unverified`` (NULL too)."""
    return F.when(col(level) >= 1, VERIFIED).otherwise(UNVERIFIED)
