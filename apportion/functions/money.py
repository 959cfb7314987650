"""Money, date, status and name expressions.

Money stays decimal throughout: a Python float literal anywhere in these
expressions would turn the result into a double and misround cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from apportion.model import MONEY, MONEY_SUM

CENT = Decimal("0.01")


def in_force(day: Column, start: Column, end: Column) -> Column:
    """A rule window covers day: start <= day and (end is null or day <= end).

    A window ending before it starts covers nothing.
    """
    return (start <= day) & (end.isNull() | (day <= end))


def share_amount(amount: Column, percent: Column) -> Column:
    """amount * percent / 100, exact, rounded to cents with halves away from zero.

    decimal(12,2) * decimal(5,2) * 0.01 is exact at scale 6, and Spark's round
    is HALF_UP on the magnitude, so -0.005 becomes -0.01.
    """
    return F.round(amount * percent * F.lit(CENT), 2).cast(MONEY)


def to_money_sum(value: Column) -> Column:
    """Money totals use decimal(22,2), the type of a sum of decimal(12,2)."""
    return value.cast(MONEY_SUM)


def month_of(day: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(day, "month")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def entry_status(total: Column, amount: Column) -> Column:
    """Allocation status of an entry, zero total tested first."""
    return (
        F.when(total == 0, F.lit("unallocated"))
        .when(total < amount, F.lit("under"))
        .when(total > amount, F.lit("over"))
        .otherwise(F.lit("balanced"))
    )


def coverage_status(total_percent: Column) -> Column:
    """'balanced' at exactly 100 percent, 'under' below, 'over' above."""
    return (
        F.when(total_percent == 100, F.lit("balanced"))
        .when(total_percent < 100, F.lit("under"))
        .otherwise(F.lit("over"))
    )


def allocation_percent(total: Column, amount: Column) -> Column:
    """total / amount * 100, computed exactly and rounded once to 2 places.

    Decimal division would round its quotient before our rounding; taking the
    remainder off first, on cents, does not: |q| = (2*|T|*10000 + |A|) div (2*|A|), where
    T and A are total and amount in cents and q is in hundredths of a
    percent. Halves round away from zero. 0 when the amount is 0.
    """
    numerator = F.abs(total) * F.lit(2_000_000) + F.abs(amount) * F.lit(100)
    denominator = F.abs(amount) * F.lit(200)
    magnitude = (numerator - numerator % denominator) / denominator
    signed = F.when((total < 0) != (amount < 0), -magnitude).otherwise(magnitude)
    percent = (signed.cast("decimal(36,0)") * F.lit(CENT)).cast("decimal(38,2)")
    zero = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    return F.when(amount == 0, zero).otherwise(percent)


def folded_text(column: str) -> Column:
    """Text with case folded, surrounding blanks dropped and inner runs of
    blanks made one space: the key under which spellings of one name meet."""
    return F.lower(
        F.regexp_replace(F.regexp_replace(F.col(column), r"^[ \t\r\n]+|[ \t\r\n]+$", ""), r"[ \t\r\n]+", " ")
    )
