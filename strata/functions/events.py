"""Column rules shared by the bronze, silver and gold event layers.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; nothing is evaluated on the
Python side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four columns every bronze table carries, in order.
BRONZE_COLUMNS = ("id", "event_type", "amount", "event_ts")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean(amount: str | Column = "amount", event_type: str | Column = "event_type") -> Column:
    """The silver rule: a positive amount and a non-null type.

    Spark orders NaN above every number, so NaN and +Infinity pass; NULL,
    zero, negative and -Infinity amounts fail. The empty string is a type.
    Used in ``where`` so a NULL result drops the row.
    """
    return (col(amount) > F.lit(0)) & col(event_type).isNotNull()


def money_total(amount: str | Column = "amount") -> Column:
    """Sum rounded once, after summing, to two decimals, halves away from zero.

    NaN anywhere in the group gives NaN; otherwise +Infinity gives +Infinity.
    """
    return F.round(F.sum(col(amount)), 2)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division rounding toward negative infinity."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col(ts)), MICROS_PER_DAY).cast("int"))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative if end is earlier)."""
    return floor_div(F.unix_micros(col(end)) - F.unix_micros(col(start)), MICROS_PER_SECOND)


def whole_millis_between(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(col(end)) - F.unix_micros(col(start)), 1_000)


def is_finite(amount: str | Column = "amount") -> Column:
    """True for numbers that are neither NaN nor infinite; NULL stays NULL."""
    a = col(amount)
    return ~F.isnan(a) & (F.abs(a) != F.lit(float("inf")))
