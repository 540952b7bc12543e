"""Synthetic bronze events.

Generates ``n`` events from ``spark.range``: the type cycles through a label
list, the amount is a two-decimal value in [0, 100] and the event time counts
back one second per id from an anchor instant. Everything is one projection
over the range, so generation is split across tasks with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labels the generator cycles through by default, in order.
DEFAULT_LABELS = ("view", "click", "purchase")
DEFAULT_ROWS = 10_000

# The repeatable variant: a fixed amount formula and a fixed anchor.
FIXED_ANCHOR = dt.datetime(2024, 1, 1, 0, 0, 0)
FIXED_MULTIPLIER = 7919
FIXED_MODULUS = 10001


def random_amount(seed: int | None = None) -> Column:
    """Uniform value in [0, 100] rounded to two decimals; rounding makes both ends reachable."""
    return F.round(F.rand(seed) * F.lit(100), 2)


def fixed_amount(id_col: str = "id") -> Column:
    """Deterministic amount ``((id * 7919) mod 10001) / 100`` as a double."""
    return F.pmod(F.col(id_col) * F.lit(FIXED_MULTIPLIER), F.lit(FIXED_MODULUS)).cast("double") / F.lit(100)


def label_at(labels: Sequence[str], id_col: str = "id") -> Column:
    """Label at one-based position ``(id mod len(labels)) + 1``.

    ``pmod`` keeps the index positive for negative ids, and the remainder is
    taken before the cast to int so no bigint index reaches ``element_at``.
    """
    if not labels:
        raise ValueError("at least one label is needed")
    arr = F.array(*[F.lit(x) for x in labels])
    idx = (F.pmod(F.col(id_col), F.lit(len(labels))) + F.lit(1)).cast("int")
    return F.element_at(arr, idx)


def generate_events(
    spark: SparkSession,
    n: int = DEFAULT_ROWS,
    labels: Sequence[str] = DEFAULT_LABELS,
    amount: Column | None = None,
    anchor: dt.datetime | Column | None = None,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Bronze events for ids ``start`` .. ``start + n - 1``.

    ``amount`` defaults to :func:`random_amount`. ``anchor`` defaults to the
    query's current timestamp, one instant for all rows; a naive ``datetime``
    anchor gives a ``TIMESTAMP_NTZ`` column, matching the repeatable variant.
    """
    ids = spark.range(start, start + n, numPartitions=num_partitions)
    if anchor is None:
        anchor_col = F.current_timestamp()
    elif isinstance(anchor, Column):
        anchor_col = anchor
    elif anchor.tzinfo is None:
        anchor_col = F.lit(anchor.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        anchor_col = F.lit(anchor)
    return ids.select(
        F.col("id"),
        label_at(labels).alias("event_type"),
        (amount if amount is not None else random_amount()).alias("amount"),
        (anchor_col - F.make_interval(secs=F.col("id").cast("double"))).alias("event_ts"),
    )


def generate_fixed_events(spark: SparkSession, n: int = DEFAULT_ROWS, labels: Sequence[str] = DEFAULT_LABELS) -> DataFrame:
    """The repeatable generator: fixed amounts and the 2024-01-01 anchor."""
    return generate_events(spark, n=n, labels=labels, amount=fixed_amount(), anchor=FIXED_ANCHOR)
