"""Bronze → silver → gold transforms and the checks around them.

Each function takes and returns lazy DataFrames, so the same definition
serves the stepwise run, the declarative views and the ad-hoc reports.
Aggregations are plain ``groupBy`` with partial (map-side) aggregation: a
hot event type or user costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.events import BRONZE_COLUMNS, is_clean, is_finite, money_total
from strata.functions.text import normalized_event_type

SILVER_COMMENT = "Events with obvious junk removed"
GOLD_COMMENT = "Revenue and volume by event type"
BRONZE_COMMENT = "Synthetic raw events, regenerated each run"

# Why cleaning rejects a bronze row, in the order the checks apply.
REASON_AMOUNT_NULL = "amount_null"
REASON_AMOUNT_NOT_POSITIVE = "amount_not_positive"
REASON_TYPE_NULL = "type_null"


def clean_events(bronze: DataFrame) -> DataFrame:
    """Silver: bronze rows with ``amount > 0`` and a non-null ``event_type``.

    No deduplication, trimming or case folding; the filter pushes down into a
    Parquet scan as ``IsNotNull`` and ``GreaterThan``.
    """
    return bronze.where(is_clean())


def events_summary(silver: DataFrame, with_average: bool = False) -> DataFrame:
    """Gold: event count and revenue per exact event type.

    ``total_amount`` is rounded once after summing. ``with_average`` adds
    ``avg_amount``, the unrounded mean.
    """
    aggs = [F.count(F.lit(1)).alias("event_count"), money_total("amount").alias("total_amount")]
    if with_average:
        aggs.append(F.avg("amount").alias("avg_amount"))
    return silver.groupBy("event_type").agg(*aggs)


def count_by_type(bronze: DataFrame) -> DataFrame:
    """Rows per event type with no cleaning; NULL is its own group; column ``count``."""
    return bronze.groupBy("event_type").count()


def rejection_reason() -> F.Column:
    """First failing silver check, or NULL for a row silver keeps."""
    amount = F.col("amount")
    return (
        F.when(amount.isNull(), F.lit(REASON_AMOUNT_NULL))
        .when(~(amount > 0), F.lit(REASON_AMOUNT_NOT_POSITIVE))
        .when(F.col("event_type").isNull(), F.lit(REASON_TYPE_NULL))
    )


def rejected_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, each with the first check it fails."""
    return bronze.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def clean_events_normalized(bronze: DataFrame) -> DataFrame:
    """Silver over normalised labels: NFC, zero-width spaces removed,
    surrounding white space stripped, lower-cased, empty as NULL. Rows that
    fail whatever their label are dropped before it is normalised."""
    normalized = bronze.where(is_clean()).withColumn("event_type", normalized_event_type("event_type"))
    return normalized.where(F.col("event_type").isNotNull())


def _not_normal() -> F.Column:
    t = F.col("event_type")
    return t != F.lower(F.regexp_replace(t, r"^\s+|\s+$", ""))


# Every (column, check) pair the bronze profile reports, in report order.
PROFILE_CHECKS = (
    ("id", "null"),
    ("event_type", "null"),
    ("event_type", "empty"),
    ("event_type", "not_normal"),
    ("amount", "null"),
    ("amount", "zero"),
    ("amount", "negative"),
    ("amount", "nan"),
    ("amount", "infinite"),
    ("amount", "not_cents"),
    ("event_ts", "null"),
    ("*", "rows"),
)


def _profile_condition(column: str, check: str) -> F.Column:
    if check == "rows":
        return F.lit(True)
    c = F.col(column)
    if check == "null":
        return c.isNull()
    if check == "empty":
        return c == ""
    if check == "not_normal":
        return _not_normal()
    if check == "zero":
        return c == 0
    if check == "negative":
        return c < 0
    if check == "nan":
        return F.isnan(c)
    if check == "infinite":
        return F.abs(c) == F.lit(float("inf"))
    if check == "not_cents":
        return is_finite(c) & (F.round(c, 2) != c)
    raise ValueError(f"unknown check {check}")


def bronze_profile(bronze: DataFrame) -> DataFrame:
    """Rows flagged by each cleaning rule or type check, per column.

    One aggregation pass computes every count (partial aggregation, no
    shuffle beyond one row per task), then ``stack`` turns the single row into
    one row per (column_name, check_name).
    """
    counts = bronze.agg(
        *[
            F.count(F.when(_profile_condition(col, check), F.lit(1))).alias(f"c{i}")
            for i, (col, check) in enumerate(PROFILE_CHECKS)
        ]
    )
    stack_args = ", ".join(f"'{col}', '{check}', c{i}" for i, (col, check) in enumerate(PROFILE_CHECKS))
    return counts.select(
        F.expr(f"stack({len(PROFILE_CHECKS)}, {stack_args}) as (column_name, check_name, row_count)")
    )


DEDUP_COLUMNS = ("id", "event_type", "amount", "event_ts", "user_id", "ingested_at")


def latest_per_id(feed: DataFrame, columns=DEDUP_COLUMNS) -> DataFrame:
    """One row per id: the version with the greatest ``ingested_at``.

    ``max_by`` inside a hash aggregate keeps one candidate per id per task
    before the shuffle, so redeliveries collapse map-side.
    """
    rest = [c for c in columns if c != "id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("ingested_at"))
    return feed.groupBy("id").agg(latest.alias("_latest")).select("id", *[F.col(f"_latest.{c}").alias(c) for c in rest])


def latest_arrivals(bronze: DataFrame) -> DataFrame:
    """One bronze row per id, the one with the greatest ``arrived_at``. Ties go
    to the greater amount, then the greater type; NULL is lowest, NaN highest."""
    latest = F.max(F.struct("arrived_at", "amount", "event_type", "event_ts"))
    return bronze.groupBy("id").agg(latest.alias("_l")).select("id", "_l.event_type", "_l.amount", "_l.event_ts")


def merge_latest(stored: DataFrame, batch: DataFrame, columns=DEDUP_COLUMNS) -> DataFrame:
    """Upsert ``batch`` into ``stored`` by id.

    The batch is first reduced to its latest row per id. A batch row replaces
    the stored row only when its ``ingested_at`` is later; ids new to the
    table are inserted. Applying the same batch twice gives the same table.
    A full outer join on id keeps it one shuffle per side; if ``stored`` is
    bucketed by id, only the batch side moves.
    """
    incoming = latest_per_id(batch, columns)
    s = stored.alias("s")
    b = incoming.alias("b")
    joined = s.join(b, F.col("s.id") == F.col("b.id"), "full_outer")
    take_batch = F.col("s.id").isNull() | (
        F.col("b.id").isNotNull() & (F.col("b.ingested_at") > F.col("s.ingested_at"))
    )
    return joined.select(
        *[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in columns]
    )


def reconcile_counts(bronze_rows: int, silver_rows: int, silver_types: int, gold_rows: int, gold_count_sum: int):
    """The three layer checks as ``(check_name, left_value, right_value, passed)`` tuples."""
    return [
        ("silver_within_bronze", silver_rows, bronze_rows, silver_rows <= bronze_rows),
        ("gold_counts_sum", gold_count_sum, silver_rows, gold_count_sum == silver_rows),
        ("gold_groups", gold_rows, silver_types, gold_rows == silver_types),
    ]


def layer_stats(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> dict[str, int]:
    """Scalar counts of the three layers, each from one aggregation."""
    b = bronze.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("event_type").alias("t")).first()
    g = gold.agg(F.count(F.lit(1)).alias("n"), F.sum("event_count").alias("c")).first()
    return {
        "bronze_rows": int(b),
        "silver_rows": int(s["n"]),
        "silver_types": int(s["t"]),
        "gold_rows": int(g["n"]),
        "gold_count_sum": int(g["c"] or 0),
    }


__all__ = [
    "BRONZE_COLUMNS",
    "clean_events",
    "events_summary",
    "count_by_type",
    "rejected_events",
    "clean_events_normalized",
    "bronze_profile",
    "latest_per_id",
    "latest_arrivals",
    "merge_latest",
    "reconcile_counts",
    "layer_stats",
]


# DuckDB statements over the input tables (registered as views under their
# names) that state what the layer queries return; tests compare with them.
BRONZE_SQL = "SELECT id, event_type, amount, event_ts FROM event_rows"

SILVER_SQL = """
SELECT id, event_type, amount, event_ts
FROM event_rows
WHERE amount > 0 AND event_type IS NOT NULL
"""

GOLD_SQL = """
SELECT event_type, count(*) AS event_count, round(sum(amount), 2) AS total_amount
FROM event_rows
WHERE amount > 0 AND event_type IS NOT NULL
GROUP BY event_type
"""

RAW_COUNTS_SQL = 'SELECT event_type, count(*) AS "count" FROM event_rows GROUP BY event_type'

QUARANTINE_SQL = """
SELECT id, event_type, amount, event_ts,
       CASE WHEN amount IS NULL THEN 'amount_null'
            WHEN NOT (amount > 0) THEN 'amount_not_positive'
            ELSE 'type_null' END AS reason
FROM event_rows
WHERE amount IS NULL OR NOT (amount > 0) OR event_type IS NULL
"""
