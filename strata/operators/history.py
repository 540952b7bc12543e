"""Events as they were known at any time.

The feed delivers an event again when it was corrected. Each delivery is the
event's state until the next one arrives, so the feed holds every past state.
Deliveries are reduced to one per event and time before events are put in
order, which drops repeated rows inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.events import MICROS_PER_DAY, is_clean, is_finite, utc_date

# What makes up an event's state, in the order that decides between rows delivered at the same time.
STATE = ("amount", "event_type", "event_ts", "user_id")


def _deliveries(feed: DataFrame) -> DataFrame:
    """One ``state`` for each event and ``ingested_at``: the greatest, with nulls lowest and NaN highest."""
    return feed.groupBy("id", "ingested_at").agg(F.max(F.struct(*STATE)).alias("state"))


def event_history(feed: DataFrame) -> DataFrame:
    """Every version of each event with the period in which it was current.

    A delivery that changes nothing starts no version, and a return to an
    older state does. ``valid_to`` is when the next version begins, null for
    the current one. Both windows share one shuffle and one sort.
    """
    in_order = Window.partitionBy("id").orderBy("ingested_at")
    previous = F.lag(F.struct("state")).over(in_order)
    changes = _deliveries(feed).withColumn("_same", previous.isNotNull() & previous["state"].eqNullSafe(F.col("state")))
    return changes.where(~F.col("_same")).select(
        "id",
        *(F.col(f"state.{name}").alias(name) for name in ("event_type", "amount", "event_ts", "user_id")),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
    )


def _figures(counted: Column, prefix: str) -> list[Column]:
    return [
        F.count(F.when(counted, F.lit(1))).alias(f"{prefix}_count"),
        F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0.0)).alias(f"{prefix}_amount"),
    ]


def daily_restatement(feed: DataFrame) -> DataFrame:
    """Events and revenue of each UTC day as known when the day ended
    (``first_``), and as known now (``final_``).

    An event counts once, as the version current at that time, if its amount
    is finite and positive and it has a type. A version was current at the end
    of its day if it had arrived by then and the next one had not.
    """
    replaced = F.lead("ingested_at").over(Window.partitionBy("id").orderBy("ingested_at"))
    versions = _deliveries(feed).select("state.*", "ingested_at", replaced.alias("_replaced"))
    day = utc_date("event_ts")
    midnight = F.timestamp_micros((F.unix_date(day).cast("bigint") + 1) * MICROS_PER_DAY)
    at_end = (F.col("ingested_at") < midnight) & (F.col("_replaced").isNull() | (F.col("_replaced") >= midnight))
    now = F.col("_replaced").isNull()
    counted = versions.where(is_clean() & is_finite() & F.col("event_ts").isNotNull()).where(at_end | now)
    return (
        counted.groupBy(day.alias("event_date"))
        .agg(*_figures(at_end, "first"), *_figures(now, "final"))
        .select("event_date", "first_count", "final_count", "first_amount", "final_amount")
    )


# DuckDB statements over the input tables that state what these queries return.
HISTORY_SQL = """
WITH deliveries AS (
    SELECT id, event_type, amount, event_ts, user_id, ingested_at
    FROM event_rows
    QUALIFY row_number() OVER (
        PARTITION BY id, ingested_at
        ORDER BY amount DESC NULLS LAST, event_type DESC NULLS LAST, event_ts DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
), versions AS (
    SELECT *
    FROM deliveries
    WINDOW arrival AS (PARTITION BY id ORDER BY ingested_at)
    QUALIFY row_number() OVER arrival = 1
         OR lag(event_type) OVER arrival IS DISTINCT FROM event_type OR lag(amount) OVER arrival IS DISTINCT FROM amount
         OR lag(event_ts) OVER arrival IS DISTINCT FROM event_ts OR lag(user_id) OVER arrival IS DISTINCT FROM user_id
)
SELECT id, event_type, amount, event_ts, user_id, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY id ORDER BY ingested_at) AS valid_to
FROM versions
"""

RESTATEMENT_SQL = """
WITH deliveries AS (
    SELECT DISTINCT id, event_type, amount, event_ts, ingested_at, CAST(timezone('UTC', event_ts) AS DATE) AS day
    FROM event_rows
), asked AS (
    SELECT DISTINCT id, day AS event_date, known_by
    FROM deliveries, LATERAL (VALUES (day + INTERVAL 1 DAY), (TIMESTAMP '9999-01-01')) AS t(known_by)
    WHERE day IS NOT NULL
), known AS (
    SELECT a.event_date, a.known_by < TIMESTAMP '9999-01-01' AS at_end, d.*
    FROM asked a JOIN deliveries d ON d.id = a.id AND timezone('UTC', d.ingested_at) < a.known_by
    QUALIFY row_number() OVER (
        PARTITION BY a.id, a.event_date, a.known_by
        ORDER BY d.ingested_at DESC, d.amount DESC NULLS LAST, d.event_type DESC NULLS LAST, d.event_ts DESC NULLS LAST
    ) = 1
)
SELECT event_date, count(*) FILTER (WHERE at_end) AS first_count, count(*) FILTER (WHERE NOT at_end) AS final_count,
       coalesce(sum(amount) FILTER (WHERE at_end), 0) AS first_amount,
       coalesce(sum(amount) FILTER (WHERE NOT at_end), 0) AS final_amount
FROM known
WHERE day = event_date AND amount > 0 AND isfinite(amount) AND event_type IS NOT NULL
GROUP BY event_date
"""
