"""Sessionization that survives a hot user.

A session is a run of one user's events, ordered by time, in which each gap
to the previous event is at most ``gap_seconds``. The textbook plan (a window
partitioned by user, ordered by time) sends all of a user's rows to one
task; when one user holds a third of all rows that task is the job.

Here each user's timeline is cut into time chunks no longer than the gap, so
all events of a chunk belong to one session. Each task first reduces its rows
to the first time, last time and count of every chunk. Only these summaries
are ordered by user, one row per active chunk, and joined into sessions. The
result is exact: it equals the single-window definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.events import MICROS_PER_SECOND, floor_div

SESSION_GAP_SECONDS = 1800
CHUNK_SECONDS = 600


def user_sessions(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
    user: str = "user_id",
    ts: str = "event_ts",
) -> DataFrame:
    """One row per session: ``user_id, session_start, session_end, event_count``.

    Rows with a NULL user or time are left out; repeated rows count each time.
    Chunks must not be longer than the gap.
    """
    if chunk_seconds > gap_seconds:
        raise ValueError("a chunk longer than the gap could hold two sessions")
    micros = F.unix_micros(F.col(ts))
    chunks = (
        events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(user).alias("user_id"), floor_div(micros, chunk_seconds * MICROS_PER_SECOND).alias("_chunk"))
        .agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"), F.count(F.lit(1)).alias("_events"))
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    before = F.lag("_last").over(by_chunk)
    opens = F.when(before.isNull() | (F.col("_first") - before > gap_seconds * MICROS_PER_SECOND), F.col("_first"))
    started = chunks.withColumn("_opens", opens).withColumn(
        "_start", F.max("_opens").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    return started.groupBy("user_id", "_start").agg(F.max("_last").alias("_end"), F.sum("_events").alias("event_count")).select(
        "user_id",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "event_count",
    )
