"""How many users come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.events import is_clean, utc_date


def user_retention(feed: DataFrame) -> DataFrame:
    """Active users per cohort and week, over cleaned events with a user and a time.

    A cohort is the users first active in one week; weeks begin on Monday in
    UTC. Events are reduced to one row per user and week before anything is
    shuffled, so a user with many events weighs no more than others.
    """
    week = F.trunc(utc_date("event_ts"), "week")
    active = (
        feed.where(is_clean() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", week.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    counts = active.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    first = F.when(F.col("weeks_later") == 0, F.col("active_users"))
    return counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_week")))


# DuckDB statement over the input tables that states what this report returns.
RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_ts)) AS DATE) AS week
    FROM event_rows
    WHERE amount > 0 AND event_type IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_later, count(*) AS active_users, any_value(cohort_size) AS cohort_size
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2
"""
