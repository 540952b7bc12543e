"""Keep the gold summary current by folding in new batches.

A batch is the feed rows of one UTC day of ``ingested_at``; days arrive in
order, but the last one may still be growing. The stored table has one
unrounded partial summary per ingest day and type, and a row without a type
for the rows that cleaning drops, so every day is on record. A fold computes
the last stored day and all later ones anew and replaces these days whole, in
a single staged swap: rows that arrived since then are counted, and repeating
a fold after a crash changes nothing. The published summary adds the days up
and rounds the sum once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.events import is_clean, utc_date
from strata.plans.tables import create_database, ensure_checkpoint_dir, overwrite_table, qualified, table_exists

STATE_TABLE = "summary_state"
STATE_SCHEMA = "ingest_day date, event_type string, event_count bigint, sum_amount double"


def _state(spark: SparkSession, database: str) -> DataFrame:
    create_database(spark, database)
    if not table_exists(spark, database, STATE_TABLE):
        overwrite_table(spark, spark.createDataFrame([], STATE_SCHEMA), database, STATE_TABLE)
    return spark.table(qualified(database, STATE_TABLE))


def applied_through(spark: SparkSession, database: str) -> dt.date | None:
    """The last ingest day folded into the stored summary."""
    return _state(spark, database).agg(F.max("ingest_day").alias("m")).first()["m"]


def fold_new_batches(spark: SparkSession, feed: DataFrame, database: str, before: dt.date | None = None) -> int:
    """Bring the last stored ingest day and all later ones (if given, before
    ``before``) up to date; returns how many days that were."""
    state = _state(spark, database)
    mark = applied_through(spark, database)
    dated = feed.withColumn("ingest_day", utc_date("ingested_at"))
    if mark is not None:
        dated = dated.where(F.col("ingest_day") >= F.lit(mark))
    if before is not None:
        dated = dated.where(F.col("ingest_day") < F.lit(before))
    ensure_checkpoint_dir(spark)
    fresh = (
        dated.withColumn("event_type", F.when(is_clean(), F.col("event_type")))
        .groupBy("ingest_day", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.sum("amount").alias("sum_amount"))
        .checkpoint()
    )
    days = fresh.select("ingest_day").distinct()
    count = days.count()
    if count:
        overwrite_table(spark, state.join(days, "ingest_day", "left_anti").select(fresh.columns).unionByName(fresh), database, STATE_TABLE)
    return count


def published_summary(spark: SparkSession, database: str) -> DataFrame:
    """The stored summary, one row per type, with the sum rounded once."""
    return (
        _state(spark, database)
        .where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.sum("event_count").alias("event_count"), F.round(F.sum("sum_amount"), 2).alias("total_amount"))
    )
