"""Loading chosen days again and correcting only what they touch.

Bronze has one partition for each day of arrival, and the daily summary one
for each day of events. A load compares the rows of its days with those stored
and finds the figures that differ. It first replaces these figures, and then
the days in bronze. In this order a load that a crash cut short can be
repeated: as long as a day is not replaced, its difference is found again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.events import BRONZE_COLUMNS, is_clean, money_total, utc_date
from strata.plans.tables import kept_rows, qualified, table_exists
from strata.plans.upserts import SLICE, merge_rows, read_sliced

BRONZE = "bronze_by_day"
SUMMARY = "daily_summary"
GROUP = ("event_day", "event_type")


def _day(ts: str) -> Column:
    """Days since 1970 in UTC, the number of a day's partition."""
    return F.unix_date(utc_date(ts))


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return left["event_day"].eqNullSafe(right["event_day"]) & (left["event_type"] == right["event_type"])


def _changed_groups(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Days and types whose clean rows are not the same in both, repeated rows
    counted: added up, the hashes of equal rows cancel out."""

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        mark = F.xxhash64("id", "amount", "event_ts").cast("decimal(20,0)")
        return rows.where(is_clean()).select(_day("event_ts").alias("event_day"), "event_type", F.lit(sign).alias("n"), (mark * sign).alias("mark"))

    sums = signed(fresh, 1).unionByName(signed(stored, -1)).groupBy(*GROUP).agg(F.sum("n").alias("n"), F.sum("mark").alias("mark"))
    return sums.where((F.col("n") != 0) | (F.col("mark") != 0)).select(*GROUP)


def _totals(rows: DataFrame, changed: DataFrame, correction: bool) -> DataFrame:
    """New figures of the changed groups; a group without rows has a count of 0."""
    first, last = changed.agg(F.min("event_day"), F.max("event_day")).first()
    dated = F.lit(False)
    if first is not None:
        day = dt.date(1970, 1, 1)
        dated = (F.col("event_ts") >= _midnight(day + dt.timedelta(first))) & (F.col("event_ts") < _midnight(day + dt.timedelta(last + 1)))
    totals = (
        rows.where(is_clean() & (dated | F.col("event_ts").isNull()))
        .groupBy(_day("event_ts").alias("event_day"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), money_total("amount").alias("total_amount"))
    )
    return changed.join(totals, _same_group(changed, totals), "left").select(
        changed["event_day"],
        F.date_from_unix_date(changed["event_day"]).alias("event_date"),
        changed["event_type"],
        F.coalesce("event_count", F.lit(0)).alias("event_count"),
        "total_amount",
        F.lit(correction).alias("corrected"),
    )


def _replace_groups(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Summary with new figures; a group once corrected stays marked."""
    was = stored.where("corrected").select(*GROUP)
    marked = totals.join(was, _same_group(totals, was), "left").select(
        *(totals[name] for name in totals.columns if name != "corrected"), (totals["corrected"] | was["event_type"].isNotNull()).alias("corrected")
    )
    return stored.join(totals, _same_group(stored, totals), "left_anti").unionByName(marked.where("event_count > 0"))


def load_days(
    feed: DataFrame, database: str, first: dt.date | None = None, last: dt.date | None = None, correction: bool = False
) -> tuple[list[int], list[int]]:
    """Load the feed's rows that arrived from ``first`` to ``last`` (both
    included, in UTC; all if not given) in place of those stored for these days.

    Returns the days of bronze and of the summary that were written, counted
    from 1970. A day for which the feed has no rows keeps what is stored. With
    ``correction``, the figures that change are marked as ``corrected``.
    """
    spark = feed.sparkSession
    fresh = feed.select(*BRONZE_COLUMNS, "ingested_at", _day("ingested_at").alias("ingest_day")).where("ingested_at is not null")
    if first is not None:
        fresh = fresh.where(F.col("ingested_at") >= _midnight(first))
    if last is not None:
        fresh = fresh.where(F.col("ingested_at") < _midnight(last + dt.timedelta(1)))
    days = [row[0] for row in fresh.select("ingest_day").distinct().collect()]
    stored = fresh.limit(0).withColumn(SLICE, F.col("ingest_day"))
    if table_exists(spark, database, BRONZE):
        spark.catalog.refreshTable(qualified(database, BRONZE))
        stored = spark.table(qualified(database, BRONZE))
    loaded = F.col(SLICE).isin(days)
    changed, count = kept_rows(_changed_groups(stored.where(loaded), fresh), "changed_groups")
    corrected_days = []
    if count:
        rows = stored.where(~loaded).drop(SLICE).unionByName(fresh)
        totals, _ = kept_rows(_totals(rows, changed, correction), "changed_totals")
        corrected_days = merge_rows(totals, database, SUMMARY, "event_day", _replace_groups, slice_ids=1)
    return merge_rows(fresh, database, BRONZE, "ingest_day", lambda old, new: new, slice_ids=1), corrected_days


def daily_figures(spark, database: str) -> DataFrame:
    """The stored daily summary."""
    return read_sliced(spark, database, SUMMARY).drop("event_day")
