"""Erasing events from every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.medallion import events_summary
from strata.plans.medallion import BRONZE, GOLD, SILVER
from strata.plans.tables import kept_rows, overwrite_table, qualified, table_comment


def events_of_users(feed: DataFrame, user_ids: list[int]) -> DataFrame:
    """Ids of all events that any row gives to one of these users."""
    return feed.where(F.col("user_id").isin(user_ids)).select("id").distinct()


def erase_events(spark: SparkSession, ids: DataFrame, database: str) -> DataFrame:
    """Erase events from bronze and silver by id and sum up gold again.

    Every table is written without them and its old files are deleted, so no
    file keeps an erased row. If a crash cuts this short, repeating it erases
    the rest. Where no stored row has such an id, nothing is written. Returns
    one row for each type that gold had: the silver rows erased and what gold
    says now, with 0 and null where nothing is left.
    """

    def table(name: str) -> DataFrame:
        return spark.table(qualified(database, name))

    ids = ids.select("id")
    types, _ = kept_rows(table(GOLD).select("event_type"), "types")
    erased, _ = kept_rows(
        table(SILVER).join(ids, "id", "left_semi").groupBy("event_type").agg(F.count(F.lit(1)).alias("erased_count")), "erased"
    )
    for name in (BRONZE, SILVER):
        if not table(name).join(ids, "id", "left_semi").isEmpty():
            overwrite_table(spark, table(name).join(ids, "id", "left_anti"), database, name, table_comment(spark, database, name))
    overwrite_table(spark, events_summary(table(SILVER)), database, GOLD, table_comment(spark, database, GOLD))
    return types.join(erased, "event_type", "left").join(table(GOLD), "event_type", "left").select(
        "event_type",
        F.coalesce("erased_count", F.lit(0)).alias("erased_count"),
        F.coalesce("event_count", F.lit(0)).alias("event_count"),
        "total_amount",
    )
