"""The layered events flow: bronze → silver → gold.

Two ways to run the same transforms:

* :func:`events_pipeline` declares the three tables as views; a refresh
  orders them by their reads (see :mod:`strata.plans.views`);
* :func:`run_stepwise` creates the database and writes the tables in turn,
  each step reading the table the previous step stored.

The bronze source is a function of the refresh context, so the generator, the
delivered feed or landed files can stand in for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from strata.operators.medallion import (
    BRONZE_COMMENT,
    GOLD_COMMENT,
    SILVER_COMMENT,
    clean_events,
    events_summary,
)
from strata.plans.tables import create_database, overwrite_table, qualified
from strata.plans.views import Pipeline, RefreshContext, View

BRONZE = "raw_events"
SILVER = "clean_events"
GOLD = "events_summary"


def events_pipeline(
    bronze_source: Callable[[RefreshContext], DataFrame],
    database: str = "events",
    location: str | None = None,
    with_average: bool = False,
    settings: Mapping[str, str] | None = None,
    bronze_comment: str = BRONZE_COMMENT,
    reverse: bool = False,
) -> Pipeline:
    """The three event views. ``with_average`` adds ``avg_amount`` to gold.
    ``reverse`` declares them gold first, which must not change the result."""
    views = [
        View(BRONZE, bronze_source, bronze_comment),
        View(SILVER, lambda ctx: clean_events(ctx.read(BRONZE)), SILVER_COMMENT),
        View(GOLD, lambda ctx: events_summary(ctx.read(SILVER), with_average=with_average), GOLD_COMMENT),
    ]
    if reverse:
        views.reverse()
    return Pipeline("events_pipeline", database, views, location=location, settings=dict(settings or {}))


def run_stepwise(
    spark: SparkSession,
    bronze: DataFrame,
    database: str,
    location: str | None = None,
    bronze_comment: str | None = None,
) -> DataFrame:
    """Create the database, then write bronze, silver and gold in turn.

    Each step reads the table the previous step stored, so each layer is
    fixed once written (a random or clock-based bronze is not recomputed
    downstream). Every write replaces rows and schema; a rerun never appends.
    Returns the stored gold table.
    """
    create_database(spark, database, location)
    overwrite_table(spark, bronze, database, BRONZE, bronze_comment)
    silver = clean_events(spark.table(qualified(database, BRONZE)))
    overwrite_table(spark, silver, database, SILVER, SILVER_COMMENT)
    gold = events_summary(spark.table(qualified(database, SILVER)))
    overwrite_table(spark, gold, database, GOLD, GOLD_COMMENT)
    return spark.table(qualified(database, GOLD))
