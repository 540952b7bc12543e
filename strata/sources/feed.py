"""The event feed as a bronze source.

Bronze is the delivered feed cut to the four bronze columns, one row per input
row, values unchanged: repeated rows and ids stay, NULLs stay, text is not
trimmed, NaN and infinite amounts stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.events import BRONZE_COLUMNS
from strata.sources.tables import read_table

FEED_TABLE = "event_rows"


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered event feed with all of its columns."""
    return read_table(spark, tables_dir, FEED_TABLE)


def to_bronze(feed: DataFrame) -> DataFrame:
    """Cut a feed to the bronze schema ``(id, event_type, amount, event_ts)``."""
    return feed.select(*BRONZE_COLUMNS)


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed cut to bronze; a projection, so only four columns are scanned."""
    return to_bronze(read_feed(spark, tables_dir))
