"""Merging changes into a stored table without rewriting all of it.

The table is cut into slices of neighbouring ids, one partition each. A merge
reads and writes only the slices that its changes fall into. Their new rows go
to a new folder, and one catalog change for each slice switches to it, so that
a crash never leaves a slice without its rows: at worst some slices hold the
changes already, and merging them again finishes the rest.

The folders of replaced slices stay inside the table's own folder until the
table is dropped; readers that began before a merge can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.events import floor_div
from strata.plans.tables import create_database, qualified, table_exists, table_location

SLICE = "id_slice"
SLICE_IDS = 1_000_000


def slice_of(key: str, ids: int) -> Column:
    """Number of the slice that an id falls into; ids that are null go to the first."""
    return F.coalesce(floor_div(F.col(key).cast("bigint"), ids), F.lit(0))


def read_sliced(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a sliced table as they are now."""
    spark.catalog.refreshTable(qualified(database, table))
    return spark.table(qualified(database, table)).drop(SLICE)


def merge_rows(
    changes: DataFrame,
    database: str,
    table: str,
    key: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    slice_ids: int = SLICE_IDS,
) -> list[int]:
    """Merge ``changes`` into ``database.table``; returns the slices replaced.

    ``combine(stored, changes)`` gives the new rows of the slices concerned,
    from their stored rows and the changes. It must allow being repeated with
    the same changes. A table that does not exist yet starts empty, with the
    columns of ``changes``. ``slice_ids`` is fixed with the first merge.
    """
    spark, name = changes.sparkSession, qualified(database, table)
    create_database(spark, database)
    if not table_exists(spark, database, table):
        empty = changes.limit(0).withColumn(SLICE, F.lit(0).cast("bigint"))
        empty.write.format("parquet").partitionBy(SLICE).saveAsTable(name)
    touched = sorted(row[0] for row in changes.select(slice_of(key, slice_ids)).distinct().collect())
    if not touched:
        return []
    spark.catalog.refreshTable(name)
    stored = spark.table(name).where(F.col(SLICE).isin(touched)).drop(SLICE)
    folder = f"{table_location(spark, database, table)}/merges/{uuid.uuid4().hex}"
    merged = combine(stored, changes).withColumn(SLICE, slice_of(key, slice_ids))
    # a slice larger than one task should hold is spread over several
    merged.hint("rebalance", F.col(SLICE)).write.partitionBy(SLICE).parquet(folder)

    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for number in touched:
        place = f"LOCATION '{folder}/{SLICE}={number}'"
        if f"{SLICE}={number}" in known:
            spark.sql(f"ALTER TABLE {name} PARTITION ({SLICE} = {number}) SET {place}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({SLICE} = {number}) {place}")
    spark.catalog.refreshTable(name)
    return touched
