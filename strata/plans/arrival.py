"""Refresh when new files land.

The landing listing (a ``binaryFile`` scan of the landing folder, or a stored
listing) is compared with a ledger table of consumed file versions. If any
marker version is pending, the pipeline is refreshed once and exactly the
versions seen before the refresh are appended to the ledger. A failed
refresh raises and leaves the ledger unchanged, so the same files trigger the
retry; a crash between the refresh and the append only repeats a refresh.
File contents are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.landing import VERSION_KEY, pending_versions
from strata.plans.tables import create_database, ensure_checkpoint_dir, qualified, table_exists
from strata.plans.views import Pipeline, refresh

LEDGER_SCHEMA = "path string, modification_time timestamp, length bigint, consumed_at timestamp, run_id bigint"


def create_ledger(spark: SparkSession, database: str, table: str, rows: DataFrame | None = None) -> None:
    """Create the ledger table if absent, optionally seeded with ``rows``."""
    create_database(spark, database)
    if table_exists(spark, database, table):
        return
    seed = rows if rows is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    seed.select("path", "modification_time", "length", "consumed_at", "run_id").write.format("parquet").saveAsTable(
        qualified(database, table)
    )


def refresh_on_arrival(
    spark: SparkSession,
    pipeline: Pipeline,
    listing: DataFrame,
    ledger_database: str,
    ledger_table: str,
    run_id: int | None = None,
    prefix: str | None = None,
    suffix: str | None = None,
    **refresh_args,
) -> tuple[int, bool]:
    """Refresh ``pipeline`` once if the listing holds unconsumed marker
    versions; returns ``(pending_files, refreshed)``.

    ``prefix`` and ``suffix`` say where markers land and how they are named
    (defaults: the standard incoming prefix and ``.json``). The pending set
    is checkpointed to the shared checkpoint folder before
    the refresh, so what is appended to the ledger is exactly what was seen,
    even if files land meanwhile or an executor is lost.
    """
    ensure_checkpoint_dir(spark)
    ledger = spark.table(qualified(ledger_database, ledger_table))
    match = {k: v for k, v in (("prefix", prefix), ("suffix", suffix)) if v is not None}
    pending = pending_versions(listing, ledger, **match).checkpoint()
    count = pending.count()
    if count == 0:
        return 0, False
    refresh(spark, pipeline, **refresh_args)
    rid = run_id if run_id is not None else uuid.uuid4().int % (1 << 62)
    consumed = pending.select(
        *VERSION_KEY, F.current_timestamp().alias("consumed_at"), F.lit(rid).cast("bigint").alias("run_id")
    )
    consumed.write.mode("append").format("parquet").saveAsTable(qualified(ledger_database, ledger_table))
    return count, True
