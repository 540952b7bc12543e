"""Continuous versions of the event layers, on Structured Streaming.

Every query here reads a file stream, keeps its progress (and any state) in
a checkpoint folder, and writes in a way that survives a restart at any
point without losing or repeating rows:

* appends go through the file sink of a catalog table (``toTable``), whose
  commit log makes each micro-batch visible exactly once;
* upserts and multi-table writes use ``foreachBatch`` into tables partitioned
  by micro-batch id, overwriting only that batch's partition, so replaying a
  batch after a crash rewrites the same rows instead of adding more;
* merges into large state tables replace only the slices they touch;
* small running results (one row per key) are replaced whole from the
  streaming aggregation's state in ``complete`` mode.

Queries run with ``trigger(availableNow=True)``: each start processes what
has arrived and stops, so a scheduler can run them like batch jobs while the
checkpoint carries progress between runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strata.functions.events import BRONZE_COLUMNS, is_clean, utc_date
from strata.functions.landing import is_marker
from strata.operators.flowlog import state_rank
from strata.operators.landing import LANDED_BRONZE_COLUMNS, classify_lines, landed_bronze, landed_rejects, marker_versions
from strata.plans.tables import create_database, overwrite_table, qualified, table_exists
from strata.plans.upserts import merge_rows

BATCH_COLUMN = "batch_id"
FILES_PER_DAY = 8


def run_until_caught_up(writer: DataStreamWriter, name: str | None = None):
    """Start a query that processes everything available, then wait for it."""
    w = writer.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _run_table(writer: DataStreamWriter, table: str):
    query = writer.trigger(availableNow=True).toTable(table)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _current(spark: SparkSession, table: str) -> DataFrame:
    """A table as it is now; micro-batches run in a session of their own, whose
    writes do not renew the file list that this session may hold."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _overwrite_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition of ``table``, replacing
    that partition only (a static ``INSERT OVERWRITE ... PARTITION``); a
    replayed batch replaces its earlier attempt."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).limit(0).write.format("parquet").partitionBy(
            BATCH_COLUMN
        ).saveAsTable(table)
    columns = [c for c in spark.table(table).columns if c != BATCH_COLUMN]
    view = f"strata_batch_{uuid.uuid4().hex[:12]}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH_COLUMN} = {int(batch_id)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


# --- bronze ---------------------------------------------------------------


def bronze_by_day_stream(stream: DataFrame, database: str, table: str, location: str, checkpoint: str):
    """Load the feed into a bronze table partitioned by UTC ingest date.

    The files lie under ``location`` and outlive the catalog: after
    :func:`strata.plans.tables.reattach_table` the stream goes on from its
    checkpoint. Inside a date every micro-batch has a partition of its own, so
    a batch replayed after a crash replaces its rows instead of adding them.
    """
    spark = stream.sparkSession
    create_database(spark, database)
    target = qualified(database, table)
    rows = stream.select(*BRONZE_COLUMNS, "ingested_at", utc_date("ingested_at").alias("ingest_date"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
        if not s.catalog.tableExists(target):
            empty = batch.limit(0).write.format("parquet").partitionBy("ingest_date", BATCH_COLUMN)
            empty.option("path", location).saveAsTable(target)
        spread = batch.repartition("ingest_date", F.pmod(F.xxhash64("id"), F.lit(FILES_PER_DAY)))
        writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("ingest_date", BATCH_COLUMN).parquet(location)
        dates = [row[0] for row in batch.select("ingest_date").distinct().collect()]
        if dates:
            added = " ".join(f"PARTITION (ingest_date = DATE '{day}', {BATCH_COLUMN} = {batch_id})" for day in dates)
            s.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {added}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return run_until_caught_up(writer)


# --- silver and gold ------------------------------------------------------


def clean_events_stream(stream: DataFrame, database: str, table: str, checkpoint: str):
    """Append cleaned events to ``database.table`` as they arrive."""
    create_database(stream.sparkSession, database)
    silver = stream.select(*BRONZE_COLUMNS).where(is_clean())
    writer = silver.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _run_table(writer, qualified(database, table))


def events_summary_stream(stream: DataFrame, database: str, table: str, checkpoint: str):
    """Keep the gold summary in ``database.table``.

    Counts and unrounded sums per type live in the aggregation's state in
    the checkpoint; each micro-batch replaces the (one row per type) table
    with the rounded totals, which is idempotent on replay.
    """
    spark = stream.sparkSession
    create_database(spark, database)
    running = (
        stream.where(is_clean())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.sum("amount").alias("_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_type", "event_count", F.round("_sum", 2).alias("total_amount"))
        overwrite_table(batch.sparkSession, rows, database, table)

    writer = running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run_until_caught_up(writer)


def stream_dedup_events(stream: DataFrame, database: str, table: str, checkpoint: str):
    """Drop redelivered events, keeping the first arrival of each id.

    The ids seen so far are the aggregation's state in the checkpoint, each
    with the times of its first and latest micro-batch. An id is new while the
    two are equal; the earliest ``ingested_at`` of that batch wins. Batch
    partitions make a replay rewrite the same rows.
    """
    spark = stream.sparkSession
    create_database(spark, database)
    target = qualified(database, table)
    cols = ("event_type", "amount", "event_ts", "ingested_at")
    earliest = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy("id")
        .agg(
            F.min_by(F.struct(*cols), F.col("ingested_at")).alias("_row"),
            F.min("_batch_time").alias("_first"),
            F.max("_batch_time").alias("_latest"),
        )
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch.where("_first = _latest").select("id", "_row.*"), target, batch_id)

    writer = earliest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return run_until_caught_up(writer)


def windowed_summary(stream: DataFrame, database: str, table: str, checkpoint: str, delay: str = "1 hour"):
    """Hourly event-time counts and revenue per type.

    The watermark trails the latest event time by ``delay``; an hour window
    is written once the watermark passes its end, and rows older than the
    watermark when they arrive are dropped. State for closed windows is
    discarded, so it stays bounded however long the stream runs.
    """
    create_database(stream.sparkSession, database)
    hourly = (
        stream.where(is_clean() & F.col("event_ts").isNotNull())
        .withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 hour"), F.col("event_type"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.sum("amount").alias("_sum"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_type",
            "event_count",
            F.round("_sum", 2).alias("total_amount"),
        )
    )
    writer = hourly.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _run_table(writer, qualified(database, table))


# --- flow log -------------------------------------------------------------


def flow_state_stream(stream: DataFrame, database: str, table: str, checkpoint: str, slice_runs: int = 100_000):
    """Current state of every flow: latest ``logged_at``, ties to the later state.

    The aggregation state keeps the maximum (time, rank, state) per flow. Each
    micro-batch merges the flows it changed into the state table by taking the
    larger entry, which is idempotent, and touches only the slices of runs
    that they belong to (see :mod:`strata.plans.upserts`).
    """
    latest = stream.groupBy("run_id", "dataset").agg(_latest_state().alias("_l"))
    columns = ["run_id", "dataset", "_l.state", "_l.logged_at"]

    def newest(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.unionByName(changes).groupBy("run_id", "dataset").agg(_latest_state().alias("_l")).select(*columns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.select(*columns), database, table, "run_id", newest, slice_runs)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return run_until_caught_up(writer)


def _latest_state():
    return F.max(F.struct(F.col("logged_at"), state_rank("state").alias("rank"), F.col("state")))


# --- landed files ---------------------------------------------------------


def landed_lines_stream(
    stream: DataFrame,
    listing: Callable[[], DataFrame],
    database: str,
    bronze_table: str,
    quarantine_table: str,
    checkpoint: str,
):
    """Load landed lines into bronze as they arrive; quarantine lines that
    do not parse; blank lines are dropped.

    Lines are matched to marker versions by (path, modification time), so a
    file landed again under an old name is loaded again as its own rows.
    ``listing`` is called anew for every micro-batch and once more at the end.
    Lines of a file that is not listed yet wait in a table of their own, and
    are loaded by the first batch or start that finds their file listed.

    Batch ``n`` writes its lines to partition ``n`` of both outputs, and the
    lines that batch ``n`` left waiting later go to partition ``-n - 1``. Each
    is written whole, so a replay after a crash neither loses nor repeats a line.
    """
    spark = stream.sparkSession
    create_database(spark, database)
    bronze_target = qualified(database, bronze_table)
    quarantine_target = qualified(database, quarantine_table)
    columns = ["path", "modification_time", "line_no", "body"]
    key = ["path", "modification_time"]

    def waiting_table(batch_id: int) -> str:
        # two tables in turn: one is read while the other is written
        return qualified(database, f"{bronze_table}_waiting_{batch_id % 2}")

    def waiting_lines(s: SparkSession, batch_id: int) -> DataFrame:
        return _current(s, waiting_table(batch_id)).select(*columns)

    def load(lines: DataFrame, versions: DataFrame, partition: int) -> None:
        classified = classify_lines(lines.join(versions, key, "left_semi"))
        _overwrite_batch(landed_bronze(classified), bronze_target, partition)
        _overwrite_batch(landed_rejects(classified), quarantine_target, partition)

    def listed_versions() -> DataFrame:
        return marker_versions(listing()).select(*key).distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        s, versions = batch.sparkSession, listed_versions()
        lines = batch.select(*columns).where(is_marker("path", F.lit(1)))
        left = lines
        if batch_id > 0:
            earlier = waiting_lines(s, batch_id - 1)
            load(earlier, versions, -batch_id)
            left = lines.unionByName(earlier)
        _overwrite_batch(left.join(versions, key, "left_anti"), waiting_table(batch_id), 0)
        load(lines, versions, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    query = run_until_caught_up(writer)
    if table_exists(spark, database, quarantine_table):
        # the quarantine is written last, so its partitions are the finished batches
        done = spark.sql(f"SHOW PARTITIONS {quarantine_target}").collect()
        last = max(int(row[0].split("=")[1]) for row in done)
        load(waiting_lines(spark, last), listed_versions(), -last - 1)
    return query


def without_batch_column(df: DataFrame) -> DataFrame:
    return df.drop(BATCH_COLUMN)


def read_output(spark: SparkSession, database: str, table: str, columns=None) -> DataFrame:
    df = _current(spark, qualified(database, table))
    if BATCH_COLUMN in df.columns:
        df = df.drop(BATCH_COLUMN)
    return df.select(*columns) if columns else df


__all__ = [
    "clean_events_stream",
    "events_summary_stream",
    "stream_dedup_events",
    "windowed_summary",
    "flow_state_stream",
    "landed_lines_stream",
    "read_output",
    "LANDED_BRONZE_COLUMNS",
    "table_exists",
]
