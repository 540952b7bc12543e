"""Ready-made jobs over a folder of stored input tables.

Every job takes a session and the folder holding the input tables
(``<name>.parquet``) and returns a lazy DataFrame with its result. Jobs that
write tables create their own uniquely named database under the session's
shared storage root (``spark.checkpoint.dir``, else the warehouse), so runs
never collide and the returned DataFrame can read the stored rows later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException as SparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import critical_path as crt
from strata.operators import flowlog as flg
from strata.operators import graph as gph
from strata.operators import history as his
from strata.operators import landed_fields as fld
from strata.operators import landing as lnd
from strata.operators import medallion as med
from strata.operators import reports as rep
from strata.operators import retention as ret
from strata.operators import risk as rsk
from strata.operators import sessions as ses
from strata.plans import arrival as arr
from strata.plans import erasure as ers
from strata.plans import incremental as inc
from strata.plans import medallion as flow
from strata.plans import tables as tbl
from strata.plans import upserts as ups
from strata.plans import views as vw
from strata.sources.feed import read_bronze, read_feed, to_bronze
from strata.sources.generator import generate_events, generate_fixed_events
from strata.sources.tables import read_table, stream_table
from strata.streaming import feeds as stm

# Split point used by the jobs that replay the feed in two parts: rows
# ingested before it form the first load, the rest arrive later.
FEED_SPLIT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def workspace(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh ``(database, location)`` for one job run under the storage root."""
    database = tbl.unique_name(f"strata_{job}")
    return database, f"{tbl.storage_root(spark)}/strata-jobs/{database}.db"


def _count_rows(spark: SparkSession, database: str, tables: list[str], key: str = "dataset") -> DataFrame:
    parts = [
        spark.table(tbl.qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias(key), F.col("row_count")
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _feed_bronze(tables_dir: str):
    """Bronze view source over the delivered feed. The run parameter
    ``ingested_before`` limits it to rows ingested before an instant."""

    def source(ctx: vw.RefreshContext) -> DataFrame:
        feed = read_feed(ctx.spark, tables_dir)
        cutoff = ctx.params.get("ingested_before")
        if cutoff is not None:
            feed = feed.where(F.col("ingested_at") < F.lit(cutoff))
        return to_bronze(feed)

    return source


# --- layers ---------------------------------------------------------------


def bronze_from_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bronze from the delivered feed, replacing any earlier rows."""
    database, location = workspace(spark, "bronze")
    tbl.create_database(spark, database, location)
    tbl.overwrite_table(spark, read_bronze(spark, tables_dir), database, flow.BRONZE)
    return spark.table(tbl.qualified(database, flow.BRONZE))


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over the feed, stored with its comment."""
    database, location = workspace(spark, "silver")
    tbl.create_database(spark, database, location)
    silver = med.clean_events(read_bronze(spark, tables_dir))
    tbl.overwrite_table(spark, silver, database, flow.SILVER, med.SILVER_COMMENT)
    return spark.table(tbl.qualified(database, flow.SILVER))


def events_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the feed, stored with its comment."""
    database, location = workspace(spark, "gold")
    tbl.create_database(spark, database, location)
    gold = med.events_summary(med.clean_events(read_bronze(spark, tables_dir)))
    tbl.overwrite_table(spark, gold, database, flow.GOLD, med.GOLD_COMMENT)
    return spark.table(tbl.qualified(database, flow.GOLD))


def events_summary_lazy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the feed without storing it."""
    return med.events_summary(med.clean_events(read_bronze(spark, tables_dir)))


def group_count_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per event type, no cleaning, into a column named ``count``."""
    return med.count_by_type(read_bronze(spark, tables_dir))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate synthetic bronze and store it with its comment."""
    database, location = workspace(spark, "generated")
    tbl.create_database(spark, database, location)
    bronze = generate_events(spark)
    tbl.overwrite_table(spark, bronze, database, flow.BRONZE, med.BRONZE_COMMENT)
    return spark.table(tbl.qualified(database, flow.BRONZE))


def raw_events_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable generator: fixed amounts and anchor."""
    return generate_fixed_events(spark)


def medallion_stepwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the database and write bronze, silver and gold in turn."""
    database, location = workspace(spark, "medallion")
    return flow.run_stepwise(spark, read_bronze(spark, tables_dir), database, location)


# --- quality --------------------------------------------------------------


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return med.bronze_profile(read_bronze(spark, tables_dir))


def bronze_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return med.latest_per_id(read_feed(spark, tables_dir))


def bronze_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the latest rows ingested before the split, then merge the rest
    in; only the slices of ids that the new rows fall into are written again."""
    database, location = workspace(spark, "merge")
    tbl.create_database(spark, database, location)
    feed = read_feed(spark, tables_dir).select(*med.DEDUP_COLUMNS)
    for part in (F.col("ingested_at") < F.lit(FEED_SPLIT), F.col("ingested_at") >= F.lit(FEED_SPLIT)):
        ups.merge_rows(feed.where(part), database, "bronze_latest", "id", med.merge_latest)
    return ups.read_sliced(spark, database, "bronze_latest")


def quarantine_rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected rows with their reason, and silver alongside."""
    database, location = workspace(spark, "quarantine")
    tbl.create_database(spark, database, location)
    bronze = read_bronze(spark, tables_dir)
    tbl.overwrite_table(spark, med.rejected_events(bronze), database, "quarantine_events")
    tbl.overwrite_table(spark, med.clean_events(bronze), database, flow.SILVER, med.SILVER_COMMENT)
    return spark.table(tbl.qualified(database, "quarantine_events"))


def clean_events_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return med.clean_events_normalized(read_bronze(spark, tables_dir))


def medallion_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stepwise flow, then check the stored layers agree."""
    database, location = workspace(spark, "reconcile")
    flow.run_stepwise(spark, read_bronze(spark, tables_dir), database, location)
    stats = med.layer_stats(
        spark.table(tbl.qualified(database, flow.BRONZE)),
        spark.table(tbl.qualified(database, flow.SILVER)),
        spark.table(tbl.qualified(database, flow.GOLD)),
    )
    rows = med.reconcile_counts(**stats)
    return spark.createDataFrame(rows, "check_name string, left_value bigint, right_value bigint, passed boolean")


# --- tables and databases -------------------------------------------------


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver to one table, attempt a write that fails midway, after which
    the table still holds its rows, and then write it again."""
    database, location = workspace(spark, "overwrite")
    tbl.create_database(spark, database, location)
    silver = med.clean_events(read_bronze(spark, tables_dir))
    failing = silver.withColumn("broken", F.raise_error(F.lit("write interrupted")))
    tbl.overwrite_table(spark, silver, database, flow.SILVER, med.SILVER_COMMENT)
    try:
        tbl.overwrite_table(spark, failing, database, flow.SILVER, med.SILVER_COMMENT)
    except SparkException:
        tbl.overwrite_table(spark, silver, database, flow.SILVER, med.SILVER_COMMENT)
    return spark.table(tbl.qualified(database, flow.SILVER))


def database_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = tbl.storage_root(spark)
    tbl.create_database(spark, "events", f"{root}/strata-databases/events.db")
    tbl.create_database(spark, "medallion", f"{root}/strata-databases/medallion.db")
    return tbl.list_databases(spark)


def database_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill ``medallion_reset`` with the three event tables, then drop it twice."""
    name = "medallion_reset"
    _, location = workspace(spark, "reset")
    flow.run_stepwise(spark, read_bronze(spark, tables_dir), name, location)
    tbl.drop_database(spark, name)
    tbl.drop_database(spark, name)
    return tbl.database_state_frame(spark, name)


def table_reattach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the event views, then register their stored directories in a
    catalog database that has never seen them (as after a driver restart),
    count their rows, and only then refresh through the re-registered tables."""
    database, location = workspace(spark, "stored")
    pipeline = flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location)
    vw.refresh(spark, pipeline)
    locations = {t: tbl.table_location(spark, database, t) for t in (flow.BRONZE, flow.SILVER, flow.GOLD)}
    restored, own_location = workspace(spark, "restored")
    tbl.create_database(spark, restored, own_location)
    for t, path in locations.items():
        tbl.reattach_table(spark, restored, t, path)
    counts = _count_rows(spark, restored, [flow.BRONZE, flow.SILVER, flow.GOLD], key="table_name")
    found = spark.createDataFrame(counts.collect(), counts.schema)
    again = flow.events_pipeline(_feed_bronze(tables_dir), database=restored, location=own_location)
    vw.refresh(spark, again)
    return found


# --- materialized views ---------------------------------------------------


def materialized_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the gold summary as a commented view."""
    database, location = workspace(spark, "view")
    view = vw.View(
        flow.GOLD,
        lambda ctx: med.events_summary(med.clean_events(read_bronze(ctx.spark, tables_dir))),
        med.GOLD_COMMENT,
    )
    pipeline = vw.Pipeline("summary", database, [view], location=location)
    vw.refresh(spark, pipeline)
    return spark.table(tbl.qualified(database, flow.GOLD))


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the three views declared gold first; reads fix the order."""
    database, location = workspace(spark, "refresh")
    pipeline = flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location, reverse=True)
    vw.refresh(spark, pipeline)
    return spark.table(tbl.qualified(database, flow.GOLD))


def refresh_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the tables with other rows and an older schema, reject a full
    refresh that names a selection, then fully refresh."""
    database, location = workspace(spark, "full")
    tbl.create_database(spark, database, location)
    stale = generate_fixed_events(spark, n=10)
    tbl.overwrite_table(spark, stale, database, flow.BRONZE)
    tbl.overwrite_table(spark, stale.select("id"), database, flow.GOLD)
    pipeline = flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location)
    try:
        vw.refresh(spark, pipeline, selection=[flow.GOLD], full_refresh=True)
    except ValueError:
        pass
    vw.refresh(spark, pipeline, full_refresh=True)
    return spark.table(tbl.qualified(database, flow.GOLD))


def refresh_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh everything over rows ingested before the split, then refresh
    only bronze and silver over the whole feed; gold keeps the older rows."""
    database, location = workspace(spark, "selected")
    pipeline = flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location)
    vw.refresh(spark, pipeline, params={"ingested_before": FEED_SPLIT})
    for bad in (["no_such_view"],):
        try:
            vw.refresh(spark, pipeline, selection=bad)
        except ValueError:
            pass
    vw.refresh(spark, pipeline, selection=[flow.BRONZE, flow.SILVER])
    return _count_rows(spark, database, [flow.BRONZE, flow.SILVER, flow.GOLD])


def refresh_schema_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store gold with three columns, redefine it with ``avg_amount``, refresh."""
    database, location = workspace(spark, "schema")
    source = _feed_bronze(tables_dir)
    vw.refresh(spark, flow.events_pipeline(source, database=database, location=location))
    vw.refresh(spark, flow.events_pipeline(source, database=database, location=location, with_average=True))
    return spark.table(tbl.qualified(database, flow.GOLD))


def refresh_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh under eight shuffle partitions; the session's value is restored."""
    database, location = workspace(spark, "settings")
    pipeline = flow.events_pipeline(
        _feed_bronze(tables_dir),
        database=database,
        location=location,
        settings={"spark.sql.shuffle.partitions": "8"},
    )
    vw.refresh(spark, pipeline, params={"ingested_before": None})
    return spark.table(tbl.qualified(database, flow.GOLD))


def refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, location = workspace(spark, "report")
    pipeline = flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location)
    return vw.refresh_report(spark, pipeline)



# --- event reports --------------------------------------------------------


def _silver_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over the whole feed, every feed column kept."""
    return rep.silver_of(read_feed(spark, tables_dir))


def events_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.daily_summary(med.clean_events(read_bronze(spark, tables_dir)))


def summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.summary_rollup(med.clean_events(read_bronze(spark, tables_dir)))


def summary_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    kinds = read_table(spark, tables_dir, "event_kinds")
    return rep.summary_by_kind(med.clean_events(read_bronze(spark, tables_dir)), kinds)


def cumulative_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.cumulative_daily_totals(med.clean_events(read_bronze(spark, tables_dir)))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.late_event_report(read_feed(spark, tables_dir))


def daily_users_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.daily_users_by_type(_silver_feed(spark, tables_dir))


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.user_summary(_silver_feed(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_users(_silver_feed(spark, tables_dir))


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_distinct_users_daily(read_feed(spark, tables_dir))


def amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.amount_quantiles(med.clean_events(read_bronze(spark, tables_dir)))


def sample_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row is drawn by its place in the stored files, so that every run draws the same."""
    place = ["_metadata.file_name", "_metadata.row_index"]
    rows = rep.silver_of(read_table(spark, tables_dir, "event_rows").select("*", *place))
    return to_bronze(rep.stratified_sample(rows, ["file_name", "row_index"], "event_type", 0.01, seed=17))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.conversion_funnel(read_feed(spark, tables_dir))


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.purchase_attribution(read_table(spark, tables_dir, "event_rows"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.user_sessions(read_feed(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ret.user_retention(read_feed(spark, tables_dir))


def daily_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return his.daily_restatement(read_feed(spark, tables_dir))


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of each event with its period."""
    database, location = workspace(spark, "history")
    tbl.create_database(spark, database, location)
    tbl.overwrite_table(spark, his.event_history(read_feed(spark, tables_dir)), database, "event_history")
    return spark.table(tbl.qualified(database, "event_history"))


def events_summary_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the feed into the stored summary in two rounds, as a schedule
    would; the second continues after the last day of the first."""
    database, location = workspace(spark, "incremental")
    tbl.create_database(spark, database, location)
    feed = read_feed(spark, tables_dir)
    inc.fold_new_batches(spark, feed, database, before=FEED_SPLIT.date())
    inc.fold_new_batches(spark, feed, database)
    return inc.published_summary(spark, database)


# --- refresh runs and flow log -------------------------------------------


def flow_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.latest_flow_state(read_table(spark, tables_dir, "flow_events"))


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.run_outcomes(read_table(spark, tables_dir, "refresh_runs"), read_table(spark, tables_dir, "flow_events"))


def failure_blast_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.failure_blast_radius(read_table(spark, tables_dir, "flow_events"))


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.dataset_freshness(
        read_table(spark, tables_dir, "refresh_runs"), read_table(spark, tables_dir, "flow_events")
    )


def flow_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.flow_durations(read_table(spark, tables_dir, "flow_events"))


def refresh_reliability_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.refresh_reliability_daily(read_table(spark, tables_dir, "refresh_runs"))


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flg.overlapping_runs(read_table(spark, tables_dir, "refresh_runs"))


def refresh_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("refresh_runs", "flow_events", "pipeline_views", "pipeline_specs")
    return crt.refresh_critical_path(*(read_table(spark, tables_dir, name) for name in names))


def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of failure of every refresh run, from a model of the earlier ones."""
    names = ("refresh_runs", "run_conditions", "pipeline_views")
    return rsk.failure_risk(*(read_table(spark, tables_dir, name) for name in names))


# --- landing area ---------------------------------------------------------


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lnd.marker_versions(read_table(spark, tables_dir, "landing_files"))


def landing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lnd.landing_backlog(
        read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "consumed_files")
    )


def landing_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lnd.landing_daily_volume(read_table(spark, tables_dir, "landing_files"))


def ledger_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the ledger into a table, then replace it with its compacted rows."""
    database, location = workspace(spark, "ledger")
    tbl.create_database(spark, database, location)
    tbl.overwrite_table(spark, read_table(spark, tables_dir, "consumed_files"), database, "consumed_files")
    compacted = lnd.compact_ledger(spark.table(tbl.qualified(database, "consumed_files")))
    tbl.overwrite_table(spark, compacted, database, "consumed_files")
    return spark.table(tbl.qualified(database, "consumed_files"))


def _arrival_setup(spark: SparkSession, tables_dir: str, job: str):
    database, location = workspace(spark, job)
    tbl.create_database(spark, database, location)
    arr.create_ledger(spark, database, "consumed_files", read_table(spark, tables_dir, "consumed_files"))
    pipeline = flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location)
    return database, pipeline


def refresh_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One arrival check over the stored listing: refresh if anything is pending."""
    database, pipeline = _arrival_setup(spark, tables_dir, "arrival")
    listing = read_table(spark, tables_dir, "landing_files")
    pending, refreshed = arr.refresh_on_arrival(spark, pipeline, listing, database, "consumed_files")
    return spark.createDataFrame([(pending, refreshed)], "pending_files bigint, refreshed boolean")


def landing_consume_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the arrival check twice over the same listing (the second finds
    nothing) and return the ledger's distinct versions."""
    database, pipeline = _arrival_setup(spark, tables_dir, "consume")
    listing = read_table(spark, tables_dir, "landing_files")
    for _ in range(2):
        arr.refresh_on_arrival(spark, pipeline, listing, database, "consumed_files")
    return lnd.ledger_versions(spark.table(tbl.qualified(database, "consumed_files")))


def _classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = lnd.lines_of_markers(
        read_table(spark, tables_dir, "landed_lines"), read_table(spark, tables_dir, "landing_files")
    )
    return lnd.classify_lines(lines)


def bronze_from_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid landed lines into a bronze table and quarantine the rest.

    The classified lines are checkpointed once so both writes read the same
    parse without parsing twice."""
    database, location = workspace(spark, "landed")
    tbl.create_database(spark, database, location)
    tbl.ensure_checkpoint_dir(spark)
    classified = _classified_lines(spark, tables_dir).checkpoint()
    tbl.overwrite_table(spark, lnd.landed_rejects(classified), database, "landed_quarantine")
    lnd.landed_bronze(classified).write.mode("append").format("parquet").saveAsTable(
        tbl.qualified(database, "landed_raw_events")
    )
    return spark.table(tbl.qualified(database, "landed_raw_events"))


def landed_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lnd.landed_file_quality(_classified_lines(spark, tables_dir))


def landed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, listing = (read_table(spark, tables_dir, name) for name in ("landed_lines", "landing_files"))
    return fld.landed_fields(lnd.lines_of_markers(lines, listing))


def _all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_bronze(spark, tables_dir).withColumn("origin", F.lit("feed"))
    files = lnd.landed_bronze(_classified_lines(spark, tables_dir)).select(
        "id", "event_type", "amount", "event_ts", F.lit("file").alias("origin")
    )
    return feed.unionByName(files)


def bronze_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze table from the feed and the landed files, marked by origin."""
    database, location = workspace(spark, "allsources")
    tbl.create_database(spark, database, location)
    tbl.overwrite_table(spark, _all_sources(spark, tables_dir), database, flow.BRONZE)
    return spark.table(tbl.qualified(database, flow.BRONZE))


def erase_users(spark: SparkSession, tables_dir: str, user_ids: tuple[int, ...] = (4242,)) -> DataFrame:
    """Store the three layers from all sources, then erase these users' events from them."""
    database, location = workspace(spark, "erasure")
    flow.run_stepwise(spark, _all_sources(spark, tables_dir), database, location)
    return ers.erase_events(spark, ers.events_of_users(read_feed(spark, tables_dir), list(user_ids)), database)


def refresh_from_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze from the feed and the landed files, silver with every event
    once at its latest version, and gold; lines that do not parse are quarantined."""
    database, location = workspace(spark, "sources")
    tbl.create_database(spark, database, location)
    tbl.ensure_checkpoint_dir(spark)
    classified = _classified_lines(spark, tables_dir).checkpoint()
    tbl.overwrite_table(spark, lnd.landed_rejects(classified), database, "landed_quarantine")
    event = ["id", "event_type", "amount", "event_ts"]
    feed = read_feed(spark, tables_dir).select(*event, F.col("ingested_at").alias("arrived_at"))
    files = lnd.landed_bronze(classified).select(*event, F.col("modification_time").alias("arrived_at"))
    tbl.overwrite_table(spark, feed.unionByName(files), database, flow.BRONZE)
    silver = med.clean_events(med.latest_arrivals(spark.table(tbl.qualified(database, flow.BRONZE))))
    tbl.overwrite_table(spark, silver, database, flow.SILVER, med.SILVER_COMMENT)
    gold = med.events_summary(spark.table(tbl.qualified(database, flow.SILVER)))
    tbl.overwrite_table(spark, gold, database, flow.GOLD, med.GOLD_COMMENT)
    return spark.table(tbl.qualified(database, flow.GOLD))


# --- pipeline definitions -------------------------------------------------


def _definitions(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "pipeline_views"),
        read_table(spark, tables_dir, "pipeline_specs"),
        read_table(spark, tables_dir, "catalog_tables"),
    )


def view_dependency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, specs, catalog = _definitions(spark, tables_dir)
    reads = gph.resolved_reads(views, specs, catalog)
    return gph.dependency_levels(gph.view_keys(views, specs), gph.view_edges(reads))


def view_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, specs, catalog = _definitions(spark, tables_dir)
    edges, _ = tbl.kept_rows(gph.view_edges(gph.resolved_reads(views, specs, catalog)), "edges")
    return gph.cycle_members(gph.cyclic_reach(edges)).select(
        "pipeline_id", F.col("view").alias("view_name"), "group_size"
    )


def view_lineage_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, specs, catalog = _definitions(spark, tables_dir)
    reads = gph.resolved_reads(views, specs, catalog)
    return gph.lineage(reads, gph.closure(gph.view_edges(reads)))


def views_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, specs, catalog = _definitions(spark, tables_dir)
    return gph.validate_definitions(views, specs, catalog)


def refresh_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every stored pipeline on its definitions; then, as the gate does
    for a live pipeline, refresh the events set (it resolves) and refuse a
    set whose view reads a table nothing produces, touching no table."""
    views, specs, catalog = _definitions(spark, tables_dir)
    verdict = gph.gate(specs, gph.validate_definitions(views, specs, catalog))
    database, location = workspace(spark, "gated")
    vw.refresh(spark, flow.events_pipeline(_feed_bronze(tables_dir), database=database, location=location))
    broken_db, broken_location = workspace(spark, "gated_broken")
    broken = vw.Pipeline(
        "broken",
        broken_db,
        [vw.View("doomed_summary", lambda ctx: med.count_by_type(ctx.read("upstream_that_nobody_wrote")))],
        location=broken_location,
    )
    try:
        vw.refresh(spark, broken)
    except vw.ValidationFailed:
        pass
    return verdict


def orphan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, specs, catalog = _definitions(spark, tables_dir)
    return gph.orphan_tables(views, specs, catalog)


def outdated_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, specs, _ = _definitions(spark, tables_dir)
    return gph.outdated_views(
        views, specs, read_table(spark, tables_dir, "refresh_runs"), read_table(spark, tables_dir, "flow_events")
    )


def refresh_selection_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gph.selection_problems(
        read_table(spark, tables_dir, "refresh_runs"), read_table(spark, tables_dir, "pipeline_views")
    )


def shuffle_setting_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gph.shuffle_setting(read_table(spark, tables_dir, "pipeline_specs"))


# --- streams --------------------------------------------------------------


def _stream_workspace(spark: SparkSession, job: str) -> tuple[str, str]:
    database, location = workspace(spark, job)
    tbl.create_database(spark, database, location)
    return database, f"{location}/_checkpoints"


def clean_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into silver; a second start resumes from the
    checkpoint and adds nothing already appended."""
    database, checkpoints = _stream_workspace(spark, "silver_stream")
    for _ in range(2):
        stm.clean_events_stream(stream_table(spark, tables_dir, "event_rows"), database, flow.SILVER, f"{checkpoints}/silver")
    return spark.table(tbl.qualified(database, flow.SILVER))


def events_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, checkpoints = _stream_workspace(spark, "gold_stream")
    for _ in range(2):
        stm.events_summary_stream(stream_table(spark, tables_dir, "event_rows"), database, flow.GOLD, f"{checkpoints}/gold")
    return spark.table(tbl.qualified(database, flow.GOLD))


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, checkpoints = _stream_workspace(spark, "dedup_stream")
    for _ in range(2):
        stm.stream_dedup_events(stream_table(spark, tables_dir, "event_rows"), database, "first_events", f"{checkpoints}/dedup")
    return stm.read_output(spark, database, "first_events", ["id", "event_type", "amount", "event_ts", "ingested_at"])


def windowed_summary_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, checkpoints = _stream_workspace(spark, "window_stream")
    for _ in range(2):
        stm.windowed_summary(stream_table(spark, tables_dir, "event_rows"), database, "hourly_summary", f"{checkpoints}/hourly")
    return spark.table(tbl.qualified(database, "hourly_summary"))


def flow_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, checkpoints = _stream_workspace(spark, "flow_stream")
    for _ in range(2):
        stm.flow_state_stream(stream_table(spark, tables_dir, "flow_events"), database, "flow_state", f"{checkpoints}/flows")
    return ups.read_sliced(spark, database, "flow_state")


def landed_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, checkpoints = _stream_workspace(spark, "landed_stream")
    for _ in range(2):
        stm.landed_lines_stream(
            stream_table(spark, tables_dir, "landed_lines"),
            lambda: read_table(spark, tables_dir, "landing_files"),
            database,
            "landed_raw_events",
            "landed_quarantine",
            f"{checkpoints}/landed",
        )
    return stm.read_output(spark, database, "landed_raw_events", list(lnd.LANDED_BRONZE_COLUMNS))
