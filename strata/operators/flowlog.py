"""Reports over refresh runs and their per-flow progress log.

The log has repeated rows, rows out of time order and runs that never
finished. Every report is an aggregation keyed by run (and dataset); the
"latest row" of a flow is a ``max`` over a struct of (time, state rank), so no
window has to sort a whole run, and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.events import utc_date, whole_millis_between, whole_seconds_between

# Flow states in the order that breaks ties between rows logged at the same
# instant: a later state in this list wins.
STATE_ORDER = ("QUEUED", "RUNNING", "SKIPPED", "COMPLETED", "FAILED")


def state_rank(state: str | Column = "state") -> Column:
    """Position of a state in :data:`STATE_ORDER` (1-based); 0 for any other text."""
    s = F.col(state) if isinstance(state, str) else state
    rank = F.lit(0)
    for i, name in enumerate(STATE_ORDER, start=1):
        rank = F.when(s == name, F.lit(i)).otherwise(rank)
    return rank


def latest_flow_state(flow_events: DataFrame) -> DataFrame:
    """Current state of each (run_id, dataset): the row with the greatest
    ``logged_at``, ties to the later state."""
    latest = F.max(F.struct(F.col("logged_at"), state_rank("state").alias("rank"), F.col("state")))
    return flow_events.groupBy("run_id", "dataset").agg(latest.alias("_l")).select(
        "run_id", "dataset", F.col("_l.state").alias("state"), F.col("_l.logged_at").alias("logged_at")
    )


def run_outcomes(runs: DataFrame, flow_events: DataFrame) -> DataFrame:
    """Outcome and flow counts of every run, from its log alone.

    ``no_flows`` without log rows, else ``failed`` if any flow ended FAILED,
    ``completed`` if every flow ended COMPLETED, else ``incomplete``.
    """
    latest = latest_flow_state(flow_events)
    per_run = latest.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_datasets"),
        F.count(F.when(F.col("state") == "COMPLETED", F.lit(1))).alias("completed"),
        F.count(F.when(F.col("state") == "FAILED", F.lit(1))).alias("failed"),
        F.count(F.when(F.col("state") == "SKIPPED", F.lit(1))).alias("skipped"),
    )
    joined = runs.select("run_id", "pipeline_id").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    outcome = (
        F.when(F.col("_datasets").isNull(), F.lit("no_flows"))
        .when(F.col("failed") > 0, F.lit("failed"))
        .when(F.col("completed") == F.col("_datasets"), F.lit("completed"))
        .otherwise(F.lit("incomplete"))
    )
    return joined.select(
        "run_id",
        "pipeline_id",
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("failed", zero).alias("failed"),
        F.coalesce("skipped", zero).alias("skipped"),
        outcome.alias("outcome"),
    )


def failure_blast_radius(flow_events: DataFrame) -> DataFrame:
    """For each failed (run, dataset), the distinct datasets its run skipped."""
    failed = flow_events.where(F.col("state") == "FAILED").select("run_id", "dataset").distinct()
    skipped = (
        flow_events.where(F.col("state") == "SKIPPED")
        .select("run_id", "dataset")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("skipped_datasets"))
    )
    return failed.join(skipped, "run_id", "left").select(
        "run_id", "dataset", F.coalesce("skipped_datasets", F.lit(0).cast("bigint")).alias("skipped_datasets")
    )


def dataset_freshness(runs: DataFrame, flow_events: DataFrame) -> DataFrame:
    """Last successful refresh of each pipeline dataset and its age in whole
    seconds at the latest time in the whole log."""
    now = flow_events.agg(F.max("logged_at").alias("m")).first()["m"]
    done = flow_events.where(F.col("state") == "COMPLETED").groupBy("run_id", "dataset").agg(
        F.max("logged_at").alias("_at")
    )
    return (
        done.join(runs.select("run_id", "pipeline_id"), "run_id")
        .groupBy("pipeline_id", "dataset")
        .agg(F.max("_at").alias("last_completed_at"))
        .select(
            "pipeline_id",
            "dataset",
            "last_completed_at",
            whole_seconds_between(F.col("last_completed_at"), F.lit(now)).alias("stale_seconds"),
        )
    )


def flow_durations(flow_events: DataFrame) -> DataFrame:
    """From the first RUNNING entry to the first COMPLETED or FAILED entry of
    each flow; FAILED wins a tie in time."""
    finishing = F.col("state").isin("COMPLETED", "FAILED")
    finish_rank = F.when(F.col("state") == "FAILED", F.lit(0)).otherwise(F.lit(1))
    spans = flow_events.groupBy("run_id", "dataset").agg(
        F.min(F.when(F.col("state") == "RUNNING", F.col("logged_at"))).alias("started_at"),
        F.min(F.when(finishing, F.struct(F.col("logged_at"), finish_rank.alias("r"), F.col("state")))).alias("_f"),
    )
    return spans.where(F.col("started_at").isNotNull() & F.col("_f").isNotNull()).select(
        "run_id",
        "dataset",
        "started_at",
        F.col("_f.logged_at").alias("finished_at"),
        whole_millis_between(F.col("started_at"), F.col("_f.logged_at")).alias("duration_ms"),
        F.col("_f.state").alias("final_state"),
    )


def _clean_status(c: str = "status") -> Column:
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def refresh_reliability_daily(runs: DataFrame) -> DataFrame:
    """Per pipeline and UTC start day: runs, failed, canceled, unfinished and
    the failed share, over ``run`` commands only."""
    status = _clean_status()
    return (
        runs.where(F.col("command") == "run")
        .groupBy("pipeline_id", utc_date("started_at").alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(status == "FAILED", F.lit(1))).alias("failed"),
            F.count(F.when(status == "CANCELED", F.lit(1))).alias("canceled"),
            F.count(F.when(F.col("finished_at").isNull(), F.lit(1))).alias("unfinished"),
        )
        .withColumn("failure_rate", (F.col("failed") / F.col("runs")).cast("double"))
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Pairs of runs of one pipeline whose spans ``[started_at, finished_at)``
    overlap (``a.start < b.end`` and ``b.start < a.end``); a run that never
    finished covers all later time, and one that ends when it starts overlaps the runs
    that it lies inside of.

    An interval join in time buckets as wide as the runs are long, to the next
    power of two, so that a run lies in at most two buckets however long it is.
    A run meets earlier ones of each length in the one bucket that holds its
    start. That finds every overlapping pair once, where the later run begins,
    and spreads a busy pipeline over its buckets. Open runs overlap every later
    run, so they are joined on the pipeline alone.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("finished_at")
    base = runs.select("pipeline_id", "run_id", start.alias("_s"), end.alias("_e")).where("_s is not null")
    earlier = base.select("pipeline_id", F.col("run_id").alias("_a"), F.col("_s").alias("_as"), F.col("_e").alias("_ae"))
    later = base.select("pipeline_id", F.col("run_id").alias("_c"), F.col("_s").alias("_cs"), F.col("_e").alias("_ce"))

    closed = earlier.where("_ae > _as").withColumn("_power", F.length(F.bin(F.col("_ae") - F.col("_as") - 1)))
    places = F.array_distinct(F.array(F.expr("shiftright(_as, _power)"), F.expr("shiftright(_ae - 1, _power)")))
    powers = [row[0] for row in closed.select("_power").distinct().collect()]  # 64 at most
    starts = later.withColumn("_power", F.explode(F.array(*map(F.lit, powers)).cast("array<int>")))
    starts = starts.withColumn("_b", F.expr("shiftright(_cs, _power)"))
    pairs = closed.withColumn("_b", F.explode(places)).join(starts, ["pipeline_id", "_power", "_b"]).select("pipeline_id", "_a", "_as", "_ae", "_c", "_cs", "_ce")
    open_ended = earlier.where("_ae is null").join(later, "pipeline_id").select(pairs.columns)
    first = (F.col("_as") < F.col("_cs")) | ((F.col("_as") == F.col("_cs")) & (F.col("_a") < F.col("_c")))
    overlap = F.expr("(_ae is null or _cs < _ae) and (_ce is null or _as < _ce)")
    found = pairs.unionByName(open_ended).where(first & overlap)
    return found.select(
        "pipeline_id",
        F.least("_a", "_c").alias("run_id"),
        F.greatest("_a", "_c").alias("other_run_id"),
    )


# DuckDB statements over the input tables that state what these reports return.
FLOW_LATEST_SQL = """
SELECT run_id, dataset, arg_max(state, (logged_at, rnk, state)) AS state, max(logged_at) AS logged_at
FROM (
    SELECT DISTINCT run_id, dataset, state, logged_at,
           CASE state WHEN 'QUEUED' THEN 1 WHEN 'RUNNING' THEN 2 WHEN 'SKIPPED' THEN 3
                      WHEN 'COMPLETED' THEN 4 WHEN 'FAILED' THEN 5 ELSE 0 END AS rnk
    FROM flow_events
)
GROUP BY run_id, dataset
"""

BLAST_RADIUS_SQL = """
SELECT f.run_id, f.dataset, coalesce(s.n, 0) AS skipped_datasets
FROM (SELECT DISTINCT run_id, dataset FROM flow_events WHERE state = 'FAILED') f
LEFT JOIN (SELECT run_id, count(DISTINCT dataset) AS n FROM flow_events WHERE state = 'SKIPPED' GROUP BY run_id) s
  ON s.run_id = f.run_id
"""

RELIABILITY_SQL = """
SELECT pipeline_id, CAST(timezone('UTC', started_at) AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELED') AS canceled,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       CAST(count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS DOUBLE) / count(*) AS failure_rate
FROM refresh_runs
WHERE command = 'run'
GROUP BY 1, 2
"""
