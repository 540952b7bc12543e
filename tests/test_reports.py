import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import flowlog as flg
from strata.operators import reports as rep
from strata.operators import sessions as ses
from strata.plans import incremental as inc
from strata.plans.tables import drop_database, unique_name
from strata.sources.feed import read_feed

BASE = dt.datetime(2024, 1, 1)
EVENTS_SCHEMA = "user_id bigint, event_ts timestamp"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def user_sessions_single_window(
    events, gap_seconds = 1800, user = "user_id", ts = "event_ts"
):
    """The direct definition, with one window per user."""
    gap = gap_seconds * 1_000_000
    rows = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(user).alias("user_id"), F.unix_micros(F.col(ts)).alias("_t")
    )
    w = Window.partitionBy("user_id").orderBy("_t")
    prev = F.lag("_t").over(w)
    flagged = rows.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(gap)), 1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_sid").agg(
        F.timestamp_micros(F.min("_t")).alias("session_start"),
        F.timestamp_micros(F.max("_t")).alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    ).drop("_sid")


def test_sessions_match_single_window_definition(spark):
    rng = random.Random(5)
    rows = []
    # a hot user with dense activity across many chunks, plus sparse users
    t = BASE
    for _ in range(3000):
        t += dt.timedelta(seconds=rng.choice([5, 60, 600, 1799, 1800, 1801, 4000]))
        rows.append((1, t))
    for user in range(2, 40):
        for _ in range(rng.randint(1, 30)):
            rows.append((user, BASE + dt.timedelta(seconds=rng.randint(0, 200_000))))
    rows += [(2, BASE), (2, BASE), (None, BASE), (3, None)]
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    expected = _sorted(user_sessions_single_window(df))
    for chunk in (60, 600, 1800):
        assert _sorted(ses.user_sessions(df, chunk_seconds=chunk)) == expected
    assert sum(r[3] for r in expected) == len(rows) - 2
    with pytest.raises(ValueError):
        ses.user_sessions(df, chunk_seconds=7200)


def test_sessions_scan_once_and_shuffle_twice(spark, sf001):
    plan = ses.user_sessions(read_feed(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_top_users_ranks_with_ties(spark):
    counts = {1: 9, 2: 9, 3: 7, 4: 5, 5: 5, 6: 5, 7: 4, 8: 4, 9: 4, 10: 4, 11: 4, 12: 1}
    rows = [(u, "view", 1.0) for u, n in counts.items() for _ in range(n)] + [(None, "view", 1.0)] * 20
    df = spark.createDataFrame(rows, "user_id bigint, event_type string, amount double")
    got = {r["user_id"]: (r["event_count"], r["user_rank"]) for r in rep.top_users(df, k=10).collect()}
    expected = {}
    for u, n in counts.items():
        rank = 1 + sum(1 for m in counts.values() if m > n)
        if rank <= 10:
            expected[u] = (n, rank)
    assert got == expected


def test_overlapping_runs_match_pairwise_check(spark):
    rng = random.Random(11)
    rows = []
    for run in range(300):
        pipe = rng.choice([1, 1, 1, 2, 3])
        start = BASE + dt.timedelta(minutes=rng.randint(0, 5000))
        end = None if rng.random() < 0.03 else start + dt.timedelta(minutes=rng.choice([0, 1, 5, 30, 200, 2000, 600_000]))
        rows.append((run, pipe, start if rng.random() > 0.02 else None, end))
    df = spark.createDataFrame(rows, "run_id bigint, pipeline_id bigint, started_at timestamp, finished_at timestamp")
    far = dt.datetime(9999, 1, 1)
    expected = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and a[2] and b[2]:
                ea, eb = a[3] or far, b[3] or far
                if a[2] < eb and b[2] < ea:
                    expected.add((a[1], a[0], b[0]))
    got = [tuple(r) for r in flg.overlapping_runs(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_latest_flow_state_breaks_ties_by_state_order(spark):
    t1, t2 = BASE, BASE + dt.timedelta(seconds=1)
    rows = [
        (1, "a", "RUNNING", t1), (1, "a", "COMPLETED", t2), (1, "a", "FAILED", t2), (1, "a", "FAILED", t2),
        (1, "b", "QUEUED", t2), (1, "b", "RUNNING", t1), (2, "a", "SKIPPED", t1),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, dataset string, state string, logged_at timestamp")
    got = {(r[0], r[1]): r[2] for r in flg.latest_flow_state(df).collect()}
    assert got == {(1, "a"): "FAILED", (1, "b"): "QUEUED", (2, "a"): "SKIPPED"}
    runs = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "run_id bigint, pipeline_id bigint")
    outcomes = {r["run_id"]: r["outcome"] for r in flg.run_outcomes(runs, df).collect()}
    assert outcomes == {1: "failed", 2: "incomplete", 3: "no_flows"}
    durations = {(r[0], r[1]): (r["duration_ms"], r["final_state"]) for r in flg.flow_durations(df).collect()}
    assert durations == {(1, "a"): (1000, "FAILED")}


def test_rollup_levels_add_up(spark):
    rows = [(1, "a", 1.0, BASE), (2, "b", 2.0, BASE), (3, "a", 3.0, BASE + dt.timedelta(days=1)), (4, "a", 4.0, None)]
    df = spark.createDataFrame(rows, "id bigint, event_type string, amount double, event_ts timestamp")
    out = rep.summary_rollup(df).collect()
    levels = {}
    for r in out:
        levels.setdefault(r["level"], []).append(r)
    assert len(levels["all"]) == 1 and levels["all"][0]["event_count"] == 4
    assert sum(r["event_count"] for r in levels["date"]) == 4
    assert len(levels["date"]) == 3 and len(levels["type"]) == 4


def test_quantiles_within_rank_bound(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(0, 100), 2) for _ in range(5000)] + [float("nan"), float("inf")]
    df = spark.createDataFrame([("t", v) for v in values], "event_type string, amount double")
    r = rep.amount_quantiles(df).first()
    finite = sorted(v for v in values if v == v and v != float("inf"))
    n = len(finite)
    for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        target = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(finite) if v == got]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_stratified_sample_is_reproducible_and_bounded(spark, scratch_dir):
    rows = [(i // 2, "a" if i % 3 else "b", 1.0) for i in range(60_000)]
    spark.createDataFrame(rows, "id bigint, event_type string, amount double").repartition(3).write.parquet(f"{scratch_dir}/rows")
    samples = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            stored = spark.read.parquet(f"{scratch_dir}/rows").select("*", "_metadata.file_name", "_metadata.row_index")
            samples.append(_sorted(rep.stratified_sample(stored, ["file_name", "row_index"], fraction=0.01, seed=3)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1]
    for kind, n in (("a", 40_000), ("b", 20_000)):
        assert abs(sum(r[1] == kind for r in samples[0]) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 3
    ids = [r[0] for r in samples[0]]
    assert len(set(ids)) > 0.9 * len(ids)  # the two rows of an id are drawn independently


def test_incremental_summary_counts_rows_that_arrive_later(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    schema = "event_type string, amount double, ingested_at timestamp"
    first = [("view", 1.0, at(1, 1)), ("view", 2.5, at(2, 1)), (None, 1.0, at(2, 2))]
    later = [*first, ("view", 4.0, at(2, 9)), ("click", -1.0, at(3, 1)), ("click", 3.0, at(4, 1))]
    database = unique_name("incremental_case")
    assert inc.fold_new_batches(spark, spark.createDataFrame(first, schema), database) == 2
    assert _sorted(inc.published_summary(spark, database)) == [("view", 2, 3.5)]
    for days in (3, 1):  # the second fold repeats the last day and changes nothing
        assert inc.fold_new_batches(spark, spark.createDataFrame(later, schema), database) == days
        assert _sorted(inc.published_summary(spark, database)) == [("click", 1, 3.0), ("view", 3, 7.5)]
    drop_database(spark, database)


def test_daily_users_and_late_report(spark):
    late = BASE + dt.timedelta(hours=2)
    rows = [
        (1, "view", 1.0, BASE, 7, BASE), (2, "view", 1.0, BASE, 7, late), (3, "click", 1.0, BASE, 8, BASE),
        (4, "purchase", 1.0, BASE, None, BASE), (5, "signup", 1.0, BASE + dt.timedelta(days=1), 9, BASE + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, event_type string, amount double, event_ts timestamp, user_id bigint, ingested_at timestamp")
    users = {r[0]: tuple(r[1:]) for r in rep.daily_users_by_type(df).collect()}
    assert users == {BASE.date(): (1, 1, 0), (BASE + dt.timedelta(days=1)).date(): (0, 0, 0)}
    lateness = {r[0]: tuple(r[1:]) for r in rep.late_event_report(df).collect()}
    assert lateness[BASE.date()] == (4, 1, 7200)


def test_conversion_funnel(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [
        (1, "view", 1.0, at(1, 1)), (1, "click", 1.0, at(1, 2)), (1, "purchase", 1.0, at(2, 1)), (1, "purchase", 1.0, at(2, 1)),
        (2, "view", 1.0, at(1, 5)), (2, "click", 1.0, at(1, 5)), (2, "purchase", 1.0, at(1, 6)),  # the click is not later
        (3, "view", 1.0, at(2, 1)), (3, "purchase", 1.0, at(2, 2)), (3, "click", 1.0, at(2, 3)),
        (4, "view", 0.0, at(2, 1)), (5, "click", 1.0, at(2, 1)), (None, "view", 1.0, at(3, 1)), (6, "view", 1.0, None),
    ]
    feed = spark.createDataFrame(rows, "user_id bigint, event_type string, amount double, event_ts timestamp")
    days = [(str(r[0]), *r[1:]) for r in rep.conversion_funnel(feed).orderBy("first_view_date").collect()]
    assert days == [("2024-01-01", 2, 1, 1), ("2024-01-02", 1, 1, 0)]


def test_purchases_count_for_the_page_viewed_last(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1, hour, minute)
    rows = [
        (1, "view", None, at(1), '{"page": "/a"}'), (1, "view", None, at(1), '{"page": "/b"}'), (1, "purchase", 2.0, at(1), None),
        (1, "purchase", 3.0, at(9), '{"page": "/own"}'), (1, "view", 1.0, at(9, 1), '{"page": "/late"}'),
        (2, "view", 1.0, at(2), '{"page": "/x"} more'), (2, "view", 1.0, at(2), '{"page": 5}'), (2, "view", 1.0, at(2), '["page"]'),
        (2, "view", 1.0, at(2), "{"), (2, "purchase", 4.0, at(3), None), (2, "view", 1.0, at(4), '{"page": "/\\u00e9"}'),
        (2, "purchase", 5.0, at(4, 30), None), (2, "purchase", 5.0, at(4, 30), None), (2, "purchase", float("inf"), at(5), None),
        (None, "purchase", 6.0, at(1), None), (1, "purchase", 7.0, None, None), (1, "purchase", 0.0, at(2), None),
    ]
    feed = spark.createDataFrame(rows, "user_id bigint, event_type string, amount double, event_ts timestamp, props string")
    expected = {"/b": (2, 5.0), "/\u00e9": (2, 10.0), None: (3, 17.0)}
    for chunk in (60, 3600, 86_400):
        assert {r[0]: (r[1], r[2]) for r in rep.purchase_attribution(feed, chunk).collect()} == expected
