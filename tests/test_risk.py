import datetime as dt
import random

from strata.operators.risk import failure_history, failure_risk, later_accuracy
from strata.sources.tables import read_table

RUNS = (
    "run_id bigint, pipeline_id bigint, command string, trigger_kind string, full_refresh boolean, selection array<string>,"
    " started_at timestamp, finished_at timestamp, status string"
)
CONDITIONS = "run_id bigint, checked_at timestamp, workers_ready int, free_disk_gb double, input_bytes bigint, edited_views int"
START = dt.datetime(2024, 1, 1)


def test_later_failures_rank_above_later_successes(spark):
    """Made-up runs that fail when little disk meets much input."""
    draw = random.Random(2)
    runs, conditions = [], []
    for i in range(900):
        at = START + dt.timedelta(hours=i)
        disk, size = draw.choice([2.0, 50.0, -1.0]), draw.choice([10, 10**9])
        failed = 0 < disk < 10 and size > 100 and draw.random() < 0.9
        runs.append((i, i % 4, "run", "schedule", False, [], at, at + dt.timedelta(minutes=5), " failed" if failed else "COMPLETED"))
        conditions += [(i, at, 3, disk, size, None), (i, at - dt.timedelta(minutes=9), 3, 99.0, 1, 1)]
    runs += [(900, 9, None, None, None, None, START + dt.timedelta(days=60), None, None), (901, 1, "run", None, None, None, None, None, "FAILED")]
    views = spark.createDataFrame([(1, "a"), (1, "b")], "pipeline_id bigint, view_name string")
    scored = failure_risk(spark.createDataFrame(runs, RUNS), spark.createDataFrame(conditions, CONDITIONS), views)
    assert later_accuracy(scored) > 0.9
    rows = scored.collect()
    assert len(rows) == 901 and all(0 <= r["risk"] <= 1 for r in rows)
    assert max(r["started_at"] for r in rows if r["learned"]) < min(r["started_at"] for r in rows if not r["learned"] and r["failed"] is not None)


def test_history_counts_only_earlier_days(spark):
    day = lambda n, hour=0: START + dt.timedelta(days=n, hours=hour)
    rows = [(1, day(0), day(0, 1), 1.0), (1, day(0), day(2), 1.0), (1, day(1), day(1, 1), 0.0), (1, day(3), None, None)]
    runs = spark.createDataFrame(rows, "pipeline_id int, started_at timestamp, finished_at timestamp, failed double")
    found = {r["day"].day: (r["runs_known"], r["failures"]) for r in failure_history(runs).collect()}
    assert found == {1: (0, 0), 2: (1, 1), 3: (2, 1), 4: (3, 2)}


def test_risk_of_few_or_no_runs(spark, sf001):
    runs, conditions, views = (read_table(spark, sf001, t) for t in ("refresh_runs", "run_conditions", "pipeline_views"))
    assert failure_risk(runs.limit(0), conditions, views).count() == 0
    assert {r["risk"] for r in failure_risk(runs.where("status = 'COMPLETED'"), conditions, views).collect()} == {0.0}
