import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.functions.landing import DEFAULT_PREFIX, LINE_BLANK, LINE_INVALID, LINE_VALID, parse_lines
from strata.operators import landing as lnd
from strata.plans import arrival as arr
from strata.plans import medallion as flow
from strata.plans import tables as tbl
from strata.plans import views as vw
from strata.sources.generator import generate_fixed_events

# Made-up landed lines covering every way a line can fail to load.
LINES = [
    ('{"id": 1, "event_type": "click", "amount": 5.5, "event_ts": "2024-01-10T14:15:01Z"}', LINE_VALID),
    ('\ufeff{"id": 2, "event_type": "view", "amount": 3, "event_ts": "2024-01-10 14:15:01.25"}', LINE_VALID),
    ('  {"id": 3, "amount": null, "extra": {"a": 1}}  ', LINE_VALID),
    ('{"id": 4, "event_type": null, "event_ts": null}', LINE_VALID),
    ('{"id": "5", "event_type": "view", "amount": 1.0}', LINE_INVALID),
    ('{"id": 6, "event_type": "view", "amount": "1.0"}', LINE_INVALID),
    ('{"id": 7, "event_type": "view", "event_ts": 1704151424974}', LINE_INVALID),
    ('{"id": 8, "event_type": 3}', LINE_INVALID),
    ('{"id": 1.5}', LINE_INVALID),
    ('{"id": 99999999999999999999}', LINE_INVALID),
    ('[{"id": 9}]', LINE_INVALID),
    ('{"id": 10, "event_type": "vi', LINE_INVALID),
    ('# Notes', LINE_INVALID),
    ('{"event_type": "view"}', LINE_INVALID),
    ('{"id": 11, "event_ts": "2024-02-30T00:00:00Z"}', LINE_INVALID),
    ('   ', LINE_BLANK),
    ('\ufeff', LINE_BLANK),
]


def test_line_classification(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(LINES)], "line_no int, body string")
    got = {r["line_no"]: r for r in parse_lines(df).collect()}
    for i, (_, kind) in enumerate(LINES):
        assert got[i]["line_kind"] == kind, LINES[i][0]
    assert got[0]["id"] == 1 and got[0]["amount"] == 5.5 and got[0]["event_type"] == "click"
    assert got[0]["event_ts"] == dt.datetime(2024, 1, 10, 14, 15, 1)
    assert got[1]["amount"] == 3.0 and got[1]["event_ts"] == dt.datetime(2024, 1, 10, 14, 15, 1, 250000)
    assert got[2]["event_type"] is None and got[2]["amount"] is None
    assert got[4]["id"] is None


PREFIX = "s3a://landing-zone-example/incoming/"
T0 = dt.datetime(2024, 1, 1)


def test_marker_rules_and_versions(spark):
    rows = [
        (PREFIX + "a.json", T0, 10),
        (PREFIX + "a.json", T0, 10),
        (PREFIX + "a.json", T0 + dt.timedelta(hours=1), 12),
        (PREFIX + "retry/x/b.json", T0, 5),
        (PREFIX + "c.JSON", T0, 5),
        (PREFIX + "d.json.tmp", T0, 5),
        (PREFIX + "_e.json", T0, 5),
        (PREFIX + ".f.json", T0, 5),
        (PREFIX + "g.json", T0, 0),
        ("s3a://landing-zone-example/archive/h.json", T0, 5),
        (PREFIX + "note.txt", T0, 5),
    ]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")
    found = sorted((r["path"].split("/")[-1], r["length"]) for r in lnd.marker_versions(listing).collect())
    assert found == [("a.json", 10), ("a.json", 12), ("b.json", 5)]
    ledger = spark.createDataFrame([(PREFIX + "a.json", T0, 10, T0, 1)], arr.LEDGER_SCHEMA)
    pending = sorted(r["length"] for r in lnd.pending_versions(listing, ledger).collect())
    assert pending == [5, 12]


def _land(folder, name, text, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    stamp = when.timestamp()
    os.utime(path, (stamp, stamp))


def test_refresh_on_arrival_sequence(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "incoming")
    db = f"arrival_{uuid.uuid4().hex[:8]}"
    loc = os.path.join(scratch_dir, db + ".db")
    tbl.create_database(spark, db, loc)
    arr.create_ledger(spark, db, "consumed_files")
    writes = []

    def source(ctx):
        writes.append(1)
        return generate_fixed_events(ctx.spark, n=30)

    good = flow.events_pipeline(source, database=db, location=loc)

    def check(pipeline=good):
        return arr.refresh_on_arrival(
            spark, pipeline, lnd.scan_landing_dir(spark, landing, ".json"), db, "consumed_files", prefix=f"file:{landing}/"
        )

    assert check() == (0, False)
    os.makedirs(landing)
    _land(landing, "note.txt", "hello", T0)
    assert check() == (0, False)
    _land(landing, "a.json", "Drop any file here to start a run.", T0)
    _land(landing, "sub/b.json", '{"id": 1}', T0)
    assert check() == (2, True)
    assert check() == (0, False)
    _land(landing, "a.json", "again", T0 + dt.timedelta(hours=1))
    assert check() == (1, True)
    _land(landing, "c.json", "more", T0 + dt.timedelta(hours=2))

    def broken(ctx):
        raise RuntimeError("view broken")

    ledger_before = spark.table(tbl.qualified(db, "consumed_files")).count()
    with pytest.raises((vw.RefreshFailed, vw.ValidationFailed)):
        check(flow.events_pipeline(broken, database=db, location=loc))
    assert spark.table(tbl.qualified(db, "consumed_files")).count() == ledger_before
    assert check() == (1, True)
    _land(landing, "d.json", "", T0 + dt.timedelta(hours=3))
    assert check() == (0, False)
    # three refreshes, each building the source view once to validate and once to write
    assert len(writes) == 6


def test_ledger_compaction(spark):
    rows = [
        (PREFIX + "a.json", T0, 1, T0 + dt.timedelta(minutes=5), 9),
        (PREFIX + "a.json", T0, 1, T0 + dt.timedelta(minutes=5), 7),
        (PREFIX + "a.json", T0, 1, T0 + dt.timedelta(minutes=9), 1),
        (None, T0, 1, T0, 1),
    ]
    ledger = spark.createDataFrame(rows, arr.LEDGER_SCHEMA)
    out = [tuple(r) for r in lnd.compact_ledger(ledger).collect()]
    assert out == [(PREFIX + "a.json", T0, 1, T0 + dt.timedelta(minutes=5), 7)]


def test_file_quality_counts_add_up(spark):
    df = spark.createDataFrame([("p", T0, i, b) for i, (b, _) in enumerate(LINES)], "path string, modification_time timestamp, line_no int, body string")
    q = lnd.landed_file_quality(lnd.classify_lines(df)).first()
    assert (q["total_lines"], q["valid_lines"], q["blank_lines"]) == (len(LINES), 4, 2)
    assert q["valid_lines"] + q["invalid_lines"] + q["blank_lines"] == q["total_lines"]
    assert lnd.landed_bronze(lnd.classify_lines(df)).count() == 4
    assert lnd.landed_rejects(lnd.classify_lines(df)).where(F.col("line_no") == 4).count() == 1


def test_text_after_the_object_is_invalid(spark):
    bodies = ['{"id":1}', ' {"id":1} ', '{"id":1} garbage', '{"id":1}{"id":2}', '{"id":1}]', '{"id":1},{"id":2}', '{"id":1},"x"', "", "[]"]
    rows = parse_lines(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")).orderBy("n")
    assert [r["line_kind"] for r in rows.collect()] == ["valid"] * 2 + ["invalid"] * 5 + ["blank", "invalid"]
    plan = rows.where("line_kind = 'valid'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.lower().count("parsejson") <= 1


def test_folder_scan_against_a_listing(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    assert lnd.folder_files(spark, folder).count() == 0  # nothing has landed yet
    inside = f"{DEFAULT_PREFIX}2024/a b+c%20.json"
    names = [inside, f"{DEFAULT_PREFIX}only here.json", f"{DEFAULT_PREFIX}_hidden.json", f"{DEFAULT_PREFIX}note.txt", "s3a://elsewhere/x.json"]
    rows = spark.createDataFrame([(name, "{}") for name in names] + [(inside, "more")], "landed_path string, body string")
    rows.coalesce(1).write.partitionBy("landed_path").text(folder)
    t = dt.datetime(2024, 1, 1)
    listed = [(inside, t, 9), (inside, t, 9), (f"{DEFAULT_PREFIX}gone.json", t, 5), (f"{DEFAULT_PREFIX}empty.json", t, 0)]
    listing = spark.createDataFrame(listed, "path string, modification_time timestamp, length bigint")
    found = {tuple(row) for row in lnd.compare_with_listing(lnd.folder_files(spark, folder), listing).collect()}
    assert found == {(inside, True, True, 8), (names[1], True, False, 3), (f"{DEFAULT_PREFIX}gone.json", False, True, None)}


def test_folder_scan_lists_plain_files_at_any_depth(spark, scratch_dir):
    spark.createDataFrame([("x",)], "body string").coalesce(1).write.text(f"{scratch_dir}/in/2024/05")
    files = lnd.folder_files(spark, f"{scratch_dir}/in").collect()
    assert [row["length"] for row in files] == [2] and "/in/2024/05/part-" in files[0]["path"]


def test_folder_scan_takes_no_task_for_each_file(spark, scratch_dir):
    for n in range(60):
        _land(f"{scratch_dir}/in/{n}", f"{n}.json", "{}", dt.datetime(2024, 1, 1))
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sparkContext.setJobGroup(scratch_dir, "folder scan")
    try:
        with vw.Settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            assert lnd.folder_files(spark, f"{scratch_dir}/in").count() == lnd.scan_landing_dir(spark, f"{scratch_dir}/in").count() == 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(scratch_dir) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= most < 60
