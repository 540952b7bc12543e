"""Upkeep of stored tables: merging files, loading days again, erasing events."""

import datetime as dt
import glob
import os

import pytest

from strata.operators.medallion import clean_events, events_summary
from strata.plans import backfill as bkf
from strata.plans import compaction as cmp
from strata.plans import erasure as ers
from strata.plans import medallion as flow
from strata.plans import tables as tbl

FEED = "id bigint, event_type string, amount double, event_ts timestamp, ingested_at timestamp"
BASE = dt.datetime(2024, 1, 1)


@pytest.fixture()
def database(spark, scratch_dir):
    name = tbl.unique_name("care")
    tbl.create_database(spark, name, f"{scratch_dir}/{name}.db")
    yield name
    tbl.drop_database(spark, name)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_compaction_keeps_rows_and_bounds_files(spark, database):
    expected = []
    for day in range(12):
        rows = spark.range(day * 2000, (day + 1) * 2000).selectExpr("id", "sha2(string(id), 256) as text")
        cmp.append_rows(rows.repartition(2), database, "events")
        expected += _sorted(rows)
    target = 300_000
    before = cmp.file_state(spark, database, "events", target).first()
    assert before["file_count"] == before["small_files"] == 24
    assert cmp.compact_table(spark, database, "events", target, order_by=("id",)) > 0
    after = cmp.file_state(spark, database, "events", target).first()
    assert 1 < after["file_count"] < 10 and after["small_files"] <= 1 and after["largest_bytes"] <= 2 * target
    stored = spark.table(tbl.qualified(database, "events"))
    assert _sorted(stored) == sorted(expected, key=str)
    assert cmp.compact_table(spark, database, "events", target) == 0  # nothing left to merge
    cmp.append_rows(spark.createDataFrame([(-1, "late")], "id bigint, text string"), database, "events")
    assert spark.table(tbl.qualified(database, "events")).count() == 24_001


def _rows(spark, *rows):
    at = lambda days: None if days is None else BASE + dt.timedelta(days=days)
    return spark.createDataFrame([(i, t, a, at(event), at(arrived)) for i, t, a, event, arrived in rows], FEED)


def _files(spark, database, table):
    return set(spark.table(tbl.qualified(database, table)).inputFiles())


def test_reload_corrects_only_what_it_touches(spark, database):
    kept = [(1, "a", 1.0, 0, 0), (2, "a", 2.0, 1, 1), (3, "b", 4.0, 1, 1), (4, "a", 8.0, None, 2), (5, "a", 1.0, 3, 3)]
    missing = [(6, "a", 16.0, 0, 1), (6, "a", 16.0, 0, 1), (7, "new", 1.0, 1, 1), (8, "b", -1.0, 1, 1), (9, "a", 0.5, None, 1)]
    bkf.load_days(_rows(spark, *kept), database)
    assert not any(r["corrected"] for r in bkf.daily_figures(spark, database).collect())
    bronze, summary = _files(spark, database, bkf.BRONZE), _files(spark, database, bkf.SUMMARY)
    second, whole = (BASE + dt.timedelta(1)).date(), _rows(spark, *kept, *missing)
    for repeated in (False, True):
        written = bkf.load_days(whole, database, second, second, correction=True)
        assert len(written[0]) == 1 and len(written[1]) == (0 if repeated else 3)
        day = [(BASE + dt.timedelta(n)).date() for n in range(4)]
        assert _sorted(bkf.daily_figures(spark, database)) == sorted([
            (day[0], "a", 3, 33.0, True), (day[1], "a", 1, 2.0, False), (day[1], "b", 1, 4.0, False),
            (day[1], "new", 1, 1.0, True), (None, "a", 2, 8.5, True), (day[3], "a", 1, 1.0, False),
        ], key=str)
        assert spark.table(tbl.qualified(database, bkf.BRONZE)).count() == len(kept) + len(missing)
        assert len(bronze & _files(spark, database, bkf.BRONZE)) == 3
        assert len(summary & _files(spark, database, bkf.SUMMARY)) == 1
    # rows that the source has withdrawn leave the summary too
    bkf.load_days(_rows(spark, (3, "b", 4.0, 1, 1)), database, second, second, correction=True)
    left = {(r["event_date"], r["event_type"]): r["event_count"] for r in bkf.daily_figures(spark, database).collect()}
    assert left == {(day[0], "a"): 1, (day[1], "b"): 1, (None, "a"): 1, (day[3], "a"): 1}


def test_reload_after_a_crash_between_summary_and_bronze(spark, database, monkeypatch):
    bkf.load_days(_rows(spark, (1, "a", 1.0, 0, 0)), database)
    whole, merge = _rows(spark, (1, "a", 1.0, 0, 0), (2, "a", 2.0, 0, 0)), bkf.merge_rows

    def crash(changes, name, table, *args, **options):
        if table == bkf.BRONZE:
            raise RuntimeError("lost")
        return merge(changes, name, table, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(bkf, "merge_rows", crash)
        with pytest.raises(RuntimeError):
            bkf.load_days(whole, database, correction=True)
    for _ in range(2):
        bkf.load_days(whole, database, correction=True)
        assert _sorted(bkf.daily_figures(spark, database)) == [(BASE.date(), "a", 2, 3.0, True)]


def test_erased_events_leave_all_layers_and_files(spark, database):
    schema = "id bigint, event_type string, amount double, event_ts timestamp, user_id bigint"
    feed = spark.createDataFrame(
        [(1, "a", 1.0, BASE, 7), (1, "a", 2.0, BASE, 8), (2, "a", 4.0, BASE, 8), (3, "only", 1.0, BASE, 7), (4, "a", -1.0, BASE, 7), (None, "a", 8.0, BASE, None)],
        schema,
    )
    flow.run_stepwise(spark, feed.drop("user_id"), database, None)
    for erased in ((2, 1), (0,)):
        report = {r[0]: tuple(r)[1:] for r in ers.erase_events(spark, ers.events_of_users(feed, [7]), database).collect()}
        assert report["a"] == (erased[0], 2, 12.0)
        assert len(erased) == 1 or report["only"] == (1, 0, None)
    silver = spark.table(tbl.qualified(database, flow.SILVER))
    assert _sorted(events_summary(clean_events(silver))) == _sorted(spark.table(tbl.qualified(database, flow.GOLD)))
    assert ers.erase_events(spark, ers.events_of_users(feed, [99]), database).collect()[0]["erased_count"] == 0
    folder = os.path.dirname(tbl.table_location(spark, database, flow.SILVER).removeprefix("file:"))
    files = [f for f in glob.glob(f"{folder}/*bronze*/*.parquet") + glob.glob(f"{folder}/*/*.parquet")]
    ids = {r["id"] for f in files for r in spark.read.parquet(f).collect() if "id" in r}
    assert ids == {2, None}
