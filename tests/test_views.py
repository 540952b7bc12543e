import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators import medallion as med
from strata.plans import medallion as flow
from strata.plans import tables as tbl
from strata.plans import upserts as ups
from strata.plans import views as vw
from strata.sources.generator import generate_fixed_events


def _db(scratch_dir, tag):
    name = f"t_{tag}_{uuid.uuid4().hex[:8]}"
    return name, f"{scratch_dir}/{name}.db"


def _fixed_source(ctx):
    return generate_fixed_events(ctx.spark, n=ctx.params.get("n", 10_000))


def _rows(spark, db, table):
    return sorted(tuple(r) for r in spark.table(tbl.qualified(db, table)).collect())


def test_refresh_orders_by_reads_whatever_the_declaration(spark, scratch_dir):
    results = []
    for reverse in (False, True):
        db, loc = _db(scratch_dir, "order")
        report = vw.refresh(spark, flow.events_pipeline(_fixed_source, database=db, location=loc, reverse=reverse))
        assert {d: s for d, s, _ in report} == {flow.BRONZE: "COMPLETED", flow.SILVER: "COMPLETED", flow.GOLD: "COMPLETED"}
        assert {d: n for d, _, n in report} == {flow.BRONZE: 10_000, flow.SILVER: 9_999, flow.GOLD: 3}
        assert tbl.table_comment(spark, db, flow.GOLD) == med.GOLD_COMMENT
        assert tbl.table_comment(spark, db, flow.SILVER) == med.SILVER_COMMENT
        results.append(_rows(spark, db, flow.GOLD))
    assert results[0] == results[1]


def test_stepwise_equals_declarative_and_reruns_replace(spark, scratch_dir):
    db, loc = _db(scratch_dir, "step")
    flow.run_stepwise(spark, generate_fixed_events(spark), db, loc)
    flow.run_stepwise(spark, generate_fixed_events(spark), db, loc)
    assert spark.table(tbl.qualified(db, flow.BRONZE)).count() == 10_000
    db2, loc2 = _db(scratch_dir, "decl")
    vw.refresh(spark, flow.events_pipeline(_fixed_source, database=db2, location=loc2))
    assert _rows(spark, db, flow.GOLD) == _rows(spark, db2, flow.GOLD)


def test_gate_names_missing_input_and_touches_nothing(spark, scratch_dir):
    db, loc = _db(scratch_dir, "gate")
    broken = vw.Pipeline(
        "broken", db, [vw.View("doomed_summary", lambda ctx: ctx.read("upstream_that_nobody_wrote").groupBy("event_type").count())], location=loc
    )
    with pytest.raises(vw.ValidationFailed) as err:
        vw.refresh(spark, broken)
    assert err.value.problems == [("doomed_summary", "missing_input", "upstream_that_nobody_wrote")]
    assert not spark.catalog.databaseExists(db)


def test_gate_reports_unknown_column_cycle_and_downstream(spark, scratch_dir):
    db, loc = _db(scratch_dir, "bad")
    views = [
        vw.View("raw_events", _fixed_source),
        vw.View("clean_events", lambda ctx: ctx.read("raw_events").select("id", "no_such_column")),
        vw.View("events_summary", lambda ctx: med.events_summary(ctx.read("clean_events"))),
        vw.View("a", lambda ctx: ctx.read("b")),
        vw.View("b", lambda ctx: ctx.read("a")),
    ]
    problems = {v: (p, s) for v, p, s in vw.validate(spark, vw.Pipeline("bad", db, views, location=loc))}
    assert problems["clean_events"] == ("unknown_column", "no_such_column")
    assert problems["events_summary"] == ("upstream_invalid", "clean_events")
    assert problems["a"][0] == "cycle" and problems["b"][0] == "cycle"
    assert "raw_events" not in problems


def test_failure_marks_downstream_skipped_and_keeps_old_tables(spark, scratch_dir):
    db, loc = _db(scratch_dir, "fail")
    good = flow.events_pipeline(_fixed_source, database=db, location=loc)
    vw.refresh(spark, good)
    before = _rows(spark, db, flow.GOLD)

    def exploding(ctx):
        return med.clean_events(ctx.read(flow.BRONZE)).withColumn("amount", F.raise_error(F.lit("boom")).cast("double"))

    failing = vw.Pipeline(
        "events", db, [good.views[0], vw.View(flow.SILVER, exploding, med.SILVER_COMMENT), good.views[2]], location=loc
    )
    with pytest.raises(vw.RefreshFailed) as err:
        vw.refresh(spark, failing, params={"n": 500})
    assert {d: s for d, s, _ in err.value.report} == {flow.BRONZE: "COMPLETED", flow.SILVER: "FAILED", flow.GOLD: "SKIPPED"}
    assert spark.table(tbl.qualified(db, flow.SILVER)).count() == 9_999
    assert _rows(spark, db, flow.GOLD) == before
    vw.refresh(spark, good)
    assert _rows(spark, db, flow.GOLD) == before


def test_selection_rules(spark, scratch_dir):
    db, loc = _db(scratch_dir, "sel")
    pipeline = flow.events_pipeline(_fixed_source, database=db, location=loc)
    with pytest.raises(ValueError):
        vw.refresh(spark, pipeline, selection=[flow.GOLD], full_refresh=True)
    with pytest.raises(ValueError):
        vw.refresh(spark, pipeline, selection=["nope"])
    assert not spark.catalog.databaseExists(db)
    vw.refresh(spark, pipeline, params={"n": 300})
    gold_before = _rows(spark, db, flow.GOLD)
    vw.refresh(spark, pipeline, selection=[flow.BRONZE], params={"n": 600})
    assert spark.table(tbl.qualified(db, flow.BRONZE)).count() == 600
    assert spark.table(tbl.qualified(db, flow.SILVER)).count() == 299
    vw.refresh(spark, pipeline, selection=[flow.SILVER])
    assert spark.table(tbl.qualified(db, flow.SILVER)).count() == 599
    assert _rows(spark, db, flow.GOLD) == gold_before


def test_settings_apply_during_refresh_and_are_restored(spark, scratch_dir):
    db, loc = _db(scratch_dir, "conf")
    seen = {}

    def source(ctx):
        seen["partitions"] = ctx.spark.conf.get("spark.sql.shuffle.partitions")
        seen["param"] = ctx.params.get("label")
        return generate_fixed_events(ctx.spark, n=100)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    pipeline = flow.events_pipeline(source, database=db, location=loc, settings={"spark.sql.shuffle.partitions": "3"})
    vw.refresh(spark, pipeline, params={"label": "x"})
    assert seen == {"partitions": "3", "param": "x"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

    def broken(ctx):
        raise RuntimeError("source down")

    with pytest.raises(vw.RefreshFailed):
        vw.refresh(spark, flow.events_pipeline(broken, database=db, location=loc, settings={"spark.sql.shuffle.partitions": "3"}), gate=False)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_schema_change_replaces_stored_schema(spark, scratch_dir):
    db, loc = _db(scratch_dir, "schema")
    vw.refresh(spark, flow.events_pipeline(_fixed_source, database=db, location=loc))
    assert spark.table(tbl.qualified(db, flow.GOLD)).columns == ["event_type", "event_count", "total_amount"]
    vw.refresh(spark, flow.events_pipeline(_fixed_source, database=db, location=loc, with_average=True))
    assert spark.table(tbl.qualified(db, flow.GOLD)).columns == ["event_type", "event_count", "total_amount", "avg_amount"]


def test_failed_overwrite_keeps_table_and_retry_works(spark, scratch_dir):
    db, loc = _db(scratch_dir, "ow")
    tbl.create_database(spark, db, loc)
    df = generate_fixed_events(spark, n=50)
    tbl.overwrite_table(spark, df, db, "t", "c")
    tbl.overwrite_table(spark, df, db, "t", "c")
    with pytest.raises(Exception):
        tbl.overwrite_table(spark, df.withColumn("x", F.raise_error(F.lit("stop"))), db, "t", "c")
    assert spark.table(tbl.qualified(db, "t")).count() == 50
    assert tbl.database_state(spark, db) == (db.lower(), True, 1)
    tbl.overwrite_table(spark, df.select("id"), db, "t", "c")
    assert spark.table(tbl.qualified(db, "t")).columns == ["id"]
    assert tbl.table_comment(spark, db, "t") == "c"


def test_reattach_and_refresh_after_restart(spark, scratch_dir):
    db, loc = _db(scratch_dir, "stored")
    pipeline = flow.events_pipeline(_fixed_source, database=db, location=loc)
    vw.refresh(spark, pipeline)
    paths = {t: tbl.table_location(spark, db, t) for t in (flow.BRONZE, flow.SILVER, flow.GOLD)}
    fresh = f"restored_{uuid.uuid4().hex[:8]}"
    tbl.create_database(spark, fresh, loc)
    for t, p in paths.items():
        tbl.reattach_table(spark, fresh, t, p)
    assert spark.table(tbl.qualified(fresh, flow.BRONZE)).count() == 10_000
    vw.refresh(spark, flow.events_pipeline(_fixed_source, database=fresh, location=loc), params={"n": 200})
    assert spark.table(tbl.qualified(fresh, flow.BRONZE)).count() == 200


def test_database_create_and_drop_are_repeatable(spark, scratch_dir):
    db, loc = _db(scratch_dir, "dbs")
    tbl.create_database(spark, db, loc)
    tbl.create_database(spark, db, loc)
    assert tbl.database_state(spark, db) == (db, True, 0)
    assert db in [r["namespace"] for r in tbl.list_databases(spark).collect()]
    flow.run_stepwise(spark, generate_fixed_events(spark, n=10), db, loc)
    assert tbl.database_state(spark, db) == (db, True, 3)
    tbl.drop_database(spark, db)
    tbl.drop_database(spark, db)
    assert tbl.database_state(spark, db) == (db, False, 0)


@pytest.mark.parametrize("step", ["_publish", "_versions"])
def test_a_crash_at_any_point_leaves_a_readable_table(spark, monkeypatch, step):
    database = tbl.unique_name("crash_case")
    tbl.create_database(spark, database)
    tbl.overwrite_table(spark, spark.range(3), database, "t", "old")

    def crash(*args):
        raise RuntimeError("lost the process")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tbl, step, crash)
        tbl.overwrite_table(spark, spark.range(5).withColumn("x", F.lit(1)), database, "t", "new")
    switched = step == "_versions"
    assert spark.table(f"{database}.t").count() == (5 if switched else 3)
    assert spark.table(f"{database}.t").columns == (["id", "x"] if switched else ["id"])
    assert tbl.table_comment(spark, database, "t") == ("new" if switched else "old")
    tbl.overwrite_table(spark, spark.range(7), database, "t")
    assert spark.table(f"{database}.t").count() == 7 and tbl.table_comment(spark, database, "t") is None
    assert len(spark.catalog.listTables(database)) == 2  # the table and its current version
    tbl.drop_database(spark, database)


def test_a_registered_table_lost_during_its_first_overwrite_comes_back(spark, scratch_dir, monkeypatch):
    database = tbl.unique_name("adopt_case")
    spark.range(4).selectExpr("id", "id % 2 as part").write.partitionBy("part").parquet(f"{scratch_dir}/t")
    tbl.reattach_table(spark, database, "t", f"{scratch_dir}/t")
    assert spark.table(f"{database}.t").where("part = 1").count() == 2
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tbl, "_publish", lambda *args: 1 / 0)
        tbl.overwrite_table(spark, spark.range(5), database, "t")
    tbl.restore_table(spark, database, "t")
    assert spark.table(f"{database}.t").count() == 4
    tbl.overwrite_table(spark, spark.range(5), database, "t")
    assert spark.table(f"{database}.t").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 4


def test_merges_replace_only_the_slices_they_touch(spark):
    database = tbl.unique_name("merge_case")
    rows = lambda ids, value: spark.createDataFrame([(i, value) for i in ids], "id bigint, value int")

    def newest(stored, changes):
        return stored.join(changes, "id", "left_anti").unionByName(changes)

    def merge(ids, value):
        return ups.merge_rows(rows(ids, value), database, "t", "id", newest, slice_ids=10)

    assert merge([], 0) == []
    assert merge([-3, *range(5, 40)], 1) == [-1, 0, 1, 2, 3]
    before = set(spark.table(f"{database}.t").inputFiles())
    assert merge([12, 55], 2) == merge([12, 55], 2) == [1, 5]
    after = set(spark.table(f"{database}.t").inputFiles())
    assert len(before - after) == 1 and len(after - before) == 2
    found = {r["id"]: r["value"] for r in ups.read_sliced(spark, database, "t").collect()}
    assert found == {i: 1 for i in [-3, *range(5, 40)]} | {12: 2, 55: 2}
    tbl.drop_database(spark, database)
