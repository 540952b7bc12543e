import datetime as dt
import os
import uuid

from strata.functions.landing import DEFAULT_PREFIX
from strata.operators import flowlog as flg
from strata.operators import medallion as med
from strata.plans import tables as tbl
from strata.plans.upserts import read_sliced
from strata.streaming import feeds as stm

T0 = dt.datetime(2024, 1, 1)
FEED_SCHEMA = "id bigint, event_type string, amount double, event_ts timestamp, user_id bigint, ingested_at timestamp"


def _land(spark, rows, schema_text, folder, name):
    """Write rows to a side folder, then move the Parquet file into the
    stream's folder in one rename, as a file landing would."""
    side = os.path.join(os.path.dirname(folder), f"_side_{name}")
    spark.createDataFrame(rows, schema_text).coalesce(1).write.parquet(side)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(side) if f.endswith(".parquet"))
    os.rename(os.path.join(side, part), os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    def same(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted(tuple(same(v) for v in r) for r in df.collect())


def _feed_batches():
    first = [
        (1, "view", 1.0, T0, 1, T0),
        (1, "view", 1.0, T0, 1, T0),
        (2, "click", -1.0, T0, 1, T0),
        (3, None, 5.0, T0, 2, T0),
        (4, "buy", float("nan"), T0, 2, T0),
    ]
    later = T0 + dt.timedelta(hours=5)
    second = [(1, "view", 9.0, T0, 1, later), (5, "", 2.0, later, 3, later), (6, "buy", 3.0, later, 3, later)]
    return first, second


def test_feed_streams_survive_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    db = f"streams_{uuid.uuid4().hex[:8]}"
    tbl.create_database(spark, db, os.path.join(scratch_dir, db + ".db"))
    checkpoints = os.path.join(scratch_dir, "checkpoints")
    first, second = _feed_batches()
    schema = spark.createDataFrame([], FEED_SCHEMA).schema

    def run_all():
        stream = spark.readStream.format("parquet").schema(schema).load(source)
        stm.clean_events_stream(stream, db, "silver", f"{checkpoints}/silver")
        stm.events_summary_stream(spark.readStream.format("parquet").schema(schema).load(source), db, "gold", f"{checkpoints}/gold")
        stm.stream_dedup_events(spark.readStream.format("parquet").schema(schema).load(source), db, "first", f"{checkpoints}/first")

    _land(spark, first, FEED_SCHEMA, source, "p1")
    run_all()
    run_all()
    _land(spark, second, FEED_SCHEMA, source, "p2")
    run_all()
    run_all()

    whole = spark.createDataFrame(first + second, FEED_SCHEMA)
    bronze = whole.select("id", "event_type", "amount", "event_ts")
    assert _rows(spark.table(tbl.qualified(db, "silver"))) == _rows(med.clean_events(bronze))
    gold = {r[0]: (r[1], r[2]) for r in spark.table(tbl.qualified(db, "gold")).collect()}
    assert gold["view"] == (3, 11.0) and gold[""] == (1, 2.0) and gold["buy"][0] == 2
    firsts = {r["id"]: r["amount"] for r in stm.read_output(spark, db, "first").collect()}
    assert firsts == {1: 1.0, 2: -1.0, 3: 5.0, 4: firsts[4], 5: 2.0, 6: 3.0}


def test_flow_state_stream_equals_batch(spark, scratch_dir):
    source = os.path.join(scratch_dir, "flows")
    db = f"flows_{uuid.uuid4().hex[:8]}"
    tbl.create_database(spark, db, os.path.join(scratch_dir, db + ".db"))
    schema_text = "run_id bigint, dataset string, state string, logged_at timestamp"
    t1 = T0 + dt.timedelta(seconds=1)
    first = [(1, "a", "RUNNING", T0), (1, "b", "QUEUED", T0)]
    second = [(1, "a", "COMPLETED", t1), (1, "a", "FAILED", t1), (1, "b", "RUNNING", T0), (1, "a", "RUNNING", T0)]
    schema = spark.createDataFrame([], schema_text).schema
    for i, rows in enumerate((first, second)):
        _land(spark, rows, schema_text, source, f"p{i}")
        for _ in range(2):
            stm.flow_state_stream(
                spark.readStream.format("parquet").schema(schema).load(source), db, "state", f"{scratch_dir}/cp"
            )
    expected = flg.latest_flow_state(spark.createDataFrame(first + second, schema_text))
    assert _rows(read_sliced(spark, db, "state")) == _rows(expected)


def test_bronze_stream_goes_on_after_the_catalog_is_lost(spark, scratch_dir):
    source, files = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "bronze")
    first, second = _feed_batches()
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    db = f"bronze_{uuid.uuid4().hex[:8]}"

    def load(rows, name):
        _land(spark, rows, FEED_SCHEMA, source, name)
        stream = spark.readStream.format("parquet").schema(schema).load(source)
        stm.bronze_by_day_stream(stream, db, "bronze", files, f"{scratch_dir}/progress")

    bronze = lambda: _rows(stm.read_output(spark, db, "bronze", ["id", "event_type", "amount", "event_ts"]))
    expected = lambda rows: _rows(spark.createDataFrame(rows, FEED_SCHEMA).select("id", "event_type", "amount", "event_ts"))
    load(first, "p1")
    spark.sql(f"DROP TABLE {db}.bronze")  # only the catalog forgets it
    tbl.reattach_table(spark, db, "bronze", files)
    assert bronze() == expected(first)
    late = [(9, "view", 1.0, T0, 1, T0 + dt.timedelta(days=3))]
    load(second + late, "p2")
    assert bronze() == expected(first + second + late)


def test_landed_lines_wait_until_their_file_is_listed(spark, scratch_dir):
    source = os.path.join(scratch_dir, "lines")
    db = f"landed_{uuid.uuid4().hex[:8]}"
    tbl.create_database(spark, db, os.path.join(scratch_dir, db + ".db"))
    schema_text = "path string, modification_time timestamp, line_no int, body string"
    schema = spark.createDataFrame([], schema_text).schema
    a, b = (f"{DEFAULT_PREFIX}{name}.json" for name in "ab")
    again = T0 + dt.timedelta(days=1)
    listed = []

    def run():
        stm.landed_lines_stream(
            spark.readStream.format("parquet").schema(schema).load(source),
            lambda: spark.createDataFrame(listed, "path string, modification_time timestamp, length bigint"),
            db, "bronze", "quarantine", f"{scratch_dir}/cp",
        )
        loaded = _rows(stm.read_output(spark, db, "bronze", ["path", "modification_time", "line_no", "id"]))
        return loaded, stm.read_output(spark, db, "quarantine").count()

    first = [(a, T0, 1, '{"id":1}'), (a, T0, 2, "broken"), (a, T0, 3, ""), (b, T0, 1, '{"id":2}')]
    _land(spark, first, schema_text, source, "p1")
    assert run() == ([], 0)
    listed.append((a, T0, 9))
    one = (a, T0, 1, 1)
    assert run() == ([one], 1)
    assert run() == ([one], 1)

    # the first file lands again under its name, and its new version is listed late
    _land(spark, [(a, again, 1, '{"id":3}')], schema_text, source, "p2")
    assert run() == ([one], 1)
    listed.append((b, T0, 9))
    _land(spark, [(a, again, 2, '{"id":4}')], schema_text, source, "p3")
    assert run() == ([one, (b, T0, 1, 2)], 1)
    listed.append((a, again, 9))
    assert run() == ([one, (a, again, 1, 3), (a, again, 2, 4), (b, T0, 1, 2)], 1)
    assert run() == ([one, (a, again, 1, 3), (a, again, 2, 4), (b, T0, 1, 2)], 1)
