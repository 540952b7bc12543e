import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.functions.text import normalize_label
from strata.operators import medallion as med
from strata.sources.generator import generate_events, generate_fixed_events
from tests.conftest import BRONZE_SCHEMA

TS = dt.datetime(2024, 1, 1, 12, 0, 0)

# Hand-built bronze rows covering the silver rule's edges.
EDGE_ROWS = [
    (1, "view", 10.25, TS),
    (2, "view", 0.01, TS),
    (3, "view", 0.0, TS),
    (4, "click", -5.0, TS),
    (5, "click", None, TS),
    (6, None, 7.0, TS),
    (7, "", 2.5, TS),
    (8, "purchase", 99.99, TS),
    (9, "purchase", 99.99, TS),
    (9, "purchase", 99.99, TS),
    (10, "View", 1.0, TS),
]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGE_ROWS, BRONZE_SCHEMA)


def test_silver_keeps_exactly_the_edge_rows(edges):
    kept = sorted(r["id"] for r in med.clean_events(edges).collect())
    assert kept == [1, 2, 7, 8, 9, 9, 10]


def test_gold_over_edge_rows(edges):
    gold = {r["event_type"]: (r["event_count"], r["total_amount"]) for r in med.events_summary(med.clean_events(edges)).collect()}
    assert gold == {"": (1, 2.5), "View": (1, 1.0), "purchase": (3, 299.97), "view": (2, 10.26)}


def test_raw_counts_keep_null_group(edges):
    counts = {r["event_type"]: r["count"] for r in med.count_by_type(edges).collect()}
    assert counts == {None: 1, "": 1, "View": 1, "click": 2, "purchase": 3, "view": 3}


def test_nan_and_infinity_pass_and_propagate(spark):
    rows = [(1, "a", float("nan"), TS), (2, "a", 1.0, TS), (3, "b", float("inf"), TS), (4, "b", 2.0, TS), (5, "c", float("-inf"), TS)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    silver = med.clean_events(df)
    assert sorted(r["id"] for r in silver.collect()) == [1, 2, 3, 4]
    gold = {r["event_type"]: r["total_amount"] for r in med.events_summary(silver).collect()}
    assert math.isnan(gold["a"]) and gold["b"] == float("inf") and "c" not in gold


def test_empty_input_gives_empty_summary(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    assert med.events_summary(med.clean_events(empty)).count() == 0


def test_cleaning_is_idempotent_and_counts_add_up(edges):
    once = med.clean_events(edges)
    twice = med.clean_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    total = med.events_summary(once).agg(F.sum("event_count")).first()[0]
    assert total == once.count()


def test_fixed_generator_summary(spark):
    bronze = generate_fixed_events(spark)
    assert bronze.count() == 10_000
    assert bronze.agg(F.min("event_ts")).first()[0] == dt.datetime(2023, 12, 31, 21, 13, 21)
    silver = med.clean_events(bronze)
    assert [r["id"] for r in bronze.join(silver, "id", "left_anti").collect()] == [0]
    gold = {r["event_type"]: (r["event_count"], r["total_amount"]) for r in med.events_summary(silver).collect()}
    assert gold == {"click": (3333, 166695.85), "purchase": (3333, 167109.77), "view": (3333, 166223.56)}


def test_random_generator_invariants(spark):
    bronze = generate_events(spark, n=10_000)
    stats = bronze.agg(
        F.min("amount"), F.max("amount"), F.count_distinct(F.col("event_ts") + F.make_interval(secs=F.col("id").cast("double"))),
        F.sum(F.when(F.round("amount", 2) != F.col("amount"), 1).otherwise(0)),
    ).first()
    assert 0.0 <= stats[0] and stats[1] <= 100.0
    assert stats[2] == 1 and stats[3] == 0
    counts = {r["event_type"]: r["count"] for r in med.count_by_type(bronze).collect()}
    assert counts == {"view": 3334, "click": 3333, "purchase": 3333}


def test_quarantine_reasons_and_law(edges):
    rejected = {r["id"]: r["reason"] for r in med.rejected_events(edges).collect()}
    assert rejected == {3: "amount_not_positive", 4: "amount_not_positive", 5: "amount_null", 6: "type_null"}
    assert med.rejected_events(edges).count() + med.clean_events(edges).count() == edges.count()


def test_profile_counts(spark):
    rows = EDGE_ROWS + [(11, " view\t", float("nan"), None), (None, "x", float("-inf"), TS), (12, "y", 1.234, TS)]
    profile = {(r["column_name"], r["check_name"]): r["row_count"] for r in med.bronze_profile(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
    assert len(profile) == len(med.PROFILE_CHECKS)
    assert profile[("*", "rows")] == 14
    assert profile[("id", "null")] == 1
    assert profile[("event_type", "null")] == 1
    assert profile[("event_type", "empty")] == 1
    assert profile[("event_type", "not_normal")] == 2
    assert profile[("amount", "null")] == 1
    assert profile[("amount", "zero")] == 1
    assert profile[("amount", "negative")] == 2
    assert profile[("amount", "nan")] == 1
    assert profile[("amount", "infinite")] == 1
    assert profile[("amount", "not_cents")] == 1
    assert profile[("event_ts", "null")] == 1


def test_normalized_labels(spark):
    rows = [(1, " View\t", 1.0, TS), (2, "vi\u0301ew", 1.0, TS), (3, "view\u200b", 1.0, TS), (4, "  ", 1.0, TS), (5, "CLICK", 1.0, TS)]
    out = {r["id"]: r["event_type"] for r in med.clean_events_normalized(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
    assert out == {1: "view", 2: "v\u00edew", 3: "view", 5: "click"}
    for value in ("e\u200b\u0301", "\u200b \u200b", "I\u0307", "A\u030a"):
        assert normalize_label(normalize_label(value)) == normalize_label(value)


FEED_SCHEMA = "id bigint, event_type string, amount double, event_ts timestamp, user_id bigint, ingested_at timestamp"


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _t(hour):
    return dt.datetime(2024, 2, 1, hour)


def test_latest_per_id_and_merge_agree(spark):
    t = _t
    rows = [
        (1, "view", 1.0, TS, 7, t(1)),
        (1, "view", 1.0, TS, 7, t(1)),
        (1, "view", 2.0, TS, 7, t(5)),
        (2, "click", 3.0, TS, None, t(2)),
        (3, "buy", 4.0, TS, 8, t(3)),
        (3, "buy", 5.0, TS, 8, t(9)),
    ]
    feed = _feed(spark, rows)
    latest = {r["id"]: r["amount"] for r in med.latest_per_id(feed).collect()}
    assert latest == {1: 2.0, 2: 3.0, 3: 5.0}
    early = feed.where(F.col("ingested_at") < F.lit(t(4)))
    late = feed.where(F.col("ingested_at") >= F.lit(t(4)))
    merged = med.merge_latest(med.latest_per_id(early), late)
    again = med.merge_latest(merged, late)
    assert {r["id"]: r["amount"] for r in merged.collect()} == latest
    assert sorted(again.collect()) == sorted(merged.collect())


def test_all_sources_count_every_event_at_its_latest_version(spark, scratch_dir):
    at = lambda day: dt.datetime(2024, 1, day)
    path = "s3a://landing-zone-example/incoming/a.json"
    feed = [(1, "view", 1.0, at(1), at(1)), (1, "view", 1.0, at(1), at(1)), (2, "view", 5.0, at(1), at(2)), (3, "click", 2.0, at(1), at(4)),
            (4, "view", 1.0, at(1), at(1)), (4, "click", 9.0, at(1), at(1)), (5, None, 9.0, at(1), at(1))]
    lines = ['{"id": 1, "event_type": "click", "amount": 7}', '{"id": 2, "event_type": "view", "amount": 0}', '{"id": 3, "amount": 1}', "{broken"]
    tables = {
        "event_rows": (feed, "id bigint, event_type string, amount double, event_ts timestamp, ingested_at timestamp"),
        "landing_files": ([(path, at(3), 9)] * 2, "path string, modification_time timestamp, length bigint"),
        "landed_lines": ([(path, at(3), i, b) for i, b in enumerate(lines)], "path string, modification_time timestamp, line_no int, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    gold = jobs.refresh_from_sources(spark, scratch_dir)
    assert {tuple(r) for r in gold.collect()} == {("click", 3, 18.0)}
