"""Each query at sf0.01 against a DuckDB statement of what it returns."""

import datetime as dt
import math
import os

import duckdb
import pytest

from strata import jobs
from strata.operators import flowlog, history, landing, medallion, reports, retention

TABLES = ("event_rows", "event_kinds", "flow_events", "refresh_runs", "landing_files", "consumed_files")

CASES = [
    (jobs.bronze_from_source, medallion.BRONZE_SQL),
    (jobs.clean_events, medallion.SILVER_SQL),
    (jobs.table_overwrite, medallion.SILVER_SQL),
    (jobs.events_summary, medallion.GOLD_SQL),
    (jobs.refresh_all, medallion.GOLD_SQL),
    (jobs.medallion_stepwise, medallion.GOLD_SQL),
    (jobs.events_summary_incremental, medallion.GOLD_SQL),
    (jobs.conversion_funnel, reports.FUNNEL_SQL),
    (jobs.purchase_attribution, reports.ATTRIBUTION_SQL),
    (jobs.group_count_default, medallion.RAW_COUNTS_SQL),
    (jobs.quarantine_rejected_events, medallion.QUARANTINE_SQL),
    (jobs.events_summary_daily, reports.DAILY_SUMMARY_SQL),
    (jobs.summary_by_kind, reports.SUMMARY_BY_KIND_SQL),
    (jobs.late_event_report, reports.LATE_EVENTS_SQL),
    (jobs.daily_users_by_type, reports.DAILY_USERS_SQL),
    (jobs.user_summary, reports.USER_SUMMARY_SQL),
    (jobs.top_users, reports.TOP_USERS_SQL),
    (jobs.user_retention, retention.RETENTION_SQL),
    (jobs.event_history, history.HISTORY_SQL),
    (jobs.daily_restatement, history.RESTATEMENT_SQL),
    (jobs.flow_latest_state, flowlog.FLOW_LATEST_SQL),
    (jobs.failure_blast_radius, flowlog.BLAST_RADIUS_SQL),
    (jobs.refresh_reliability_daily, flowlog.RELIABILITY_SQL),
    (jobs.landing_scan, landing.MARKER_VERSIONS_SQL),
    (jobs.landing_daily_volume, landing.DAILY_VOLUME_SQL),
    (jobs.ledger_compact, landing.LEDGER_COMPACT_SQL),
]


def _value(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _normalized(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    got = _normalized(df.collect())
    expected = _normalized(duck.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
