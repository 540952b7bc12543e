import datetime as dt
import itertools
import random

from strata.operators import critical_path as crt
from strata.operators import history as his
from strata.operators import retention as ret
from strata.operators.landed_fields import landed_fields, typed_fields

FEED = "id bigint, event_type string, amount double, event_ts timestamp, user_id bigint, ingested_at timestamp"
BASE = dt.datetime(2024, 1, 1)


def _hour(n):
    return BASE + dt.timedelta(hours=n)


def test_history_keeps_returns_and_drops_repeats(spark):
    nan = float("nan")
    rows = [
        (1, "view", 1.0, BASE, None, _hour(0)),
        (1, "view", 1.0, BASE, None, _hour(1)),  # changes nothing
        (1, "view", 2.0, BASE, None, _hour(2)),
        (1, "view", 1.0, BASE, None, _hour(3)),  # back to the first state
        (2, None, nan, None, 5, _hour(0)),
        (2, None, nan, None, 5, _hour(4)),
        (3, "a", None, BASE, 1, _hour(0)),
        (3, "b", 0.5, BASE, 1, _hour(0)),  # the greater amount applies
        (3, "z", 0.5, None, 1, _hour(0)),  # and then the greater type
    ]
    feed = spark.createDataFrame(rows * 2, FEED).repartition(5)
    got = sorted((r["id"], r["valid_from"], r["valid_to"], r["event_type"], str(r["amount"])) for r in his.event_history(feed).collect())
    assert got == [
        (1, _hour(0), _hour(2), "view", "1.0"),
        (1, _hour(2), _hour(3), "view", "2.0"),
        (1, _hour(3), None, "view", "1.0"),
        (2, _hour(0), None, None, "nan"),
        (3, _hour(0), None, "z", "0.5"),
    ]
    assert his.event_history(feed.limit(0)).count() == 0


def test_restatement_counts_versions_known_at_the_end_of_the_day(spark):
    rows = [
        (1, "view", 1.0, _hour(5), 1, _hour(6)),
        (1, "view", 3.0, _hour(5), 1, _hour(30)),  # corrected the day after
        (2, "view", 5.0, _hour(5), 1, _hour(24)),  # arrives at midnight, too late
        (3, "view", 7.0, _hour(5), 1, _hour(6)),
        (3, "view", 7.0, _hour(29), 1, _hour(31)),  # moved to the next day
        (4, "view", float("inf"), _hour(5), 1, _hour(6)),
        (5, None, 1.0, _hour(5), 1, _hour(6)),
    ]
    got = sorted(tuple(r) for r in his.daily_restatement(spark.createDataFrame(rows * 2, FEED)).collect())
    assert got == [(BASE.date(), 2, 2, 8.0, 8.0), (_hour(24).date(), 1, 1, 7.0, 7.0)]


def test_retention_by_week(spark):
    monday = dt.datetime(2024, 1, 8)
    sunday = monday - dt.timedelta(seconds=1)
    rows = [(1, "v", 1.0, sunday, 1, BASE), (2, "v", 1.0, monday, 1, BASE), (3, "v", 1.0, sunday, 2, BASE)]
    rows += [(4, "v", 1.0, monday + dt.timedelta(days=14), 2, BASE), (5, "v", 0.0, monday, 3, BASE), (6, "v", 1.0, None, 4, BASE)]
    rows += [(7, "v", float("nan"), monday, 5, BASE), (8, "v", 1.0, monday, None, BASE)]
    got = sorted(tuple(r) for r in ret.user_retention(spark.createDataFrame(rows * 3, FEED)).collect())
    first, second = BASE.date(), monday.date()
    assert got == [(first, 0, 2, 2), (first, 1, 1, 2), (first, 3, 1, 2), (second, 0, 1, 1)]


def test_longest_chain_matches_all_chains():
    rng = random.Random(4)
    for _ in range(200):
        names = [str(i) for i in range(rng.randint(1, 6))]
        times = {name: rng.randint(0, 9) for name in names}
        waits = [(b, a) for a, b in itertools.combinations(names, 2) if rng.random() < 0.4] + [("0", "not run")]
        chains = [
            chain
            for size in range(1, len(names) + 1)
            for chain in itertools.combinations(names, size)
            if all((b, a) in waits for a, b in itertools.pairwise(chain))
        ]
        total, chain = crt.longest_chain(times, waits)
        assert total == max(sum(times[n] for n in c) for c in chains) == sum(times[n] for n in chain)
        assert tuple(chain) in chains
    assert crt.longest_chain({"a": 1, "b": 1}, [("a", "b"), ("b", "a")]) is None
    assert crt.longest_chain({"a": 1}, [("a", "a")]) is None


def test_critical_path_of_runs(spark):
    def log(run, dataset, start, end, last="COMPLETED"):
        return [(run, dataset, "RUNNING", _hour(start)), (run, dataset, last, _hour(end))]

    events = log(1, "Raw", 0, 2) + log(1, "clean ", 2, 3) + log(1, "other", 0, 1, "FAILED") + log(2, "loop", 0, 1)
    events += log(3, "unread", 5, 4) + [(3, "raw", "RUNNING", _hour(0)), (4, "raw", "QUEUED", _hour(0))]
    flow_events = spark.createDataFrame(events * 2, "run_id bigint, dataset string, state string, logged_at timestamp")
    runs = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 10)], "run_id bigint, pipeline_id bigint")
    views = spark.createDataFrame(
        [(10, "raw", []), (10, "Clean", ["DB.raw"]), (10, "clean", ["elsewhere.other"]), (10, "loop", ["loop"])],
        "pipeline_id bigint, view_name string, reads array<string>",
    )
    specs = spark.createDataFrame([(10, "db")], "pipeline_id bigint, database_name string")
    got = sorted(tuple(r) for r in crt.refresh_critical_path(runs, flow_events, views, specs).collect())
    hour = 3_600_000
    assert got == [(1, 10, 4 * hour, 3 * hour, ["raw", "clean"]), (3, 11, 0, 0, ["unread"])]


def test_typed_fields_of_landed_text():
    text = r'{"a": 1, "a": 1e3, "b": {"c": [{"d": 1}], "e": {}}, "b.e": {"f": null}, "g": true, "h": "x", "n": 12345678901234567890}'
    assert sorted(typed_fields(text)) == [
        ("a", "number"), ("b", "object"), ("b.c", "array"), ("b.e", "object"), ("b.e.f", "null"),
        ("g", "boolean"), ("h", "string"), ("n", "integer"),
    ]
    for bad in ("", "[1]", "1", '{"a": NaN}', '{"a": 1} x', '{"a": 1', "{" * 100_000, '{"a":' * 100_000):
        assert typed_fields(bad) == []
    assert typed_fields(r'{"\ud800": 1}') == [("?", "integer")]


def test_landed_fields_count_lines(spark):
    rows = [("\ufeff {\"id\": 1} ", _hour(1)), ('{"id": 2, "x": {"id": 3}}', _hour(0)), ('{"id": "3"}', _hour(2)), ("", BASE), (None, BASE), ("[]", BASE)]
    got = sorted(tuple(r) for r in landed_fields(spark.createDataFrame(rows, "body string, modification_time timestamp")).collect())
    assert got == [
        ("id", "integer", 2, _hour(0), _hour(1)),
        ("id", "string", 1, _hour(2), _hour(2)),
        ("x", "object", 1, _hour(0), _hour(0)),
        ("x.id", "integer", 1, _hour(0), _hour(0)),
    ]
