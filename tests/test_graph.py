import datetime as dt

from strata.operators import graph as gph

T = dt.datetime(2024, 1, 1)
VIEWS_SCHEMA = (
    "view_id bigint, pipeline_id bigint, view_name string, reads array<string>, read_columns array<string>, "
    "output_columns array<string>"
)
OUT = ["id", "event_type", "amount"]

# Made-up pipeline definitions: a clean chain, a missing input, an unknown
# column, a two-view cycle with a view downstream of it, a self-read and a
# duplicated definition.
VIEW_ROWS = [
    (1, 1, "raw", ["landing.feed"], ["landing.feed.id"], OUT),
    (2, 1, "clean", ["raw"], ["raw.amount"], OUT),
    (3, 1, " Gold ", ["P1.Clean", "raw"], ["clean.event_type", "raw.nope"], OUT),
    (4, 1, "orphaned", ["nothing_here"], [], OUT),
    (5, 2, "a", ["b"], [], OUT),
    (6, 2, "b", ["a"], [], OUT),
    (7, 2, "c", ["b"], [], OUT),
    (8, 2, "s", ["s"], [], OUT),
    (9, 2, "dup", ["landing.feed"], [], OUT),
    (10, 2, "DUP", ["c"], [], OUT),
    (11, 9, "ghost", ["x"], [], OUT),
]


def _inputs(spark):
    views = spark.createDataFrame(VIEW_ROWS, VIEWS_SCHEMA)
    specs = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3")], "pipeline_id bigint, database_name string")
    catalog = spark.createDataFrame(
        [(1, "landing", "feed", ["id", "event_type", "amount"]), (2, "landing", "old", None), (3, "p1", "raw", None)],
        "table_id bigint, database_name string, table_name string, columns array<string>",
    )
    return views, specs, catalog


def test_closure_cycles_and_levels(spark):
    views, specs, catalog = _inputs(spark)
    reads = gph.resolved_reads(views, specs, catalog)
    edges = gph.view_edges(reads)
    reach = gph.closure(edges)
    depth = {(r[0], r[1], r[2]): r[3] for r in reach.collect()}
    assert depth[(1, "gold", "raw")] == 1 and depth[(1, "gold", "clean")] == 1
    assert depth[(2, "c", "a")] == 2 and depth[(2, "a", "a")] == 2 and depth[(2, "s", "s")] == 1
    cycles = {(r[0], r[1]): r[2] for r in gph.cycle_members(reach).collect()}
    assert cycles == {(2, "a"): 2, (2, "b"): 2, (2, "s"): 1}
    levels = {(r[0], r[1]): r[2] for r in gph.dependency_levels(gph.view_keys(views, specs), edges).collect()}
    assert levels[(1, "raw")] == 0 and levels[(1, "clean")] == 1 and levels[(1, "gold")] == 2
    assert levels[(2, "a")] is None and levels[(2, "c")] is None and levels[(2, "dup")] is None
    assert (9, "ghost") not in levels
    lineage = {(r[0], r[1], r[2]): r[3] for r in gph.lineage(reads, reach).collect()}
    assert lineage[(1, "gold", "landing.feed")] == 2
    assert lineage[(1, "orphaned", "nothing_here")] == 1


def test_validation_and_gate(spark):
    views, specs, catalog = _inputs(spark)
    problems = {tuple(r) for r in gph.validate_definitions(views, specs, catalog).collect()}
    assert problems == {
        (1, "orphaned", "missing_input", "nothing_here"),
        (1, "gold", "unknown_column", "raw.nope"),
        (2, "a", "cycle", None),
        (2, "b", "cycle", None),
        (2, "s", "cycle", None),
        (2, "dup", "duplicate_definition", None),
    }
    verdict = {r[0]: (r[1], r[2]) for r in gph.gate(specs, gph.validate_definitions(views, specs, catalog)).collect()}
    assert verdict == {1: (False, 2), 2: (False, 4), 3: (True, 0)}


def test_orphans_selection_and_settings(spark):
    views, specs, catalog = _inputs(spark)
    assert [r["table_name"] for r in gph.orphan_tables(views, specs, catalog).collect()] == ["old"]
    runs = spark.createDataFrame(
        [(1, 1, True, ["raw"]), (2, 1, False, [" RAW ", "nope"]), (3, 2, True, None), (4, 2, False, [])],
        "run_id bigint, pipeline_id bigint, full_refresh boolean, selection array<string>",
    )
    got = {tuple(r) for r in gph.selection_problems(runs, views).collect()}
    assert got == {(1, "selection_with_full_refresh", None), (2, "unknown_selection", "nope")}
    spec_rows = [
        (1, ["spark.sql.shuffle.partitions"], [" 64 "]),
        (2, ["spark.sql.shuffle.partitions", "x", "spark.sql.shuffle.partitions"], ["8", "y", "16"]),
        (3, ["spark.sql.shuffle.partitions"], ["abc"]),
        (4, ["spark.sql.shuffle.partitions", "b"], ["9999999999"]),
        (5, ["a", "spark.sql.shuffle.partitions"], ["1"]),
        (6, [], []),
    ]
    specs2 = spark.createDataFrame(spec_rows, "pipeline_id bigint, conf_keys array<string>, conf_values array<string>")
    got = {r[0]: r[1] for r in gph.shuffle_setting(specs2).collect()}
    assert got == {1: 64, 2: 16, 3: None, 4: None, 5: None, 6: None}


def test_long_chain_with_a_cycle_in_the_middle(spark):
    chain = [(1, f"v{i}", f"v{i - 1}") for i in range(1, 40)]
    loop = [(2, "a", "b"), (2, "b", "a"), (2, "a", "source"), (2, "above", "b"), (2, "top", "above")]
    edges = spark.createDataFrame(chain + loop, "pipeline_id int, view string, upstream string")
    keys = edges.select("pipeline_id", "view").union(edges.select("pipeline_id", "upstream")).distinct()
    levels = {(r[0], r[1]): r[2] for r in gph.dependency_levels(keys, edges).collect()}
    assert all(levels[1, f"v{i}"] == i for i in range(40))
    assert levels[2, "source"] == 0 and {levels[2, v] for v in ("a", "b", "above", "top")} == {None}
    members = gph.cycle_members(gph.cyclic_reach(edges)).collect()
    assert sorted(tuple(r) for r in members) == [(2, "a", 2), (2, "b", 2)]
    depth = {(r[1], r[2]): r[3] for r in gph.closure(edges.where("pipeline_id = 1")).collect()}
    assert len(depth) == 40 * 39 // 2 and depth["v39", "v0"] == 39


def test_outdated_views_name_their_first_reason(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    views = spark.createDataFrame(
        [
            (1, "fresh", [], day(1)), (1, "new", ["fresh"], day(1)), (1, "edited", ["fresh"], day(1)), (1, " Edited", [], day(6)),
            (1, "behind", ["P1.Ahead", "elsewhere.new"], day(1)), (1, "ahead", ["ahead"], day(1)), (1, "third", ["second"], day(1)),
            (1, "second", ["behind", "third"], day(1)), (2, "fresh", ["new"], day(1)), (9, "unknown", [], day(1)),
        ],
        "pipeline_id int, view_name string, reads array<string>, defined_at timestamp",
    ).selectExpr("*", "cast(array() as array<string>) as output_columns")
    specs = spark.createDataFrame([(1, "p1"), (2, "p2")], "pipeline_id int, database_name string")
    runs = spark.createDataFrame([(1, 1), (2, 2)], "run_id int, pipeline_id int")
    done = [(1, v, "COMPLETED", day(5)) for v in ("fresh", "edited", "behind", "second", "THIRD ")]
    log = done + [(1, "ahead", "COMPLETED", day(6)), (1, "new", "FAILED", day(5)), (2, "fresh", "COMPLETED", day(2)), (1, "fresh", "COMPLETED", day(4))]
    log = spark.createDataFrame(log, "run_id int, dataset string, state string, logged_at timestamp")
    rows = gph.outdated_views(views, specs, runs, log).collect()
    assert sorted((r[0], r[1], r[2]) for r in rows) == [
        (1, "behind", "input_newer"), (1, "edited", "redefined"), (1, "new", "never_refreshed"), (1, "second", "input_outdated"), (1, "third", "input_outdated")
    ]
    assert {r[1]: r[3] for r in rows}["behind"] == day(5)
