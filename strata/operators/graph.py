"""Analysis of many stored pipeline definitions at once.

Input tables describe pipelines (target database, SQL settings), their views
(name, datasets read, columns read and produced) and the catalog. Every
analysis here is a DataFrame job over all pipelines together, so it scales
with the number of definitions rather than looping over pipelines on the
driver:

* reads are resolved by joins: to a view of the same pipeline (bare or
  qualified with the pipeline's database), else to a catalog table, else
  unresolved;
* the transitive closure of view-to-view edges is built by semi-naive
  iteration: each round joins only the newly found pairs with the edges and
  keeps pairs not seen before, so a pair's first depth is its fewest hops.
  Rounds stop when nothing new appears (at most the longest shortest path).
  Each round's result is checkpointed to the shared checkpoint folder to cut
  lineage;
* a view lies on a cycle exactly when it reaches itself; its cycle group is
  the set of views it reaches that also reach it. Only edges that can be part
  of a cycle enter this closure: views that read no other view, or that none
  reads, are taken away from both ends of every chain first;
* refresh levels are assigned round by round, a view getting its level once
  all views it reads have one.

All names compare case-insensitively after trimming; views are keyed by
(pipeline_id, lower-cased trimmed name), and a name defined twice takes the
union of its reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.tables import ensure_checkpoint_dir, kept_rows

MISSING_INPUT = "missing_input"
UNKNOWN_COLUMN = "unknown_column"
CYCLE = "cycle"
DUPLICATE_DEFINITION = "duplicate_definition"


def norm(c: str | Column) -> Column:
    """Lower-cased, white space trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def pipelines(specs: DataFrame) -> DataFrame:
    """``(pipeline_id, db)`` with the target database normalised."""
    return specs.select("pipeline_id", norm("database_name").alias("db"))


def view_keys(views: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per (pipeline_id, view) of a known pipeline: its database, the
    number of definitions, and the union of reads and output columns."""
    return (
        views.join(pipelines(specs), "pipeline_id")
        .groupBy("pipeline_id", norm("view_name").alias("view"))
        .agg(
            F.first("db").alias("db"),
            F.count(F.lit(1)).alias("definitions"),
            F.array_distinct(F.flatten(F.collect_list(F.coalesce("reads", F.array())))).alias("reads"),
            F.array_distinct(F.flatten(F.collect_list(F.transform("output_columns", lambda x: norm(x))))).alias(
                "outputs"
            ),
        )
    )


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct catalog tables as ``key = 'db.table'`` with their known columns
    (NULL when no row records them)."""
    return catalog.groupBy(
        F.concat_ws(".", norm("database_name"), norm("table_name")).alias("key")
    ).agg(
        F.array_distinct(F.flatten(F.collect_list(F.transform("columns", lambda x: norm(x))))).alias("_cols"),
        F.count("columns").alias("_recorded"),
    ).select("key", F.when(F.col("_recorded") > 0, F.col("_cols")).alias("table_columns"))


def _resolve(names: DataFrame, keys: DataFrame, catalog: DataFrame, name_col: str) -> DataFrame:
    """Resolve dataset names per pipeline. Adds ``target_view`` (the view key
    it names, or NULL) and ``target_table`` ('db.table' of a catalog table, or
    NULL). Needs ``pipeline_id``, ``db`` and the name column."""
    n = norm(name_col)
    qualified = F.instr(n, ".") > 0
    after_db = F.regexp_extract(n, r"^[^.]*\.(.*)$", 1)
    local = F.when(~qualified, n).when(F.substring_index(n, ".", 1) == F.col("db"), after_db)
    table_key = F.when(qualified, n).otherwise(F.concat_ws(".", F.col("db"), n))
    staged = names.withColumns({"_local": local, "_tkey": table_key})
    known_views = keys.select("pipeline_id", F.col("view").alias("_local"), F.lit(True).alias("_is_view"))
    with_view = staged.join(known_views, ["pipeline_id", "_local"], "left")
    tables = catalog_keys(catalog).select(F.col("key").alias("_tkey"), F.lit(True).alias("_is_table"))
    with_table = with_view.join(tables, "_tkey", "left")
    return with_table.withColumns(
        {
            "target_view": F.when(F.col("_is_view"), F.col("_local")),
            "target_table": F.when(F.col("_is_view").isNull() & F.col("_is_table"), F.col("_tkey")),
        }
    ).drop("_local", "_tkey", "_is_view", "_is_table")


def resolved_reads(views: DataFrame, specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (pipeline_id, view, read as written) with its resolution."""
    keys = view_keys(views, specs)
    reads = keys.select("pipeline_id", "view", "db", F.explode("reads").alias("read")).distinct()
    return _resolve(reads, keys, catalog, "read")


def view_edges(reads: DataFrame) -> DataFrame:
    """``(pipeline_id, view, upstream)`` for reads that name a view of the pipeline."""
    return reads.where(F.col("target_view").isNotNull()).select(
        "pipeline_id", "view", F.col("target_view").alias("upstream")
    ).distinct()


def closure(edges: DataFrame) -> DataFrame:
    """``(pipeline_id, view, upstream, depth)`` for every view reachable in
    one or more hops, with the fewest hops. Each round joins the known paths
    with each other, which doubles their length, until the longest is shorter
    than a round could find."""
    found, longest = kept_rows(edges.withColumn("depth", F.lit(1)), "paths", F.max("depth"))
    reached = 1
    while longest == reached:
        onward = found.select("pipeline_id", F.col("view").alias("upstream"), F.col("upstream").alias("_next"), F.col("depth").alias("_more"))
        longer = found.join(onward, ["pipeline_id", "upstream"]).select(
            "pipeline_id", "view", F.col("_next").alias("upstream"), (F.col("depth") + F.col("_more")).alias("depth")
        )
        reached *= 2
        shortest = found.unionByName(longer).groupBy("pipeline_id", "view", "upstream").agg(F.min("depth").alias("depth"))
        found, longest = kept_rows(shortest, "paths", F.max("depth"))
    return found


def cycle_members(reach: DataFrame) -> DataFrame:
    """Views on a dependency cycle (a self-read included) with the size of
    their group of mutually reachable views."""
    on_cycle = reach.where(F.col("view") == F.col("upstream")).select("pipeline_id", "view")
    back = reach.select(
        "pipeline_id", F.col("upstream").alias("view"), F.col("view").alias("upstream")
    )
    mutual = (
        reach.join(on_cycle, ["pipeline_id", "view"], "left_semi")
        .select("pipeline_id", "view", "upstream")
        .join(back, ["pipeline_id", "view", "upstream"], "left_semi")
    )
    return mutual.groupBy("pipeline_id", "view").agg(F.count(F.lit(1)).alias("group_size"))


def _leveled(keys: DataFrame, edges: DataFrame) -> DataFrame:
    """Views with their refresh level, NULL on or above a cycle. Round by round,
    the views whose last open input has just got its level get the next one."""
    inputs = edges.groupBy("pipeline_id", "view").agg(F.count(F.lit(1)).alias("_open"))
    state = keys.select("pipeline_id", "view").join(inputs, ["pipeline_id", "view"], "left").fillna(0, ["_open"])
    state = _checkpoint(state.withColumn("level", F.when(F.col("_open") == 0, F.lit(0))))
    level = 0
    while not (done := state.where(F.col("level") == level)).isEmpty():
        level += 1
        closed = (
            edges.join(done.select("pipeline_id", F.col("view").alias("upstream")), ["pipeline_id", "upstream"])
            .groupBy("pipeline_id", "view")
            .agg(F.count(F.lit(1)).alias("_closed"))
        )
        left = F.col("_open") - F.coalesce("_closed", F.lit(0))
        state = _checkpoint(
            state.join(closed, ["pipeline_id", "view"], "left").select(
                "pipeline_id",
                "view",
                left.alias("_open"),
                F.coalesce("level", F.when(left == 0, F.lit(level))).alias("level"),
            )
        )
    return state.drop("_open")


def dependency_levels(keys: DataFrame, edges: DataFrame) -> DataFrame:
    """Refresh level of each view: 0 without view inputs, else one above its
    deepest input. Views on a cycle, or reading one directly or not, get NULL."""
    return _leveled(keys, edges).select("pipeline_id", F.col("view").alias("view_name"), F.col("level").cast("int").alias("level"))


# Trimming ends when it leaves so few edges, or more than this share of them.
FEW_EDGES = 1000
WORTHWHILE = 0.9


def trimmed(edges: DataFrame) -> DataFrame:
    """The edges whose upstream view reads some view and whose own view is read by some."""
    readers = edges.select("pipeline_id", F.col("view").alias("upstream"))
    read = edges.select("pipeline_id", F.col("upstream").alias("view"))
    return edges.join(readers, ["pipeline_id", "upstream"], "left_semi").join(read, ["pipeline_id", "view"], "left_semi")


def cyclic_reach(edges: DataFrame) -> DataFrame:
    """The closure of only those edges that can be part of a cycle.

    Each trim shortens every chain at both ends, so that edges outside and
    between cycles are soon gone; often none are left. Trimming ends when few
    edges remain or a round removes few, as the closure sorts out the rest.
    """
    core, count = kept_rows(trimmed(edges), "edges")
    known = 2 * count
    while FEW_EDGES < count < WORTHWHILE * known:
        known = count
        core, count = kept_rows(trimmed(core), "edges")
    return closure(core.select("pipeline_id", "view", "upstream"))


def lineage(reads: DataFrame, reach: DataFrame) -> DataFrame:
    """Every dataset each view depends on with the fewest hops. Views are
    named by key; catalog tables as 'db.table'; unresolved reads as written,
    trimmed and lower-cased. Tables and unresolved reads end a path."""
    terminal = reads.where(F.col("target_view").isNull()).select(
        "pipeline_id",
        F.col("view").alias("_from"),
        F.coalesce(F.col("target_table"), norm("read")).alias("upstream"),
    ).distinct()
    direct = terminal.select("pipeline_id", F.col("_from").alias("view"), "upstream", F.lit(1).alias("depth"))
    via = reach.join(
        terminal, (reach["pipeline_id"] == terminal["pipeline_id"]) & (reach["upstream"] == terminal["_from"])
    ).select(reach["pipeline_id"], reach["view"], terminal["upstream"], (reach["depth"] + 1).alias("depth"))
    return (
        reach.unionByName(direct)
        .unionByName(via)
        .groupBy("pipeline_id", "view", "upstream")
        .agg(F.min("depth").cast("int").alias("depth"))
        .select("pipeline_id", F.col("view").alias("view_name"), "upstream", "depth")
    )


def validate_definitions(views: DataFrame, specs: DataFrame, catalog: DataFrame, reach: DataFrame | None = None) -> DataFrame:
    """Dry run over stored definitions: one row per distinct problem
    ``(pipeline_id, view_name, problem, subject)``. Reads and writes no data
    of the pipelines themselves."""
    keys = view_keys(views, specs)
    reads, _ = kept_rows(resolved_reads(views, specs, catalog), "reads")
    missing = reads.where(F.col("target_view").isNull() & F.col("target_table").isNull()).select(
        "pipeline_id", F.col("view").alias("view_name"), F.lit(MISSING_INPUT).alias("problem"), F.col("read").alias("subject")
    )

    refs = (
        views.join(pipelines(specs), "pipeline_id")
        .select("pipeline_id", norm("view_name").alias("view"), "db", F.explode("read_columns").alias("ref"))
        .distinct()
        .withColumns(
            {
                "_dataset": F.regexp_extract(F.col("ref"), r"^(.*)\.[^.]*$", 1),
                "_column": norm(F.regexp_extract(F.col("ref"), r"\.([^.]*)$", 1)),
            }
        )
        .where(F.instr(F.col("ref"), ".") > 0)
    )
    resolved = _resolve(refs, keys, catalog, "_dataset")
    view_cols = keys.select("pipeline_id", F.col("view").alias("target_view"), F.col("outputs").alias("_vcols"))
    table_cols = catalog_keys(catalog).select(F.col("key").alias("target_table"), F.col("table_columns").alias("_tcols"))
    checked = resolved.join(view_cols, ["pipeline_id", "target_view"], "left").join(table_cols, "target_table", "left")
    known = F.coalesce(F.col("_vcols"), F.col("_tcols"))
    unknown = checked.where(
        (F.col("target_view").isNotNull() | F.col("target_table").isNotNull())
        & known.isNotNull()
        & ~F.array_contains(known, F.col("_column"))
    ).select("pipeline_id", F.col("view").alias("view_name"), F.lit(UNKNOWN_COLUMN).alias("problem"), F.col("ref").alias("subject"))

    if reach is None:
        reach = cyclic_reach(view_edges(reads))
    cyc = reach.where(F.col("view") == F.col("upstream")).select(
        "pipeline_id", F.col("view").alias("view_name"), F.lit(CYCLE).alias("problem"), F.lit(None).cast("string").alias("subject")
    )
    dup = keys.where(F.col("definitions") > 1).select(
        "pipeline_id", F.col("view").alias("view_name"), F.lit(DUPLICATE_DEFINITION).alias("problem"), F.lit(None).cast("string").alias("subject")
    )
    return missing.unionByName(unknown).unionByName(cyc).unionByName(dup).distinct()


def gate(specs: DataFrame, problems: DataFrame) -> DataFrame:
    """Per pipeline: whether every view resolves, and how many problems stop it."""
    counts = problems.groupBy("pipeline_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    return specs.select("pipeline_id").join(counts, "pipeline_id", "left").select(
        "pipeline_id", (n == 0).alias("can_run"), n.alias("problem_count")
    )


def orphan_tables(views: DataFrame, specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog tables that no view reads and no view produces."""
    reads = resolved_reads(views, specs, catalog)
    read_keys = reads.where(F.col("target_table").isNotNull()).select(F.col("target_table").alias("_k")).distinct()
    produced = view_keys(views, specs).select(F.concat_ws(".", "db", "view").alias("_k")).distinct()
    tables = catalog.select(
        "table_id", "database_name", "table_name", F.concat_ws(".", norm("database_name"), norm("table_name")).alias("_k")
    )
    return (
        tables.join(read_keys, "_k", "left_anti")
        .join(produced, "_k", "left_anti")
        .select("table_id", "database_name", "table_name")
    )


def selection_problems(runs: DataFrame, views: DataFrame) -> DataFrame:
    """Invalid refresh requests: a selection with a full refresh, or selected
    names that are not views of the run's pipeline."""
    selection = F.coalesce(F.col("selection"), F.array())
    both = runs.where(F.col("full_refresh") & (F.size(selection) > 0)).select(
        "run_id", F.lit("selection_with_full_refresh").alias("problem"), F.lit(None).cast("string").alias("subject")
    )
    entries = runs.select("run_id", "pipeline_id", F.explode(selection).alias("subject")).withColumn("_n", norm("subject"))
    names = views.select("pipeline_id", norm("view_name").alias("_n")).distinct()
    unknown = entries.join(names, ["pipeline_id", "_n"], "left_anti").select(
        "run_id", F.lit("unknown_selection").alias("problem"), "subject"
    )
    return both.unionByName(unknown).distinct()


def outdated_views(views: DataFrame, specs: DataFrame, runs: DataFrame, flow_events: DataFrame) -> DataFrame:
    """Views that need a refresh, each with the first reason that applies:
    ``never_refreshed``, ``redefined`` after its last refresh, ``input_newer``
    (a view it reads was refreshed later) or ``input_outdated`` (it reads,
    directly or not, a view with one of the other reasons)."""
    key = ["pipeline_id", "view"]
    keys = view_keys(views, specs)
    defined = views.groupBy("pipeline_id", norm("view_name").alias("view")).agg(F.max("defined_at").alias("defined_at"))
    done = flow_events.where(F.col("state") == "COMPLETED").groupBy("run_id", norm("dataset").alias("view")).agg(F.max("logged_at").alias("_at"))
    done = done.join(runs.select("run_id", "pipeline_id"), "run_id").groupBy(*key).agg(F.max("_at").alias("last_completed_at"))
    state = _checkpoint(keys.select(*key).join(defined, key).join(done, key, "left"))

    name = norm("read")
    own = F.concat("db", F.lit("."))
    local = F.when(F.startswith(name, own), F.substring(name, F.length(own) + 1, F.length(name))).otherwise(name)
    reads = keys.select(*key, "db", F.explode("reads").alias("read")).select(*key, local.alias("upstream")).where("view <> upstream").distinct()
    inputs = state.select("pipeline_id", F.col("view").alias("upstream"), F.col("last_completed_at").alias("_input_at"))
    edges = _checkpoint(reads.join(inputs, ["pipeline_id", "upstream"]))

    newest = edges.groupBy(*key).agg(F.max("_input_at").alias("_input_at"))
    reason = (
        F.when(F.col("last_completed_at").isNull(), "never_refreshed")
        .when(F.col("defined_at") > F.col("last_completed_at"), "redefined")
        .when(F.col("_input_at") > F.col("last_completed_at"), "input_newer")
    )
    found = _checkpoint(state.join(newest, key, "left").select(*key, reason.alias("reason")).where("reason is not null"))
    latest = found
    while not latest.isEmpty():
        readers = edges.join(latest.select("pipeline_id", F.col("view").alias("upstream")), ["pipeline_id", "upstream"], "left_semi")
        latest = _checkpoint(
            readers.select(*key).distinct().join(found, key, "left_anti").withColumn("reason", F.lit("input_outdated"))
        )
        found = _checkpoint(found.unionByName(latest))
    return found.join(state, key).select("pipeline_id", F.col("view").alias("view_name"), "reason", "last_completed_at")


SHUFFLE_KEY = "spark.sql.shuffle.partitions"
INT_MAX = 2_147_483_647


def shuffle_setting(specs: DataFrame, key: str = SHUFFLE_KEY) -> DataFrame:
    """Configured shuffle width per spec: the last pair with exactly ``key``
    whose trimmed value is a positive integer within INT range, else NULL.
    Pairs past the shorter of the two lists are ignored."""
    pairs = F.zip_with("conf_keys", "conf_values", lambda k, v: F.struct(k.alias("k"), v.alias("v")))

    def valid(p: Column) -> Column:
        text = F.regexp_replace(p["v"], r"^\s+|\s+$", "")
        value = text.cast("decimal(38,0)")
        return (p["k"] == F.lit(key)) & text.rlike(r"^[0-9]{1,38}$") & (value > 0) & (value <= F.lit(INT_MAX))

    good = F.filter(pairs, valid)
    last = F.element_at(good, -1)
    return specs.select(
        "pipeline_id",
        F.when(F.size(good) > 0, F.regexp_replace(last["v"], r"^\s+|\s+$", "").cast("decimal(38,0)").cast("int")).alias(
            "shuffle_partitions"
        ),
    )
