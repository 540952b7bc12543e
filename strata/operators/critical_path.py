"""The chain of dependent flows that bounds a refresh run's time."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from strata.operators.flowlog import flow_durations
from strata.operators.graph import norm, pipelines


def longest_chain(times: dict[str, int], waits: list[tuple[str, str]]) -> tuple[int, list[str]] | None:
    """The greatest total time over any chain of flows, and that chain in order.

    ``waits`` pairs a flow with one it waits for; pairs with flows that have no
    time do not count. None if a flow waits for itself, directly or not.
    """
    waiting, left = defaultdict(list), dict.fromkeys(times, 0)
    for flow, earlier in set(waits):
        if flow in times and earlier in times:
            waiting[earlier].append(flow)
            left[flow] += 1
    before: dict[str, str | None] = dict.fromkeys(times)
    total = dict(times)
    ready = [flow for flow in times if not left[flow]]
    for flow in ready:  # grows while flows become ready
        for later in waiting[flow]:
            if before[later] is None or total[flow] + times[later] > total[later]:
                total[later], before[later] = total[flow] + times[later], flow
            left[later] -= 1
            if not left[later]:
                ready.append(later)
    if len(ready) < len(times):
        return None
    flow = max(total, key=total.__getitem__)
    longest, chain = total[flow], []
    while flow is not None:
        chain.append(flow)
        flow = before[flow]
    return longest, chain[::-1]


@F.pandas_udf(StructType().add("critical_ms", LongType()).add("chain", ArrayType(StringType())))
def _critical(flows: pd.Series, waits: pd.Series) -> pd.DataFrame:
    found = []
    for flow_list, wait_list in zip(flows, waits):
        times = {flow["dataset"]: int(flow["ms"]) for flow in flow_list}
        pairs = [] if wait_list is None else [(w["flow"], w["earlier"]) for w in wait_list]
        found.append(longest_chain(times, pairs) or (None, None))
    return pd.DataFrame({"critical_ms": pd.array([f[0] for f in found], "Int64"), "chain": [f[1] for f in found]})


def view_waits(views: DataFrame, specs: DataFrame) -> DataFrame:
    """For each pipeline, pairs of a view and a name it reads, which may be
    written with the pipeline's own database in front."""
    reads = views.join(pipelines(specs), "pipeline_id", "left").select(
        "pipeline_id", "db", norm("view_name").alias("flow"), F.explode("reads").alias("read")
    )
    name, own = norm("read"), F.concat("db", F.lit("."))
    local = F.when(name.startswith(own), F.substr(name, F.length(own) + 1))
    pairs = reads.select("pipeline_id", "flow", F.explode(F.array_compact(F.array(name, local))).alias("earlier"))
    return pairs.groupBy("pipeline_id").agg(F.collect_set(F.struct("flow", "earlier")).alias("waits"))


def refresh_critical_path(runs: DataFrame, flow_events: DataFrame, views: DataFrame, specs: DataFrame) -> DataFrame:
    """For each refresh run, the time of all its flows and of the longest chain
    in which each flow waits for the one before: no number of workers makes
    the run faster than that. Runs whose flows wait for each other in a circle
    are left out. One row holds one run's flows, at most one for each view.
    """
    flows = flow_durations(flow_events.withColumn("dataset", norm("dataset"))).select(
        "run_id", "dataset", F.greatest("duration_ms", F.lit(0)).alias("ms")
    )
    per_run = flows.groupBy("run_id").agg(F.sum("ms").alias("total_ms"), F.collect_list(F.struct("dataset", "ms")).alias("flows"))
    return (
        runs.select("run_id", "pipeline_id")
        .join(per_run, "run_id")
        .join(view_waits(views, specs), "pipeline_id", "left")
        .select("run_id", "pipeline_id", "total_ms", _critical("flows", "waits").alias("path"))
        .select("run_id", "pipeline_id", "total_ms", "path.*")
        .where(F.col("chain").isNotNull())
    )
