"""How likely a refresh run is to fail, judged when it is about to start.

Boosted trees learn from earlier runs and are measured on later ones. They see
only what is known before a run starts: the request itself, the pipeline's
size, the state of cluster and inputs at the last check, and how often the
pipeline failed on the days before. Conditions work together (little disk is
harmless with little input), which trees can express.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.events import utc_date
from strata.plans.tables import kept_rows

CONDITIONS = ("workers_ready", "free_disk_gb", "input_bytes", "edited_views")
FEATURES = [*CONDITIONS, "checked", "full", "selected", "manual", "arrival", "dry", "views", "runs_known", "failed_before"]
LEARNED_SHARE = 0.7


def failure_history(runs: DataFrame) -> DataFrame:
    """Per pipeline and day: runs that ended on earlier days, and how many of them failed.

    Runs are first counted by day, so a busy pipeline brings one row a day.
    """
    ended = runs.where("finished_at is not null").groupBy("pipeline_id", utc_date("finished_at").alias("day"))
    daily = ended.agg(F.count("*").alias("runs"), F.count(F.when(F.col("failed") == 1, 1)).alias("failures"))
    started = runs.select("pipeline_id", utc_date("started_at").alias("day")).distinct()
    before = Window.partitionBy("pipeline_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return started.join(daily, ["pipeline_id", "day"], "full_outer").select(
        "pipeline_id", "day", F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("runs_known"),
        F.coalesce(F.sum("failures").over(before), F.lit(0)).alias("failures"),
    )


def run_features(runs: DataFrame, conditions: DataFrame, views: DataFrame) -> DataFrame:
    """One row per run with its features and ``failed`` (1, 0, or null where the outcome is open)."""
    status = F.upper(F.btrim("status"))
    runs = runs.withColumn("failed", F.when(status == "FAILED", 1.0).when(status == "COMPLETED", 0.0))
    sizes = views.groupBy("pipeline_id").agg(F.count("*").alias("views"))
    known = [F.when(F.col(c) >= 0, F.col(c)).cast("double").alias(c) for c in CONDITIONS]
    last = conditions.groupBy("run_id").agg(F.max_by(F.struct(*known), F.struct("checked_at", *known)).alias("state"))
    history = failure_history(runs)
    usual = history.agg((F.sum("failures") + 1) / (F.sum("runs_known") + 10)).first()[0] or 0.1
    joined = (
        runs.withColumn("day", utc_date("started_at"))
        .join(history, ["pipeline_id", "day"], "left")
        .join(sizes, "pipeline_id", "left")
        .join(last, "run_id", "left")
    )
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    return joined.select(
        "run_id", "pipeline_id", "started_at", "failed",
        *(F.coalesce(f"state.{c}", F.lit(-1.0)).alias(c) for c in CONDITIONS),
        flag(F.col("state").isNotNull()).alias("checked"),
        flag(F.col("full_refresh")).alias("full"),
        F.coalesce(F.size("selection"), F.lit(0)).alias("selected"),
        flag(F.col("trigger_kind") == "manual").alias("manual"),
        flag(F.col("trigger_kind") == "file_arrival").alias("arrival"),
        flag(F.col("command") == "dry-run").alias("dry"),
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("runs_known", F.lit(0)).alias("runs_known"),
        ((F.coalesce("failures", F.lit(0)) + 10 * usual) / (F.coalesce("runs_known", F.lit(0)) + 10)).alias("failed_before"),
    )


def failure_risk(runs: DataFrame, conditions: DataFrame, views: DataFrame) -> DataFrame:
    """Risk of every run with a start: ``run_id``, ``pipeline_id``, ``started_at``,
    ``failed``, ``learned`` (whether the model saw its outcome) and ``risk`` (0 to 1).

    The model learns from the first 70 % of the time line; all later runs test
    it. Where the learned runs have a single outcome, its share is the risk.
    """
    rows, _ = kept_rows(run_features(runs.where("started_at is not null"), conditions, views), "run_features")
    cut = rows.agg(F.percentile_approx(F.unix_micros("started_at"), LEARNED_SHARE)).first()[0]
    early = F.unix_micros("started_at") <= F.lit(cut)
    rows = rows.withColumn("learned", F.coalesce(early & F.col("failed").isNotNull(), F.lit(False)))
    result = ["run_id", "pipeline_id", "started_at", "failed", "learned", "risk"]
    outcomes = [row[0] for row in rows.where("learned").select("failed").distinct().collect()]
    if len(outcomes) < 2:
        return rows.withColumn("risk", F.lit(outcomes[0] if outcomes else 0.0)).select(result)
    gathered = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    trees = GBTClassifier(labelCol="failed", maxIter=30, maxDepth=4, stepSize=0.15, subsamplingRate=0.8, seed=11)
    model = trees.fit(gathered.where("learned").select("features", "failed"))
    return model.transform(gathered).withColumn("risk", vector_to_array("probability")[1]).select(result)


def later_accuracy(scored: DataFrame) -> float:
    """Chance that, of two runs the model has not learned from, the one that failed has the higher risk."""
    tested = scored.where("not learned and failed is not null")
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="failed").evaluate(tested)
