"""Document quality from a factorisation machine.

The features of a text are its hashed words, scaled to unit length, and
statistics of its structure. A factorisation machine adds to a linear score
the interactions of all feature pairs through short factor vectors; the
sum-of-squares identity gives their total in time linear in the features.

Only the fit uses labels. It reads at most ``sample`` labelled rows, picked by
a hash of their id, so a corpus of any size trains the same model in the same
time. Every text is scored whole.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.plans.tables import storage_root

SAMPLE_ROWS = 8000
THRESHOLD = 0.3
WORD_FEATURES = 1 << 12
WHITE_SPACE = "[ \\t-\\r]+"
STRUCTURE = ["length", "word_length", "capitals", "digits", "symbols", "new_words", "new_lines", "line_breaks"]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def features(documents: DataFrame) -> DataFrame:
    """The whole row as ``document``, with the words and structure statistics of its text.

    All statistics lie between 0 and about 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.struct(*documents.columns).alias("document"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    chars, words = F.greatest(F.length("text"), F.lit(1)), F.greatest(F.size("words"), F.lit(1))
    lines = F.split("text", "\n")

    def share(pattern: str) -> Column:
        return (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))) / chars

    return rows.select(
        "document",
        "words",
        (F.log1p(F.size("words")) / 10).alias("length"),
        F.least(chars / words / 20, F.lit(1.0)).alias("word_length"),
        share("\\p{Lu}+").alias("capitals"),
        share("[0-9]+").alias("digits"),
        share("[^\\p{L}0-9\\s.,]+").alias("symbols"),
        (F.size(F.array_distinct("words")) / words).alias("new_words"),
        (F.size(F.array_distinct(lines)) / F.size(lines)).alias("new_lines"),
        F.least(F.size(lines) / words, F.lit(1.0)).alias("line_breaks"),
    )


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> PipelineModel | None:
    """Fit on at most ``sample`` labelled documents outside the held-out fifth.

    Rows with a null id or label are ignored. None if fewer than two classes
    are left to learn from.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out())
    chosen = (
        known.groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = stored(features(texts).withColumn("quality", F.col("document.quality")).drop("document"), "quality_sample")
    rows = rows.coalesce(4).persist()
    if rows.select("quality").distinct().count() < 2:
        rows.unpersist()
        return None
    steps = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="word_vector"),
        VectorAssembler(inputCols=["word_vector", *STRUCTURE], outputCol="features"),
        FMClassifier(labelCol="quality", factorSize=4, maxIter=80, stepSize=0.2, regParam=1e-4, seed=11),
    ]
    model = Pipeline(stages=steps).fit(rows)
    rows.unpersist()
    # A fresh model holds its training summary and with it the session, which tasks cannot always carry.
    folder = f"{storage_root(documents.sparkSession)}/strata-corpus/quality-model-{uuid.uuid4().hex}"
    model.save(folder)
    return PipelineModel.load(folder)


def with_score(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Every row as ``document`` with its ``score`` from 0 to 1; 1 throughout without a model."""
    if model is None:
        return documents.select(F.struct(*documents.columns).alias("document"), F.lit(1.0).alias("score"))
    return model.transform(features(documents)).select("document", vector_to_array("probability")[1].alias("score"))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``predicted`` is 1 for scores of at least 0.3. Other columns of both tables
    are ignored; repeated rows are scored alike; no documents give no rows.
    """
    rows = documents.select("doc_id", "text")
    return with_score(rows, fit_quality(rows, labels)).select(
        "document.doc_id",
        held_out("document.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least 0.3, in the same columns."""
    return with_score(documents, fit_quality(documents, labels)).where(F.col("score") >= THRESHOLD).select("document.*")
