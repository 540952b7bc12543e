"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, written to shared storage and
read back: documents of good quality, without the lines that many of them
repeat, one of each group of near-duplicates, free of benchmark passages, and
at last packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import drop_contaminated
from strata.llm.jobs import checked_pieces
from strata.llm.line_runs import drop_repeated_lines
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.packing import packed
from strata.llm.quality import drop_low_quality
from strata.llm.storage import stored
from strata.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and place; ``packing.sequences`` joins them to whole sequences."""
    return packed(checked_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", good_quality),
    ("line dedup", fresh_lines),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
