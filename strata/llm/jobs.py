"""Ready-made corpus jobs over a folder of stored input tables.

Every job takes a session and the folder that holds ``<name>.parquet`` and
returns one row for each input row unless it says otherwise.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.count_tree import similar_documents
from strata.llm.decontamination import benchmark_passages
from strata.llm.fill_in_middle import fill_in_middle, restored
from strata.llm.importance import quality_rules
from strata.llm.licences import known_licences, licence_scan
from strata.llm.line_runs import line_report
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import packed
from strata.llm.pseudonyms import pseudonymise
from strata.llm.quality import quality_scores
from strata.llm.tokens import token_pieces
from strata.llm.urls import judge_urls
from strata.llm.vector_codes import code_report
from strata.llm.warc import archived_pages, write_archives
from strata.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared five-word shingles, and which one stays."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a model fitted on the labelled ones."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the lines that many documents repeat."""
    return line_report(read_table(spark, tables_dir, "documents"))


def leaked_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, one row for each document and item."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 1024 tokens, with a checksum instead of the ids."""
    return packed(checked_pieces(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"]).drop("tokens"))


def checked_pieces(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token pieces of ``documents`` with a checksum of their token ids."""
    return token_pieces(documents, tokenizer_dir).withColumn("ids_crc32", F.crc32("tokens"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether it reads like a trusted one."""
    return quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts that every document holds."""
    return licence_scan(read_table(spark, tables_dir, "documents"), known_licences(spark))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in WARC archives that were just written from them."""
    return archived_pages(spark, write_archives(read_table(spark, tables_dir, "pages")))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal values.

    The key comes from the setting ``spark.strata.pseudonymKey``; without it
    each run draws its own, and its pseudonyms cannot be reversed.
    """
    key = spark.conf.get("spark.strata.pseudonymKey", None)
    return pseudonymise(read_table(spark, tables_dir, "documents"), key.encode() if key else secrets.token_bytes(32))


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document prepared for infilling, with checksums of its output and of the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return rows.withColumns({"output_sha256": digest(F.col("output")), "restored_sha256": digest(restored())}).drop("output")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short code of every usable embedding, with its error and that of its label."""
    return code_report(read_table(spark, tables_dir, "embeddings"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hang together by links between very similar texts."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
