"""Appending to stored tables, and merging the small files that this leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.landing import folder_files
from strata.plans.tables import overwrite_table, qualified, stored_name, table_comment, table_exists, table_location

TARGET_BYTES = 128 * 1024 * 1024


def append_rows(rows: DataFrame, database: str, table: str) -> None:
    """Add rows to a table in files of their own; a table that does not exist is created."""
    spark = rows.sparkSession
    if not table_exists(spark, database, table):
        overwrite_table(spark, rows, database, table)
        return
    rows.write.mode("append").format("parquet").saveAsTable(qualified(database, stored_name(spark, database, table)))


def file_state(spark: SparkSession, database: str, table: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """One row on the files of a table: ``file_count``, ``small_files`` (below
    half of ``target_bytes``), ``total_bytes`` and ``largest_bytes``. The files
    are listed, not read."""
    small = F.col("length") < target_bytes / 2
    return folder_files(spark, table_location(spark, database, table)).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count(F.when(small, F.lit(1))).alias("small_files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
        F.coalesce(F.max("length"), F.lit(0)).alias("largest_bytes"),
    )


def compact_table(
    spark: SparkSession, database: str, table: str, target_bytes: int = TARGET_BYTES, order_by: tuple[str, ...] = ()
) -> int:
    """Write a table again in files of about ``target_bytes``; returns how often it was written.

    A table with at most one small file and none over twice the target stays
    as it is. The new files replace the old ones in one catalog change, so a
    crash leaves every row readable once. With ``order_by``, files hold
    neighbouring rows, which lets later reads skip files. Merged rows may take
    less space than before or be spread unevenly; then they are written again
    in even shares, by their true size.
    """
    shares = [lambda rows, n: rows.repartition(n)] * 2
    if order_by:
        shares.insert(0, lambda rows, n: rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    for written, share in enumerate(shares):
        files = file_state(spark, database, table, target_bytes).first()
        if files["small_files"] <= 1 and files["largest_bytes"] <= 2 * target_bytes:
            return written
        rows = share(spark.table(qualified(database, table)), max(1, round(files["total_bytes"] / target_bytes)))
        overwrite_table(spark, rows, database, table, table_comment(spark, database, table))
    return len(shares)
