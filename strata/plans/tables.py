"""Databases and stored tables.

A stored table is replaced whole on every write. Its rows lie in a version of
their own, a table named after it, and the table itself is a view that names
the current version. :func:`overwrite_table` writes a new version and then
replaces the view, which is a single change in the catalog, schema and comment
included. Readers find the old rows or the new ones at any moment, whenever a
write fails or a crash cuts it short. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_MARK = "__version_"
VERSION_PROPERTY = "strata.version"
ADOPTED_MARK = f"{VERSION_MARK}adopted"


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for files a job must keep: the cluster's checkpoint folder
    (``spark.checkpoint.dir``) when set, else the SQL warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder
    so ``DataFrame.checkpoint()`` can cut lineage; returns the folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = storage_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def kept_rows(df: DataFrame, name: str, measure: Column | None = None) -> tuple[DataFrame, int | None]:
    """``df`` written to a new folder on shared storage and read back, and how
    many rows it has, or another aggregate of them. It cuts the lineage in one
    job, where ``checkpoint()`` and a count need three."""
    spark = df.sparkSession
    observation = Observation()
    path = f"{storage_root(spark)}/strata-kept/{unique_name(name)}"
    measure = F.count(F.lit(1)) if measure is None else measure
    df.observe(observation, measure.alias("measure")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["measure"]


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally with its files under ``location``.

    Repeating it is harmless; an existing database keeps its tables.
    """
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        statement += f" LOCATION {_sql_string(location)}"
    spark.sql(statement)


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database with all its tables; no error if it is absent.

    Spark deletes the files of the database's managed tables with it.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(database)} CASCADE")


def list_databases(spark: SparkSession) -> DataFrame:
    """Databases known to the session's catalog, in a column named ``namespace``."""
    return spark.sql("SHOW DATABASES").select(F.col("namespace"))


def database_state(spark: SparkSession, database: str) -> tuple[str, bool, int]:
    """``(name, exists, table_count)`` for one database; the versions of tables are not counted."""
    name = database.lower()
    exists = spark.catalog.databaseExists(name)
    count = 0
    if exists:
        count = sum(1 for t in spark.catalog.listTables(name) if VERSION_MARK not in t.name and not t.isTemporary)
    return name, exists, count


def database_state_frame(spark: SparkSession, database: str) -> DataFrame:
    name, exists, count = database_state(spark, database)
    return spark.createDataFrame(
        [(name, exists, count)], "database_name string, db_exists boolean, table_count bigint"
    )


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{_quote(database)}.{_quote(table)}")


def set_comment(spark: SparkSession, database: str, table: str, comment: str | None) -> None:
    """Set the comment of a table that :func:`overwrite_table` has not written."""
    if comment is None:
        return
    spark.sql(f"COMMENT ON TABLE {qualified(database, table)} IS {_sql_string(comment)}")


def table_comment(spark: SparkSession, database: str, table: str) -> str | None:
    return spark.catalog.getTable(f"{database}.{table}").description


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    comment: str | None = None,
    bucket_by: tuple[int, str] | None = None,
    observe: bool = False,
) -> int | None:
    """Replace ``database.table`` with the rows, schema and comment of this write.

    A failed write leaves the previous table as it was, and a retry starts
    clean. The version replaced is dropped last. With ``observe``, the number
    of rows written is measured during the write itself and returned.
    """
    restore_table(spark, database, table)
    version = f"{table}{VERSION_MARK}{uuid.uuid4().hex[:8]}"
    observation = None
    if observe:
        observation = Observation(f"rows_{version}")
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("error").format("parquet")
    if bucket_by is not None:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    try:
        writer.saveAsTable(qualified(database, version))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, version)}")
        raise
    if table_exists(spark, database, table) and not _is_view(spark, database, table):
        # made by other means, such as a registration of stored files
        spark.sql(f"ALTER TABLE {qualified(database, table)} RENAME TO {qualified(database, table + ADOPTED_MARK)}")
    _publish(spark, database, table, version, comment)
    for old in _versions(spark, database, table):
        if old != version.lower():
            spark.sql(f"DROP TABLE {qualified(database, old)}")
    return int(observation.get["rows"]) if observation is not None else None


def _is_view(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.getTable(qualified(database, table)).tableType == "VIEW"


def _publish(spark: SparkSession, database: str, table: str, version: str, comment: str | None = None) -> None:
    """Make ``version`` the current one of ``table``."""
    note = f"COMMENT {_sql_string(comment)} " if comment is not None else ""
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(database, table)} {note}"
        f"TBLPROPERTIES ({_sql_string(VERSION_PROPERTY)} = {_sql_string(version)}) AS SELECT * FROM {qualified(database, version)}"
    )


def _versions(spark: SparkSession, database: str, table: str) -> list[str]:
    prefix = f"{table}{VERSION_MARK}".lower()
    return [t.name for t in spark.catalog.listTables(_quote(database)) if t.name.startswith(prefix)]


def restore_table(spark: SparkSession, database: str, table: str) -> None:
    """Bring back a table of other make that a crash left without its name
    while its first overwrite was replacing it."""
    if not table_exists(spark, database, table) and table_exists(spark, database, table + ADOPTED_MARK):
        _publish(spark, database, table, table + ADOPTED_MARK)


def reattach_table(spark: SparkSession, database: str, table: str, location: str, comment: str | None = None) -> None:
    """Register stored Parquet files as ``database.table`` again, e.g. after a
    driver restart with an empty catalog. The schema is read from the files,
    and so are the partitions of a partitioned table."""
    create_database(spark, database)
    if table_exists(spark, database, table):
        return
    name = qualified(database, table)
    spark.catalog.createTable(name, path=location, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    set_comment(spark, database, table, comment)


def stored_name(spark: SparkSession, database: str, table: str) -> str:
    """Name of the table that holds the rows: the current version, if there are versions."""
    if not _is_view(spark, database, table):
        return table
    properties = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()
    return {row["key"]: row["value"] for row in properties}[VERSION_PROPERTY]


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Folder with the files of a stored table, or of its current version."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, stored_name(spark, database, table))}").collect()
    return {row["col_name"]: row["data_type"] for row in rows}.get("Location")


__all__ = [
    "storage_root",
    "ensure_checkpoint_dir",
    "create_database",
    "drop_database",
    "list_databases",
    "database_state",
    "database_state_frame",
    "overwrite_table",
    "reattach_table",
    "set_comment",
    "table_comment",
    "qualified",
]
