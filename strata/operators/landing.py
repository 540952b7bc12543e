"""The landing area: which landed files are markers, which are still
pending against the consumed-files ledger, and how landed lines load as
bronze events.

A file version is ``(path, modification_time, length)``; a file landed again
under the same name is a new version. Pending versions are an anti-join of
the listing against the ledger, so consuming a version never hides a later
landing of the same name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.events import utc_date, whole_seconds_between
from strata.functions.landing import DEFAULT_PREFIX, DEFAULT_SUFFIX, LINE_BLANK, LINE_INVALID, LINE_VALID, is_marker, parse_lines
from strata.plans.tables import kept_rows
from strata.plans.views import Settings

VERSION_KEY = ("path", "modification_time", "length")
LANDED_BRONZE_COLUMNS = ("id", "event_type", "amount", "event_ts", "path", "modification_time", "line_no")


def marker_versions(listing: DataFrame, prefix: str = DEFAULT_PREFIX, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Distinct marker versions in a listing (repeated listing rows count once)."""
    return listing.where(is_marker("path", "length", prefix, suffix)).select(*VERSION_KEY).distinct()


def pending_versions(listing: DataFrame, ledger: DataFrame, **match) -> DataFrame:
    """Marker versions not yet recorded in the ledger."""
    return marker_versions(listing, **match).join(ledger.select(*VERSION_KEY), list(VERSION_KEY), "left_anti")


def landing_backlog(listing: DataFrame, ledger: DataFrame, **match) -> DataFrame:
    """Pending versions with their wait, in whole seconds, up to the latest
    modification time anywhere in the listing."""
    latest = listing.agg(F.max("modification_time").alias("m")).first()["m"]
    return pending_versions(listing, ledger, **match).withColumn(
        "age_seconds", whole_seconds_between(F.col("modification_time"), F.lit(latest))
    )


def landing_daily_volume(listing: DataFrame, **match) -> DataFrame:
    """Marker versions and their bytes per UTC day of modification time."""
    return (
        marker_versions(listing, **match)
        .groupBy(utc_date("modification_time").alias("landing_date"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes"))
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per version: its earliest ``consumed_at`` and that row's
    ``run_id`` (the smallest on a tie). Rows without a path are dropped."""
    first = F.min(F.struct(F.col("consumed_at"), F.col("run_id")))
    return (
        ledger.where(F.col("path").isNotNull())
        .groupBy(*VERSION_KEY)
        .agg(first.alias("_f"))
        .select(*VERSION_KEY, F.col("_f.consumed_at").alias("consumed_at"), F.col("_f.run_id").alias("run_id"))
    )


def ledger_versions(ledger: DataFrame) -> DataFrame:
    return ledger.select(*VERSION_KEY).distinct()


def lines_of_markers(lines: DataFrame, listing: DataFrame, **match) -> DataFrame:
    """Landed lines that belong to a marker version (joined on path and
    modification time)."""
    versions = marker_versions(listing, **match).select("path", "modification_time").distinct()
    return lines.join(versions, ["path", "modification_time"], "left_semi")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with ``line_kind`` and the parsed event fields."""
    return parse_lines(lines, "body")


def landed_bronze(classified: DataFrame) -> DataFrame:
    """Valid lines as bronze rows, keyed by their file version and line."""
    return classified.where(F.col("line_kind") == LINE_VALID).select(*LANDED_BRONZE_COLUMNS)


def landed_rejects(classified: DataFrame) -> DataFrame:
    """Lines that do not parse, for the quarantine table; blank lines are neither loaded nor kept."""
    return classified.where(F.col("line_kind") == LINE_INVALID).select(
        "path", "modification_time", "line_no", "body"
    )


def landed_file_quality(classified: DataFrame) -> DataFrame:
    """Per file version with lines: total, valid, invalid and blank lines."""
    kind = F.col("line_kind")
    return classified.groupBy("path", "modification_time").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(kind == LINE_VALID, F.lit(1))).alias("valid_lines"),
        F.count(F.when(kind == LINE_INVALID, F.lit(1))).alias("invalid_lines"),
        F.count(F.when(kind == LINE_BLANK, F.lit(1))).alias("blank_lines"),
    )


def listed_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """The files in a folder, at any depth: ``path``, ``modification_time`` and
    ``length``, stored as rows. Their contents are not read, and a folder that
    does not exist has no files.

    Spark starts a task for each folder inside and for every few files, which
    takes far longer than listing them. Here it takes no more tasks than a
    shuffle has, however many files there are.
    """
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    with Settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks, "spark.sql.files.maxPartitionNum": tasks}):
        try:
            files = spark.read.format("binaryFile").options(recursiveFileLookup=True, **options).load(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], "path string, modification_time timestamp, length bigint")
        return kept_rows(files.select("path", F.col("modificationTime").alias("modification_time"), "length"), "files")[0]


def scan_landing_dir(spark, directory: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """List marker files under a directory without reading their content.

    Spark's listing skips names starting with '_' or '.' and empty files are
    dropped, matching :func:`strata.functions.landing.is_marker`. A missing
    directory means no arrivals.
    """
    return listed_files(spark, directory, pathGlobFilter=f"*{suffix}").where(F.col("length") > 0)


# DuckDB statements over the input tables that state what these queries return.
MARKER_VERSIONS_SQL = """
SELECT DISTINCT path, modification_time, length
FROM landing_files
WHERE starts_with(path, 's3a://landing-zone-example/incoming/')
  AND ends_with(regexp_extract(path, '[^/]*$'), '.json')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND length > 0
"""

DAILY_VOLUME_SQL = f"""
SELECT CAST(timezone('UTC', modification_time) AS DATE) AS landing_date, count(*) AS files, sum(length) AS total_bytes
FROM ({MARKER_VERSIONS_SQL})
GROUP BY 1
"""

LEDGER_COMPACT_SQL = """
SELECT path, modification_time, length, min(consumed_at) AS consumed_at,
       arg_min(run_id, (consumed_at, run_id)) AS run_id
FROM consumed_files
WHERE path IS NOT NULL
GROUP BY path, modification_time, length
"""


NAME_FOLDER = "landed_path"


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in a landing folder, at any depth: ``path``,
    ``modification_time`` and ``length``. Their contents are not read, and a
    folder that does not exist has no files.

    A file inside a folder named ``landed_path=<name>`` is listed under that
    name. Partitioned writers keep object names this way that a file system
    would not allow, with special characters as ``%`` and two digits.
    """
    name = F.regexp_extract("path", f"/{NAME_FOLDER}=([^/]*)/", 1)
    name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return listed_files(spark, folder).withColumn("path", F.when(name != "", name).otherwise(F.col("path")))


def compare_with_listing(files: DataFrame, listing: DataFrame, **match) -> DataFrame:
    """Markers found in a folder against those in a listing, one row for each
    path: ``in_folder``, ``in_listing`` and ``file_bytes``, the size of the
    file found (null if none). Repeated rows of the listing change nothing."""
    found = files.where(is_marker(**match)).groupBy("path").agg(F.sum("length").alias("file_bytes"))
    listed = listing.where(is_marker(**match)).select("path", F.lit(True).alias("listed")).distinct()
    return found.join(listed, "path", "full_outer").select(
        "path", F.col("file_bytes").isNotNull().alias("in_folder"), F.col("listed").isNotNull().alias("in_listing"), "file_bytes"
    )
