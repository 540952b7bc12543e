"""Materialized views and their refresh.

A view is a function from a :class:`RefreshContext` to a DataFrame. It reads
other datasets only through ``ctx.read(name)``; that is how dependencies are
found, with no planner and no declared order:

* during a refresh, reading a view that is due and not yet written in this
  run writes it first, then returns the stored table; so every view reads its
  inputs as freshly written, and each is written exactly once;
* during validation (a dry run), reading a view returns its lazy DataFrame
  and only the schema is touched, so analysis errors (a missing table, an
  unknown column) surface without starting a Spark job or touching a table.

Meeting a view that is already being built is a cycle. A refresh can be
gated on validation, limited to a selection of views, and run under
pipeline-scoped SQL settings that are restored afterwards. It reports each
view's outcome; views downstream of a failure are skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strata.plans.tables import create_database, overwrite_table, qualified, table_exists

_log = logging.getLogger(__name__)

COMPLETED = "COMPLETED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

REPORT_SCHEMA = "dataset string, status string, row_count bigint"
PROBLEM_SCHEMA = "view_name string, problem string, subject string"


@dataclass(frozen=True)
class View:
    """A named query stored as a table with an optional comment."""

    name: str
    query: Callable[[RefreshContext], DataFrame]
    comment: str | None = None
    bucket_by: tuple[int, str] | None = None


@dataclass
class Pipeline:
    """A set of views stored in one database."""

    name: str
    database: str
    views: Sequence[View]
    location: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        seen: set[str] = set()
        for v in self.views:
            key = v.name.lower()
            if key in seen:
                raise ValueError(f"view {v.name!r} is defined more than once in pipeline {self.name!r}")
            seen.add(key)

    def view(self, name: str) -> View | None:
        key = name.lower()
        for v in self.views:
            if v.name.lower() == key:
                return v
        return None

    def local_name(self, name: str) -> str | None:
        """The view a read name refers to: bare, or qualified with this pipeline's database."""
        text = name.strip()
        if "." in text:
            db, _, rest = text.rpartition(".")
            if db.strip("`").lower() != self.database.lower():
                return None
            text = rest
        v = self.view(text.strip("`"))
        return v.name if v else None


class CycleError(Exception):
    def __init__(self, path: Sequence[str]):
        self.path = list(path)
        super().__init__("dependency cycle: " + " -> ".join(self.path))


class UpstreamFailed(Exception):
    def __init__(self, upstream: str):
        self.upstream = upstream
        super().__init__(f"upstream view {upstream!r} failed")


class ValidationFailed(Exception):
    """Raised by a gated refresh; ``problems`` lists ``(view, problem, subject)``."""

    def __init__(self, pipeline: str, problems: list[tuple[str, str, str | None]]):
        self.pipeline = pipeline
        self.problems = problems
        detail = "; ".join(f"{v}: {p}" + (f" {s}" if s else "") for v, p, s in problems)
        super().__init__(f"pipeline {pipeline!r} does not resolve: {detail}")


class RefreshFailed(Exception):
    """Raised after a refresh in which a view failed; ``report`` has every outcome."""

    def __init__(self, report: list[tuple[str, str, int | None]], errors: dict[str, BaseException]):
        self.report = report
        self.errors = errors
        failed = ", ".join(f"{k}: {type(e).__name__}: {e}" for k, e in errors.items())
        super().__init__(f"refresh failed: {failed}")


class RefreshContext:
    """What a view function sees: ``read`` for inputs, ``params`` for run
    parameters, ``spark`` for the session."""

    def __init__(self, spark: SparkSession, pipeline: Pipeline, params: Mapping[str, Any], reader):
        self.spark = spark
        self.pipeline = pipeline
        self.params = dict(params)
        self._reader = reader

    def read(self, name: str) -> DataFrame:
        return self._reader(name)


def _read_external(spark: SparkSession, pipeline: Pipeline, name: str) -> DataFrame:
    """A dataset that is not a view of the pipeline: a catalog table, bare
    names first looked up in the pipeline's database."""
    text = name.strip()
    if "." not in text and spark.catalog.databaseExists(pipeline.database) and table_exists(
        spark, pipeline.database, text
    ):
        return spark.table(qualified(pipeline.database, text))
    return spark.table(text)


def validate(
    spark: SparkSession,
    pipeline: Pipeline,
    params: Mapping[str, Any] | None = None,
    stored: Iterable[str] = (),
) -> list[tuple[str, str, str | None]]:
    """Dry run: build every view lazily and resolve its schema.

    Returns ``(view, problem, subject)`` for each view that does not resolve:
    ``missing_input`` names the table nothing produces, ``unknown_column``
    the column, ``cycle`` the views on the cycle, ``upstream_invalid`` an
    input view that itself fails. Views named in ``stored`` are read as
    stored tables (as a selective refresh will), so a missing stored input is
    reported too. No rows are read or written and the database is not created.
    """
    from_storage = {pipeline.local_name(n) for n in stored} - {None}
    built: dict[str, DataFrame] = {}
    broken: dict[str, tuple[str, str | None]] = {}
    in_progress: list[str] = []

    def build(name: str) -> DataFrame:
        if name in built:
            return built[name]
        if name in broken:
            raise UpstreamFailed(name)
        if name in in_progress:
            raise CycleError(in_progress[in_progress.index(name):] + [name])
        in_progress.append(name)
        try:
            df = pipeline.view(name).query(ctx)
            _ = df.schema  # resolves the plan: analysis only, no job
            built[name] = df
            return df
        except AnalysisException as e:
            broken[name] = _classify(e)
            raise UpstreamFailed(name) from None
        except UpstreamFailed as e:
            broken[name] = ("upstream_invalid", e.upstream)
            raise UpstreamFailed(name) from None
        except CycleError as e:
            broken[name] = ("cycle", " -> ".join(e.path))
            if name == e.path[0]:
                raise UpstreamFailed(name) from None
            raise
        except Exception as e:
            broken[name] = ("definition_error", f"{type(e).__name__}: {e}")
            raise UpstreamFailed(name) from None
        finally:
            in_progress.pop()

    def reader(name: str) -> DataFrame:
        local = pipeline.local_name(name)
        if local is not None and local in from_storage:
            return spark.table(qualified(pipeline.database, local))
        if local is not None:
            return build(local)
        return _read_external(spark, pipeline, name)

    ctx = RefreshContext(spark, pipeline, params or {}, reader)
    for v in pipeline.views:
        if v.name in built or v.name in broken or v.name in from_storage:
            continue
        try:
            build(v.name)
        except UpstreamFailed:
            pass
    return [(v.name, *broken[v.name]) for v in pipeline.views if v.name in broken]


def _classify(e: AnalysisException) -> tuple[str, str | None]:
    condition = getattr(e, "getCondition", lambda: None)() or ""
    params = getattr(e, "getMessageParameters", lambda: None)() or {}
    if "TABLE_OR_VIEW_NOT_FOUND" in condition:
        return "missing_input", params.get("relationName", str(e)).strip("`")
    if "UNRESOLVED_COLUMN" in condition or "FIELD_NOT_FOUND" in condition:
        return "unknown_column", params.get("objectName", params.get("fieldName", str(e))).strip("`")
    return "analysis_error", str(e).splitlines()[0]


def validation_report(spark: SparkSession, pipeline: Pipeline, params: Mapping[str, Any] | None = None) -> DataFrame:
    return spark.createDataFrame(validate(spark, pipeline, params), PROBLEM_SCHEMA)


class Settings:
    """Set SQL settings for the duration of a block and restore the caller's values."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, str]):
        self.spark = spark
        self.settings = dict(settings)
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, str(value))
        return self

    def __exit__(self, *exc):
        for key, old in self.saved.items():
            if old is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, old)
        return False


def refresh(
    spark: SparkSession,
    pipeline: Pipeline,
    selection: Iterable[str] | None = None,
    full_refresh: bool = False,
    gate: bool = True,
    settings: Mapping[str, str] | None = None,
    params: Mapping[str, Any] | None = None,
) -> list[tuple[str, str, int | None]]:
    """Refresh the pipeline's views and return ``(dataset, status, rows_written)``.

    * ``selection``: refresh only these views, reading every other input as
      stored. Unknown names, or a selection with ``full_refresh``, are
      rejected before anything is written.
    * ``full_refresh``: recompute every view from scratch; each table's rows
      and schema are replaced whatever they held before.
    * ``gate``: validate first; if any view does not resolve, raise
      :class:`ValidationFailed` and touch no table (the database is not even
      created).
    * ``settings``: SQL settings in force during the refresh (the pipeline's
      own first, then these), restored afterwards, also on failure.
    * ``params``: run parameters, visible to views as ``ctx.params``.

    A view that fails is reported FAILED, every view that reads it (directly
    or not) SKIPPED, the others still run, and :class:`RefreshFailed` is
    raised after the report is complete.
    """
    selected = None
    if selection is not None:
        selected = list(selection)
        if full_refresh and selected:
            raise ValueError("a full refresh cannot be combined with a selection of views")
        unknown = [s for s in selected if pipeline.local_name(s) is None]
        if unknown:
            raise ValueError(f"unknown views in selection: {unknown}")
        selected = [pipeline.local_name(s) for s in selected]
    due = {v.name for v in pipeline.views} if selected is None else set(selected)

    run_params = dict(params or {})
    conf = {**dict(pipeline.settings), **dict(settings or {})}
    with Settings(spark, conf):
        if gate:
            stored = [v.name for v in pipeline.views if v.name not in due]
            problems = validate(spark, pipeline, run_params, stored=stored)
            if problems:
                raise ValidationFailed(pipeline.name, problems)
        create_database(spark, pipeline.database, pipeline.location)

        status: dict[str, tuple[str, int | None]] = {}
        errors: dict[str, BaseException] = {}
        in_progress: list[str] = []

        def materialize(name: str) -> None:
            if name in status:
                if status[name][0] != COMPLETED:
                    raise UpstreamFailed(name)
                return
            if name in in_progress:
                raise CycleError(in_progress[in_progress.index(name):] + [name])
            in_progress.append(name)
            view = pipeline.view(name)
            try:
                df = view.query(ctx)
                rows = overwrite_table(
                    spark, df, pipeline.database, view.name, view.comment, view.bucket_by, observe=True
                )
                status[name] = (COMPLETED, rows)
            except UpstreamFailed:
                status[name] = (SKIPPED, None)
                raise
            except Exception as e:
                status[name] = (FAILED, None)
                errors[name] = e
                raise UpstreamFailed(name) from e
            finally:
                in_progress.pop()

        def reader(name: str) -> DataFrame:
            local = pipeline.local_name(name)
            if local is None:
                return _read_external(spark, pipeline, name)
            if local in due:
                materialize(local)
            return spark.table(qualified(pipeline.database, local))

        ctx = RefreshContext(spark, pipeline, run_params, reader)
        for v in pipeline.views:
            if v.name not in due or v.name in status:
                continue
            try:
                materialize(v.name)
            except UpstreamFailed:
                pass

        report = [(v.name, *status[v.name]) for v in pipeline.views if v.name in status]
        if errors:
            raise RefreshFailed(report, errors)
        return report


def report_frame(spark: SparkSession, report: list[tuple[str, str, int | None]]) -> DataFrame:
    """A refresh report as a DataFrame ``(dataset, status, row_count)``."""
    return spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_report(spark: SparkSession, pipeline: Pipeline, **kwargs) -> DataFrame:
    """Refresh and return the report as a DataFrame.

    On failure the complete report (FAILED and SKIPPED rows included) is
    logged and :class:`RefreshFailed` is raised, carrying the same rows.
    """
    try:
        report = refresh(spark, pipeline, **kwargs)
    except RefreshFailed as e:
        for dataset, state, rows in e.report:
            _log.error("refresh of %s: %s %s", dataset, state, "" if rows is None else rows)
        raise
    return report_frame(spark, report)
