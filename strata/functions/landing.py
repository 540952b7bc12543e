"""Column rules for landed files: which listed objects are markers, and how a
landed text line classifies as a bronze event.

Line parsing is done on the JVM with Spark's variant type: ``try_parse_json``
returns NULL for text that is not JSON, and ``schema_of_variant`` tells a JSON
integer from a decimal, a string from a number, and an explicit ``null``
(``VOID``) from an absent key (SQL NULL). That gives strict typing without a
Python parser.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where markers land and what their names look like.
DEFAULT_PREFIX = "s3a://landing-zone-example/incoming/"
DEFAULT_SUFFIX = ".json"

BYTE_ORDER_MARK = "\ufeff"

# Accepted text form of an event time: date, 'T' or space, time, optional
# fraction, optional 'Z'; always read as UTC.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

LINE_VALID = "valid"
LINE_INVALID = "invalid"
LINE_BLANK = "blank"


def file_name(path: str | Column = "path") -> Column:
    """Text after the last '/' of an object path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def is_marker(
    path: str | Column = "path",
    length: str | Column = "length",
    prefix: str = DEFAULT_PREFIX,
    suffix: str = DEFAULT_SUFFIX,
) -> Column:
    """A listed object is a marker when it lies under ``prefix`` at any depth,
    its name ends in ``suffix`` (case-sensitive), does not start with '_' or
    '.', and it is not empty.

    Spark's own ``binaryFile`` listing skips the same hidden names and empty
    files, so a directory scan and a listing table agree.
    """
    p = F.col(path) if isinstance(path, str) else path
    n = file_name(p)
    return (
        p.startswith(prefix)
        & n.endswith(suffix)
        & ~n.startswith("_")
        & ~n.startswith(".")
        & ((F.col(length) if isinstance(length, str) else length) > 0)
    )


def stripped_body(body: str | Column = "body") -> Column:
    """Body with one leading byte-order mark dropped and surrounding white space removed."""
    b = F.col(body) if isinstance(body, str) else body
    no_bom = F.regexp_replace(b, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def _kind(v: Column, key: str) -> Column:
    """Variant type name of ``key`` in object ``v``: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def parse_lines(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``line_kind``, ``id``, ``event_type``, ``amount`` and ``event_ts`` to
    a DataFrame of landed lines.

    ``line_kind`` is 'blank' for an empty stripped body, 'valid' for a JSON
    object whose ``id`` is a JSON integer within BIGINT range, whose
    ``event_type`` is absent, null or a string, whose ``amount`` is absent,
    null or a number and whose ``event_ts`` is absent, null or a string in the
    accepted time form; anything else is 'invalid'. Event fields are set only
    for valid lines.

    The parser ignores what follows the first value of a text. Each line is
    therefore parsed as the first entry of a list that ends with a random
    mark, which is only found there if the line is exactly one value. Filters
    do not move below the generator, so the text is parsed once per line.
    """
    text, mark = stripped_body(body), uuid.uuid4().hex
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    line = F.explode(F.array(F.struct(text.alias("text"), listed.alias("listed")))).alias("_line")
    whole = F.try_variant_get("_line.listed", "$[1]", "string") == mark
    parsed = df.select("*", line).withColumns(
        {"_text": F.col("_line.text"), "_v": F.when(whole, F.try_variant_get("_line.listed", "$[0]", "variant"))}
    ).drop("_line")
    v = F.col("_v")
    typed = parsed.withColumns(
        {
            "_root": F.schema_of_variant(v),
            "_id_kind": _kind(v, "id"),
            "_type_kind": _kind(v, "event_type"),
            "_amount_kind": _kind(v, "amount"),
            "_ts_kind": _kind(v, "event_ts"),
            "_ts_text": F.try_variant_get(v, "$.event_ts", "string"),
        }
    )
    ts_text = F.col("_ts_text")
    ts_value = F.try_to_timestamp(
        F.concat(F.regexp_replace(F.regexp_replace(ts_text, "Z$", ""), " ", "T"), F.lit("Z"))
    )
    ts_kind = F.col("_ts_kind")
    type_kind = F.col("_type_kind")
    amount_kind = F.col("_amount_kind")
    ts_ok = _absent_or_null(ts_kind) | (
        (ts_kind == "STRING") & ts_text.rlike(EVENT_TS_PATTERN) & ts_value.isNotNull()
    )
    valid = (
        F.col("_root").startswith("OBJECT")
        & (F.col("_id_kind") == "BIGINT")
        & (_absent_or_null(type_kind) | (type_kind == "STRING"))
        & (
            _absent_or_null(amount_kind)
            | (amount_kind == "BIGINT")
            | amount_kind.startswith("DECIMAL")
            | (amount_kind == "DOUBLE")
            | (amount_kind == "FLOAT")
        )
        & ts_ok
    )
    kind = (
        F.when(F.length(F.col("_text")) == 0, F.lit(LINE_BLANK))
        .when(F.coalesce(valid, F.lit(False)), F.lit(LINE_VALID))
        .otherwise(F.lit(LINE_INVALID))
    )
    classified = typed.withColumn("line_kind", kind)
    is_valid = F.col("line_kind") == LINE_VALID
    return classified.withColumns(
        {
            "id": F.when(is_valid, F.try_variant_get(v, "$.id", "bigint")),
            "event_type": F.when(is_valid, F.try_variant_get(v, "$.event_type", "string")),
            "amount": F.when(is_valid, F.try_variant_get(v, "$.amount", "double")),
            "event_ts": F.when(is_valid & (ts_kind == "STRING"), ts_value),
        }
    ).drop("_text", "_v", "_root", "_id_kind", "_type_kind", "_amount_kind", "_ts_kind", "_ts_text")
