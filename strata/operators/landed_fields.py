"""What landed files really hold: their fields and value types."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from strata.functions.landing import stripped_body

VALUE_TYPES = {type(None): "null", bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object"}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers are told apart by how they are written; their values are not needed.
_decoder = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_no_constant)


def typed_fields(text: str) -> list[tuple[str, str]]:
    """Every field of a JSON object with its value type, each pair once; none
    if the text is anything else, or nested deeper than the parser can follow."""
    try:
        root = _decoder.decode(text)
    except (ValueError, RecursionError):
        return []
    found, open_objects = set(), [("", root)] if isinstance(root, dict) else []
    while open_objects:
        prefix, values = open_objects.pop()
        for key, value in values.items():
            # half of a surrogate pair, which only an escape can write, is no text
            field = prefix + key.encode("utf-8", "replace").decode("utf-8")
            found.add((field, VALUE_TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((f"{field}.", value))
    return list(found)


@F.pandas_udf(ArrayType(StructType().add("field", StringType()).add("value_type", StringType())))
def _typed_fields(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"field": f, "value_type": t} for f, t in typed_fields(text)])


def landed_fields(lines: DataFrame) -> DataFrame:
    """Lines per field and value type, and when such lines first and last landed.

    A field is the keys that lead to a value, joined by dots; arrays are not
    opened. Lines that are not one JSON object are left out.
    """
    text = stripped_body("body")
    objects = lines.select("modification_time", text.alias("text")).where(F.col("text").startswith("{"))
    return (
        objects.select("modification_time", F.inline(_typed_fields("text")))
        .groupBy("field", "value_type")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("modification_time").alias("first_seen"),
            F.max("modification_time").alias("last_seen"),
        )
    )
