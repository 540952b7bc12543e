"""Text normalisation for event type labels.

Spark SQL has no Unicode normal-form function, so the one per-row Python step
in the library lives here: an Arrow-batched pandas UDF that folds a label to
NFC, drops zero-width spaces, strips surrounding white space and lower-cases
it. It runs inside the scan's tasks, needs no shuffle, and touches only the
label column.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ZERO_WIDTH_SPACE = "\u200b"

# Ship this module's functions to Python workers by value, so executors do
# not need the package installed to run the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_label(value: str | None) -> str | None:
    """NFC, zero-width spaces removed, stripped, lower-cased; empty becomes None."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).replace(ZERO_WIDTH_SPACE, "").strip().lower()
    # letters that a zero-width space or a capital kept apart from their accents
    return unicodedata.normalize("NFC", folded) or None


@F.pandas_udf(StringType())
def _normalize_labels(values: pd.Series) -> pd.Series:
    labels = {label: normalize_label(label) for label in values.dropna().unique()}
    return values.map(labels).astype(object)


def normalized_event_type(c: str | Column = "event_type") -> Column:
    """Column expression applying :func:`normalize_label` to every row.

    Marked nondeterministic, so that a filter on the result does not make
    Spark run it a second time."""
    return _normalize_labels.asNondeterministic()(F.col(c) if isinstance(c, str) else c)
