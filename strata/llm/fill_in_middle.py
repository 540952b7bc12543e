"""Fill-in-the-middle texts: a document cut in three, its middle moved to the end.

A model trained on them learns to fill a gap from the text on both sides. A
single match of ``(unit)*`` over the text records the end of every unit, a code
point; the record gives their number and the place of both cuts.

The cuts and the form come from a hash of the document's id, so that they stay
the same in every run and wherever the document is stored.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
UNITS = regex.compile("(.)*", regex.DOTALL)
# The regex library keeps about 60 bytes for each unit of a match.
LONGEST_MATCH = 1_000_000
CUTS = StructType([StructField(name, LongType()) for name in ("units", "first", "second")])


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends: one match, and another for each further million units."""
    ends = UNITS.fullmatch(text, 0, LONGEST_MATCH).ends(1)
    for start in range(LONGEST_MATCH, len(text), LONGEST_MATCH):
        ends += UNITS.fullmatch(text, start, start + LONGEST_MATCH).ends(1)
    return ends


@F.pandas_udf(CUTS)
def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of units, and the ends of the prefix and the middle in code points."""
    found = []
    for t, a, b in zip(text, one, other):
        ends = [0, *unit_ends(t)]
        a, b = sorted((a % len(ends), b % len(ends)))
        found.append((len(ends) - 1, ends[a], ends[b]))
    return pd.DataFrame(found, columns=["units", "first", "second"], dtype="int64")


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """One row for each row of ``documents``, with its text ready for training.

    Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``, which leaves the text as it
    is. Plain are a tenth of all texts, and those that are null, empty or hold
    one of the marks; they have no cuts. Rows without an id are cut as if it
    were empty, rows with the same id from the same draws. Other columns are
    ignored.
    """
    identity = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), identity), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), *(draw(i).alias(f"h{i + 1}") for i in range(4)))
    rows = rows.withColumn("cut", _cuts("text", "h1", "h2"))

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(
        F.col("form") == "spm", F.concat(suffix, prefix, middle)
    )
    return rows.withColumn("form", form).select(
        "doc_id",
        F.col("cut.units").alias("n"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.coalesce(output, "text").alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .when(F.col(form) == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
        .otherwise(F.col(output))
    )
