"""Removal of lines that many documents repeat, with levelled runs of line hashes.

A run holds one row for each distinct line of a batch: its hash, the number of
documents with it and the last of them. Runs are written in the order of the
hash. A new batch adds one run to the lowest level; a level that has reached
``fanout`` runs is merged into one run of the next level, so every line is
rewritten only a few times however many batches arrive. Lines are then held
against the runs: one that enough documents share stays in the last of these
documents and is dropped from the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
BATCHES = 6
FANOUT = 3
COMMON_LINES = 10_000
SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), CAPITALS, CAPITALS.lower())


def text_lines(text: str = "text") -> Column:
    """Lines of a whole text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)


def long_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``position`` and ``hash`` of every line long enough to judge."""
    lines = documents.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines()).alias("position", "line")
    )
    key = line_key(F.col("line"))
    return lines.where(F.char_length(key) >= LEAST_CHARS).select("doc_id", "version", "position", F.unhex(F.md5(key)).alias("hash"))


class LineRuns:
    """Sorted runs of line hashes on shared storage, by level."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch of documents that no earlier batch held."""
        run = lines.select("hash", "doc_id").distinct().groupBy("hash")
        self._place(run.agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("last_id")), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sort("hash"), f"line_run_{level}"))
        if len(self.levels[level]) == self.fanout:
            full = merged(self.levels[level])
            self.levels[level] = []
            self._place(full, level + 1)

    def shared(self, least_documents: int = LEAST_DOCUMENTS) -> DataFrame | None:
        """Lines that enough documents hold: ``hash``, ``documents`` and ``last_id``."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        return merged(runs).where(F.col("documents") >= least_documents)


def merged(runs: list[DataFrame]) -> DataFrame:
    """One run with the rows of several."""
    together = reduce(DataFrame.unionByName, runs)
    return together.groupBy("hash").agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))


def with_last_document(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``lines`` that are shared, with the last document that holds each.

    A line with more than its part of all places, one in ``COMMON_LINES``,
    would bring all its places to one task. There are fewer such lines than
    that number, so they go to every task instead; the others meet by hash.
    """
    shared = stored(shared, "shared_lines")
    places = shared.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("places")).first()["places"]
    common = F.col("documents") > places / COMMON_LINES
    marked = lines.join(F.broadcast(shared.where(common).select("hash", "last_id")), "hash", "left")
    others = marked.where("last_id is null").drop("last_id").join(shared.where(~common).select("hash", "last_id"), "hash")
    return marked.where("last_id is not null").unionByName(others)


def repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Positions of the lines to drop, one row for each text that has any.

    The documents arrive in ``batches`` by a hash of their id.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    lines = stored(long_lines(documents).withColumn("batch", batch), "lines", partition_by="batch")
    runs = LineRuns()
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    extra = with_last_document(lines, runs.shared()).where("doc_id <> last_id")
    return extra.groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every row as ``document``, with ``n_lines``, ``n_dropped`` and the ``kept_text``.

    A line of at least 40 characters that at least 5 documents hold, apart
    from white space at its ends and the case of A-Z, stays only in the
    document with the largest ``doc_id``. Rows that share a ``doc_id`` are one
    document. A null text counts as one empty line; rows without ``doc_id``
    stay as they are.
    """
    rows = documents.select(
        F.struct(*documents.columns).alias("document"), F.col("doc_id"), F.xxhash64("text").alias("version"), text_lines().alias("lines")
    ).join(repeated_lines(documents), ["doc_id", "version"], "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return rows.select(
        "document",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda i: F.get("lines", i))), "\n").alias("kept_text"),
    )


def line_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256`` of what stays of every text."""
    rows = without_repeated_lines(documents.select("doc_id", "text"))
    return rows.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated lines, in the same columns; ``n_chars`` follows the text."""
    rows = without_repeated_lines(documents)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    changed = {"text": text}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.char_length("kept_text")).otherwise(F.col("document.n_chars"))
    return rows.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in documents.columns])
