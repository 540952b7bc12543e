"""Near-duplicate documents by circulant MinHash and exact confirmation.

A document is its set of distinct five-word shingles. Two documents are linked
if their sets have a Jaccard similarity of at least 0.75; a group is all that
is reachable over links.

Method
------
* One permutation spreads the shingles over 32-bit positions. A second one,
  shifted by one place for each coordinate, gives all coordinates of the
  signature. Two documents agree in a coordinate with a probability equal to
  their similarity.
* Runs of coordinates form bands. Documents that agree in a band share a
  bucket. Each bucket first compares all members with its smallest one, which
  links most groups without forming their pairs.
* Buckets whose members are still in different groups then compare the rest,
  in blocks of bounded size, until all links between groups are found.
* Every link is confirmed on the full shingle sets.
* All this sees one document of each distinct set. Its copies, however many,
  are no part of the search or of the groups' links; they take over its group.

Of pairs with similarity 0.75 about one in 4,000,000 shares no band and one in
200,000 is dismissed by its signatures; for more similar pairs it is less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.keyfilter import key_filter
from strata.llm.shingles import WordHashes, shingle_set
from strata.llm.storage import stored

BANDS = 40
ROWS = 4
COORDINATES = BANDS * ROWS
BLOCK = 512
LEAST_AGREEMENT = 0.6
_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty shingle set."""
    positions = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(positions), 1024):
        value = positions[start : start + 1024, None] + _SHIFTS
        value *= np.uint32(0x7FEB352D)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x846CA68B)
        np.minimum(lowest, value.min(axis=0), out=lowest)
    return lowest


def sketches(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_hash`` and ``signature`` (null without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sizes, hashes, signatures = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_hash binary, signature binary"
    )


def similar(first: np.ndarray, second: np.ndarray) -> bool:
    """Whether two shingle sets have a Jaccard similarity of at least 0.75."""
    shared = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * shared >= 75 * (len(first) + len(second) - shared)


def _similar_size(a: str, b: str) -> F.Column:
    """Sets of these sizes can have a similarity of 0.75."""
    return 4 * F.least(a, b) >= 3 * F.greatest(a, b)


def _texts(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the documents in ``ids``, with few others; a join on ``doc_id`` must follow."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.where(key_filter(ids, "doc_id")("doc_id"))


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    texts = _texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        last, first = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, one, two in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, first = a, shingle_set(one.as_py(), words)
                keep.append(similar(first, shingle_set(two.as_py(), words)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def _missing_links(members: DataFrame) -> DataFrame:
    """Links between documents of one bucket that are in different groups so far.

    Large buckets are cut into blocks and every two blocks meet in a task of
    their own. A link is left out where others already tie its documents. A
    pair that shares several buckets is compared in the first.
    """

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        band, low, high = key[0], key[2], key[3]
        words = WordHashes()
        sets = [shingle_set(text, words) for text in rows["text"]]
        values = np.stack([signature(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        ids, blocks = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        groups = rows["component"].to_numpy().copy()
        found = []
        for i in range(len(rows) - 1):
            rest = slice(i + 1, None)
            fits = (groups[rest] != groups[i]) & (4 * np.minimum(sizes[rest], sizes[i]) >= 3 * np.maximum(sizes[rest], sizes[i]))
            if low != high:
                fits &= blocks[rest] != blocks[i]
            others = np.flatnonzero(fits) + i + 1
            same = values[others] == values[i]
            often = same.sum(axis=1) >= LEAST_AGREEMENT * COORDINATES
            if not often.any():
                continue
            first_shared = same[often].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
            for j in others[often][first_shared == band]:
                if groups[i] != groups[j] and similar(sets[i], sets[j]):
                    found.append((ids[i], ids[j]))
                    groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return members.groupBy("band", "bucket", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks that document. Rows that share a ``doc_id`` are one
    document, linked by any of their texts. Texts that are null or without
    words have no shingles and stand alone. A null ``doc_id`` stays null and
    is not kept. Other columns are ignored; an empty table gives no rows.
    """
    rows = stored(sketches(documents), "sketches")
    filled = rows.where("set_hash is not null and doc_id is not null")
    first = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    of_set = filled.select("doc_id", "set_hash").join(first, "set_hash").select("doc_id", "first_id")
    owners = stored(of_set.groupBy("doc_id").agg(F.min("first_id").alias("first_id"), F.max("first_id").alias("last_id")), "owners")
    several = owners.where("first_id <> last_id").select("doc_id", F.col("first_id").alias("a"))  # rows with one id and different texts
    tied = of_set.join(several, "doc_id").select("a", F.col("first_id").alias("b"))
    sets = stored(
        filled.join(first, "set_hash").where("doc_id = first_id").select("doc_id", "n_shingles", "signature"), "sets"
    )

    bands = F.array(
        *[
            F.struct(F.lit(i).alias("band"), F.xxhash64(F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS)).alias("bucket"))
            for i in range(BANDS)
        ]
    )
    placed = sets.select("doc_id", "n_shingles", F.inline(bands))
    buckets = (
        placed.groupBy("band", "bucket")
        .agg(F.count("doc_id").alias("size"), F.min_by("doc_id", "n_shingles").alias("leader"), F.min("n_shingles").alias("least"))
        .where("size > 1")
    )
    members = stored(placed.join(buckets, ["band", "bucket"]), "members")
    pairs = stored(
        members.where("doc_id <> leader").where(_similar_size("n_shingles", "least")).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct(),
        "pairs",
    )
    links = stored(confirmed(pairs, documents), "links")
    groups = connected_components(links)

    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    divided = (
        grouped.where("size > 2")
        .groupBy("band", "bucket")
        .agg(F.min("component").alias("one"), F.max("component").alias("other"))
        .where("one <> other")
    )
    rest = stored(
        grouped.join(divided, ["band", "bucket"]).select("band", "bucket", "doc_id", "component", "size"), "divided"
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    blocked = (
        rest.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
        .select("band", "bucket", "low", "high", "doc_id", "component", "block")
        .join(_texts(documents, rest), "doc_id")
    )
    every = groups.toDF("a", "b").union(_missing_links(blocked)).union(tied)
    final = owners.join(connected_components(every).toDF("first_id", "component"), "first_id", "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("component_id")
    )
    return rows.select("doc_id", "n_shingles").join(final, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, in the same columns."""
    copies = near_duplicate_groups(documents).where("not kept and doc_id is not null").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
