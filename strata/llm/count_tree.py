"""Similarity join of documents on their word shingles, through trees of count vectors.

A document is its set of distinct four-word shingles. Two documents are linked
if their sets have a Jaccard similarity of at least 0.85.

Method
------
* Shingles are hashed into groups, and a document is the point of its group
  counts. Two sets share at most the sum of the smaller counts of each group,
  so this sum rules out most pairs. Points lie in a tree whose nodes keep the
  largest counts below them; the same sum over a node rules out all its points.
* One tree over all documents would have to compare nearly every document with
  every other, as the counts of unrelated texts of equal length are much alike.
  So documents first meet in cells. Similar sets differ in few shingles: with
  more, finer groups than can differ, some groups have the same content in both
  documents. Each document enters the cells of its fullest groups, as many as
  it takes for every linked pair to meet.
* A cell first compares its members with its smallest set. Cells whose members
  are still in several components are searched through their trees, at first
  only for as many pairs as could tie them together.
* Every link is confirmed on the full shingle sets. No link is missed, but for
  equal hashes of different shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.keyfilter import key_filter
from strata.llm.shingles import WordHashes, mixed, shingle_set
from strata.llm.storage import stored

WORDS = 4
PERCENT = 85
GROUPS = 128
STEP = 1.4
LEAF = 32
BLOCK = 1024
CELL_BITS = 1 << 24
FIRST_CELLS = 32
_KEYS = np.uint64(0x9E3779B97F4A7C15)


def least_shared(sizes: np.ndarray | Column) -> np.ndarray | Column:
    """Least number of shared shingles, times ``100 + PERCENT``, in linked sets with this sum of sizes."""
    return PERCENT * sizes


def levels(size: int) -> range:
    """Levels of set sizes in which a set of ``size`` can meet a linked one.

    A pair meets in the level of the smaller set, so a set visits its own level
    and those of all smaller sets that it can be linked with.
    """
    level = lambda n: int(np.log(n) / np.log(STEP))
    return range(level(-(-PERCENT * size // 100)), level(size) + 1)


def cells(shingles: np.ndarray) -> np.ndarray:
    """Keys of the cells of a non-empty sorted shingle set.

    Linked sets of a level differ in at most ``most`` shingles, and each of
    these spoils one group. With ``most`` + 1 + ``spare`` groups, more than
    ``spare`` of them are the same in both sets. Leaving out the ``spare``
    smallest groups of each set, in an order that depends on their content
    alone, therefore keeps one that both have.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ _KEYS))])
    keys = [np.empty(0, np.uint64)]
    for level in levels(len(shingles)):
        largest = int(STEP ** (level + 1)) + 1
        most = (100 - PERCENT) * largest // PERCENT
        if most == 0:
            continue
        spare = most // 3
        count = most + 1 + spare
        edges = np.arange(1, count, dtype=np.uint64) * np.uint64(2**64 // count)
        ends = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        content = mixed((sums[ends[1:]] - sums[ends[:-1]]) + np.arange(count, dtype=np.uint64) * _KEYS + np.uint64(level))
        keys.append(content[np.lexsort((content, np.diff(ends)))[spare:]])
    return np.unique(np.concatenate(keys)).view(np.int64)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """The point of a shingle set: how many of its shingles fall in each group."""
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.intp), minlength=GROUPS)


def sketches(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_hash``, ``counts`` and ``cells`` (null without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                rows = []
                for text in batch.column("text"):
                    found = shingle_set(text.as_py(), words, WORDS)
                    if len(found):
                        rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), group_counts(found), cells(found)))
                    else:
                        rows.append((0, None, None, None))
                kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_hash", "counts", "cells"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_hash binary, counts array<int>, cells array<bigint>"
    )


class CountTree:
    """Tree over points of group counts for a search of all points at once."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, places: np.ndarray | None = None):
        self.sizes, self.counts = sizes, counts
        self.places = np.arange(len(sizes)) if places is None else places
        own = counts[self.places]
        self.highest, self.least = own.max(axis=0), sizes[self.places].min()
        self.parts = []
        if len(self.places) > LEAF:
            half = len(self.places) // 2
            order = self.places[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)]
            self.parts = [CountTree(sizes, counts, order[:half]), CountTree(sizes, counts, order[half:])]

    def pairs(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Points below this node, each with the later ``queries`` that may be linked with it."""
        shared = np.minimum(self.counts[queries], self.highest).sum(axis=1)
        queries = queries[(100 + PERCENT) * shared >= least_shared(self.sizes[queries] + self.least)]
        if not len(queries):
            return
        for part in self.parts:
            yield from part.pairs(queries)
        for place in [] if self.parts else self.places:
            others = queries[queries > place]
            shared = np.minimum(self.counts[others], self.counts[place]).sum(axis=1)
            yield place, others[(100 + PERCENT) * shared >= least_shared(self.sizes[others] + self.sizes[place])]


def _cell_members(sets: DataFrame) -> DataFrame:
    """Every cell that different sets share, with one document for each of them:
    ``cell``, ``doc_id``, ``n_shingles`` and the cell's ``size``."""
    placed = sets.select("doc_id", "n_shingles", F.xxhash64("set_hash").alias("set"), F.explode("cells").alias("cell"))
    shared = placed.groupBy("cell").agg(F.min("set").alias("one"), F.max("set").alias("other")).where("one <> other")
    shared = stored(shared.select("cell"), "shared_cells")
    members = placed.where(key_filter(shared, "cell", CELL_BITS)("cell")).join(shared, "cell")
    members = stored(members.groupBy("cell", "set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "cell_sets")
    return members.drop("set").join(members.groupBy("cell").agg(F.count("*").alias("size")), "cell")


def _divided(members: DataFrame, links: DataFrame) -> DataFrame:
    """The cells whose ``members`` are in different components, with the ``component`` of each.

    Of cells with the same members, as groups of copies have many, one is enough.
    """
    components = stored(connected_components(links).toDF("doc_id", "component"), "components")
    located = members.drop("component").join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mark = lambda salt: F.bit_xor(F.xxhash64("doc_id", F.lit(salt)))
    ends = located.groupBy("cell").agg(
        F.min("component").alias("one"), F.max("component").alias("other"), F.struct(F.count("*"), mark(1), mark(2)).alias("who")
    )
    chosen = ends.where("one <> other").groupBy("who").agg(F.min("cell").alias("cell"))
    return located.join(chosen.select("cell"), "cell", "left_semi")


def cell_pairs(table: pa.Table, every: bool) -> pa.Table:
    """Pairs of a cell's members that may be linked, are not tied yet and have not met in an ``earlier`` cell."""
    ids, component, block = (table.column(name).to_numpy().copy() for name in ("doc_id", "component", "block"))
    counts = np.stack(table.column("counts").to_numpy())
    earlier = [set(cells.tolist()) for cells in table.column("earlier").to_numpy()]
    places, both = np.arange(len(ids)), table.column("low")[0] != table.column("high")[0]
    found = [(ids[:0], ids[:0])]
    for place, others in CountTree(table.column("n_shingles").to_numpy(), counts).pairs(places):
        others = others[component[others] != component[place]]
        if both:
            others = others[block[others] != block[place]]
        others = others[[earlier[place].isdisjoint(earlier[other]) for other in others]] if len(others) else others
        if len(others) and not every:
            tied, first = np.unique(component[others], return_index=True)
            others = others[first]
            component[np.isin(component, tied)] = component[place]
        found.append((np.full(len(others), ids[place]), ids[others]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _apart(members: DataFrame, every: bool) -> DataFrame:
    """Pairs of a cell that may be linked and are in different components so far.

    Unless ``every`` pair is asked for, there are only as many as would tie the
    members together if all of them were links: fewer than the cell has members.
    Cells of more than ``BLOCK`` members are cut into blocks, and every two
    blocks meet in a tree of their own. Only counts travel, no texts.

    Similar sets meet in many cells. Each member knows the first cells of its
    document, and a pair that has met in one of these is not returned again.
    """
    first = members.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_set("cell")), 1, FIRST_CELLS).alias("first_cells"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (
        members.join(first, "doc_id")
        .withColumn("earlier", F.filter("first_cells", lambda cell: cell < F.col("cell")))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "doc_id", "component", "n_shingles", "counts", "earlier")
    )

    def search(table: pa.Table) -> pa.Table:
        return cell_pairs(table, every)

    return placed.groupBy("cell", "low", "high").applyInArrow(search, "a bigint, b bigint").distinct()


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = texts.where(key_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")("doc_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        last, first = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, one, two in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, first = a, shingle_set(one.as_py(), words, WORDS)
                second = shingle_set(two.as_py(), words, WORDS)
                shared = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(first) + len(second) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def _may_link(one: str, other: str) -> Column:
    """Whether the group counts of two joined sets leave room for a link."""
    shared = F.aggregate(F.zip_with(f"{one}.counts", f"{other}.counts", lambda n, m: F.least(n, m)), F.lit(0), lambda total, n: total + n)
    return (100 + PERCENT) * shared >= least_shared(F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Rows that
    share a ``doc_id`` are one document, linked by any of their texts. Texts
    with fewer than four words are one shingle; those that are null or without
    words have none and stand alone. A null ``doc_id`` has no component. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = stored(sketches(documents), "count_sketches")
    filled = rows.where("set_hash is not null and doc_id is not null")
    first = stored(filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id")), "distinct_sets")
    points = filled.select("doc_id", F.struct("n_shingles", "counts").alias("point"))
    members = stored(_cell_members(filled), "cell_members")

    # rows that share an id are one document
    several = filled.join(first, "set_hash").groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b"))
    links = stored(several.where("a <> b").select("a", "b"), "links")
    # all members of a cell meet its smallest set, which is then done with
    leaders = members.groupBy("cell").agg(F.min_by("doc_id", F.struct("n_shingles", "doc_id")).alias("leader"))
    pairs = members.join(leaders, "cell").where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = pairs.join(points.toDF("a", "one"), "a").join(points.toDF("b", "other"), "b").where(_may_link("one", "other"))
    links = stored(links.union(confirmed(stored(pairs.select("a", "b"), "pairs"), documents)), "links")
    members = members.join(leaders.select("cell", F.col("leader").alias("doc_id")), ["cell", "doc_id"], "left_anti")

    # the trees first look for few pairs that may tie a cell together, then for all that are left
    for every in (False, True):
        members = stored(_divided(members, links), "divided_cells")
        placed = members.drop("n_shingles").join(points.select("doc_id", "point.*"), "doc_id")
        pairs = stored(_apart(placed, every), "pairs")
        links = stored(links.union(confirmed(pairs, documents)), "links")
    final = stored(connected_components(links).toDF("first_id", "component_id"), "components")
    located = first.join(final, "first_id", "left").select("set_hash", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "set_hash").join(located, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
