"""Short codes for embedding vectors from one codebook for each part of them.

A vector is cut into parts, and each part becomes the number of the nearest
entry in its codebook. Codebooks start from the first vectors and follow the
means of the parts that chose each entry.

Most parts keep their entry from one round to the next, and bounds prove it
without measuring the distance to every entry. All earlier codebooks are kept.
Each part has an upper bound for its own entry and a lower bound for all
others, both with the round in which they were measured. An entry's movement
since that round is the length of its net displacement, the norm of the sum of
its steps. That is never more, and mostly less, than the sum of the steps'
lengths. Only parts that the bounds leave open meet the whole codebook again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24
STATE = "entry array<int>, own array<float>, own_round array<int>, other array<float>, other_round array<int>"


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows all have the same length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def squares_to_own(points: np.ndarray, book: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to its entry."""
    return ((points - book[entry]) ** 2).sum(axis=1)


def scan(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point (the first among equals), an upper bound for
    its distance and a lower bound for that of all others."""
    squares = (points**2).sum(axis=1)[:, None] - 2 * (points @ book.T) + (book**2).sum(axis=1)
    entry = squares.argmin(axis=1)
    rows = np.arange(len(points))
    own = np.sqrt(squares[rows, entry])
    squares[rows, entry] = np.iinfo(np.int64).max
    other = np.sqrt(squares.min(axis=1))
    return entry, _above(own), _below(other)


def _above(distance: np.ndarray) -> np.ndarray:
    return np.nextafter(distance.astype(np.float32), np.float32(np.inf))


def _below(distance: np.ndarray) -> np.ndarray:
    return np.nextafter(distance.astype(np.float32), np.float32(-np.inf))


def rescan(points: np.ndarray, history: np.ndarray, state: list[np.ndarray]) -> int:
    """Bring the ``state`` of one part up to date with the last codebook of
    ``history``; returns how many points had to meet all of its entries.

    ``state`` holds for each point its entry, the bounds for this entry and for
    all others, each followed by its round.
    """
    entry, own, own_round, other, other_round = state
    now = len(history) - 1
    moved = np.sqrt(((history[now] - history) ** 2).sum(axis=2)) * (1 + 1e-6)
    order = np.argsort(moved, axis=1)
    rounds = np.arange(len(history))
    largest = moved[rounds, order[:, -1]]
    second = moved[rounds, order[:, -2]] if moved.shape[1] > 1 else np.zeros(len(history))
    of_others = np.where(order[:, -1][other_round] == entry, second[other_round], largest[other_round])
    least = (other.astype(np.float64) - of_others) * (1 - 1e-6)

    unsure = np.flatnonzero(own + moved[own_round, entry] >= least)
    own[unsure] = _above(np.sqrt(squares_to_own(points[unsure], history[now], entry[unsure])))
    own_round[unsure] = now
    unsure = unsure[own[unsure] >= least[unsure]]
    entry[unsure], own[unsure], other[unsure] = scan(points[unsure], history[now])
    other_round[unsure] = now
    return len(unsure)


def _first_state(values: DataFrame, books: np.ndarray) -> DataFrame:
    """``values`` with every part's entry and bounds after a scan of all entries."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch, books)
            found = [scan(points[:, part], books[part]) for part in range(PARTS)]
            entry, own, other = (np.stack(columns, axis=1) for columns in zip(*found))
            start = np.zeros(entry.shape, np.int32)
            yield _with_state(batch, [entry.astype(np.int32), own, start, other, start])

    return values.mapInArrow(assign, f"{_schema(values)}, {STATE}")


def _next_state(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` after the last codebooks of ``history``."""
    books = np.stack(history, axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch, books)
            columns = [matrix(column).copy() for column in batch.columns[-5:]]
            for part in range(PARTS):
                own = [column[:, part].copy() for column in columns]
                rescan(points[:, part], books[part], own)
                for column, values in zip(columns, own):
                    column[:, part] = values
            yield _with_state(batch.select(batch.schema.names[:-5]), columns)

    return state.mapInArrow(assign, _schema(state))


def _points(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    return matrix(batch.column("components")).astype(np.int64).reshape(batch.num_rows, PARTS, books.shape[-1])


def _with_state(batch: pa.RecordBatch, columns: list[np.ndarray]) -> pa.RecordBatch:
    names = [*batch.schema.names, *(field.split()[0] for field in STATE.split(", "))]
    return pa.RecordBatch.from_arrays([*batch.columns, *map(lists, columns)], names)


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every entry has moved to the mean of its parts, rounded down.

    Each task sends one sum for each entry, so neither a popular entry nor the
    number of vectors makes a group large.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            cells = matrix(batch.column("entry")) + np.arange(parts) * entries
            count += np.bincount(cells.ravel(), minlength=len(count))
            np.add.at(total, cells.ravel(), _points(batch, books).reshape(-1, width))
        used = np.flatnonzero(count)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), lists(total[used])], ["cell", "n", "total"])

    sums = state.select("components", "entry").mapInArrow(add_up, "cell bigint, n bigint, total array<bigint>")
    sums = sums.groupBy("cell").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(width))).alias("total"))
    moved = books.reshape(-1, width).copy()
    for row in sums.collect():
        moved[row["cell"]] = np.array(row["total"]) // row["n"]
    return moved.reshape(books.shape)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number ``components`` of all vectors without gaps.

    Vectors that are null or hold null or non-finite components are left out.
    Each component is multiplied by 256 and rounded down; beyond 65,536 either
    way it counts as that limit. Vectors shorter than the longest one, or that
    cannot be cut into equal parts, end in zeros.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & whole)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 1
    size = -(-longest // PARTS) * PARTS
    scaled = F.transform(
        "embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    )
    filled = F.concat(scaled, F.array_repeat(F.lit(0), F.lit(size) - F.size("embedding")))
    return kept.select("vec_id", "label", filled.alias("components"))


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors``, and the codebooks to read them with.

    The codes have one row for each row of :func:`usable_vectors`: ``vec_id``,
    ``label``, ``entry`` (an entry number for each part) and ``error`` (squared
    distance between the vector and its entries). The codebooks are an array of
    parts, entries and components. They start from the usable vectors with the
    smallest ids; rows without an id come last. With fewer vectors than entries
    the codebooks are shorter, and an empty table gives no codes.
    """
    values = usable_vectors(vectors)
    first = values.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(ENTRIES).collect()
    if not first:
        return values.select("vec_id", "label", F.array().cast("array<int>").alias("entry"), F.lit(0).cast("bigint").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    starts = np.array([row["components"] for row in first], np.int64)
    history = [starts.reshape(len(first), PARTS, -1).transpose(1, 0, 2)]
    state = stored(_first_state(values, history[0]), "vector_codes")
    for _ in range(ROUNDS):
        history.append(_means(state, history[-1]))
        state = stored(_next_state(state, history), "vector_codes")
    return _with_errors(state, history[-1]), history[-1]


def _with_errors(state: DataFrame, books: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, entry = _points(batch, books), matrix(batch.column("entry"))
            errors = sum(squares_to_own(points[:, part], books[part], entry[:, part]) for part in range(PARTS))
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label", "entry"]).columns, pa.array(errors)], ["vec_id", "label", "entry", "error"])

    rows = state.select("vec_id", "label", "entry", "components")
    return rows.mapInArrow(measure, f"{_schema(rows.drop('components'))}, error bigint")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_report(vectors: DataFrame) -> DataFrame:
    """Code and errors of all usable ``vectors``: ``vec_id``, ``code`` (two hex
    digits for each part), ``error``, ``label_error`` (the error of all vectors
    with that label, nulls together) and ``codebooks_sha256``."""
    codes, books = compress_vectors(vectors)
    codes = stored(codes, "vector_codes")
    totals = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors").toDF("other_label", "label_error")
    digits = F.array_join(F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("other_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
