"""Packing of token pieces into sequences by patterns of lengths.

Only the histogram of piece lengths is needed to plan the packing, and it has
at most as many bins as a sequence has tokens. All patterns of one to three
lengths that fill a sequence are fitted to it by non-negative least squares:
the solution says how often each pattern repeats. Rounded down it can be
carried out as it stands; what it leaves is packed by best fit, again in
repeated patterns. Every piece then finds its sequence from its length and its
rank among the pieces of that length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.tokens import PIECE_TOKENS

FIT_STEPS = 1500
GROUP_ROWS = 50_000


def full_patterns(size: int) -> np.ndarray:
    """All patterns of up to three lengths with the sum ``size``, padded with zeros."""
    first, second = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    third = size - first - second
    fits = (first <= second) & (second <= third)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``counts``.

    Accelerated projected gradient descent on the squared error.
    """
    goal = counts.astype(float)
    goal[0] = 0
    scale = max(goal.sum(), 1.0)
    goal /= scale

    def lengths(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, repeats, len(goal)) for column in patterns.T)
        total[0] = 0
        return total

    used = np.bincount(patterns.ravel(), minlength=len(goal)).astype(float)
    used[0] = 0
    rate = 1 / (3 * used.max())
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        error = lengths(ahead) - goal
        error[0] = 0
        following = np.maximum(ahead - rate * error[patterns].sum(axis=1), 0)
        pace = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = following + (momentum - 1) / pace * (following - repeats)
        repeats, momentum = following, pace
    return repeats * scale


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths with their repeats that use each length ``counts[length]`` times."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    size = len(counts) - 1
    chosen = []

    def take(pattern: list[int], most: int) -> None:
        need = np.bincount(pattern, minlength=size + 1)
        times = min(most, *(left[n] // need[n] for n in set(pattern)))
        if times > 0:
            left[:] -= times * need
            chosen.append((pattern, int(times)))

    if left.any():
        patterns = full_patterns(size)
        patterns = patterns[((patterns == 0) | (left[patterns] > 0)).all(axis=1)]
        repeats = np.floor(fitted_repeats(patterns, left) + 0.5).astype(np.int64) if len(patterns) else np.empty(0, int)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            take([int(n) for n in patterns[i] if n], int(repeats[i]))
    while left.any():
        pattern, room = [], size
        rest = left.copy()
        while fitting := np.flatnonzero(rest[: room + 1]).tolist():
            pattern.append(fitting[-1])
            rest[fitting[-1]] -= 1
            room -= fitting[-1]
        take(pattern, int(left.max()))
    return chosen


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``rank`` among those of the same length, from 0.

    Pieces of one length are numbered in groups of bounded size, so a common
    length is not sorted in one task.
    """
    groups = pieces.count() // GROUP_ROWS + 1
    rows = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("length", "part").agg(F.count("*").alias("rows"))
    parts = parts.select("length", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        rows.withColumn("number", F.row_number().over(order))
        .join(parts, ["length", "part"])
        .withColumn("rank", F.col("earlier") + F.col("number") - 1)
        .drop("part", "number", "earlier")
    )


def packed(pieces: DataFrame, size: int = PIECE_TOKENS) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset`` in it, gapless from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``size``;
    other columns come along. Repeated rows are packed as often as they occur.
    """
    pieces = stored(pieces, "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots, sequence = [], 0
    for pattern, times in plan(counts):
        for offset, length in zip(np.cumsum([0, *pattern]), pattern):
            slots.append((length, times, sequence, int(offset)))
        sequence += times
    lengths, times, sequences, offsets = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    starts = np.cumsum(times) - times
    first = np.cumsum(counts) - counts

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        index = first[length.to_numpy()] + rank.to_numpy()
        slot = np.searchsorted(starts, index, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + index - starts[slot], "offset": offsets[slot]})

    # Only lengths and ranks go to Python; the tokens stay where they are.
    placed = ranked(pieces).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """The token sequences of packed pieces that still carry their ``tokens``: ``sequence_id``, ``tokens``, ``doc_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens", "doc_id")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts.tokens, X'', (a, b) -> a || b)").alias("tokens"), F.col("parts.doc_id").alias("doc_ids")
    )
