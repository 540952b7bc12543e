"""A fixed-size filter that spares rows without a partner from a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 22


def filter_words(keys: DataFrame, hashed: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit set of the low bits of the hashes in ``keys``, as 64-bit words.

    Its size is ``bits``, a power of two, whatever the number of keys. With
    very many keys it lets more rows pass; it never holds one back that has a
    partner.
    """
    slot = F.pmod(hashed, F.lit(bits)).alias("slot")
    rows = (
        keys.select(slot)
        .where("slot is not null")
        .groupBy(F.expr("int(slot div 64)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .collect()
    )
    words = np.zeros(bits // 64, np.int64)
    for row in rows:
        words[row["word"]] = row["bits"]
    return words


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> Callable[[str], Column]:
    """Condition that holds for every value of ``column`` in ``keys`` and for few others.

    A join must follow: the condition only removes most rows that the join
    would drop, before they are shuffled.
    """
    words = filter_words(keys.where(F.col(column).isNotNull()), F.xxhash64(column), bits).tolist()
    table = keys.sparkSession.createDataFrame([(words,)], "words array<bigint>").scalar()

    def may_match(name: str) -> Column:
        slot = F.pmod(F.xxhash64(name), F.lit(bits))
        return F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1

    return may_match
