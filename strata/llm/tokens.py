"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
END_ID = 2
SPECIAL = "<|endoftext|>"
PIECE_TOKENS = 1024
BATCH_ROWS = 500  # documents whose pieces are held at once
# The vocabulary's split pattern, and the same for texts without two white-space characters in a row.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_SINGLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""


def encoder(folder: str) -> Callable[[str], list[int]]:
    """Encode as the tokenizer file in ``folder`` does, without added tokens.

    The rank file of the same vocabulary gives the same ids several times
    faster. Texts that spell out the special token go through the tokenizer
    file itself.
    """
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    usual, single = (
        tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
        for name, split in (("usual", SPLIT), ("single", SPLIT_SINGLE))
    )
    spaces = re.compile(r"\s\s").search

    @cache
    def full() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))

    def encode(text: str) -> list[int]:
        if SPECIAL in text:
            return full().encode(text, add_special_tokens=False).ids
        return (usual if spaces(text) else single).encode_ordinary(text)

    return encode


def token_pieces(documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of at most 1024 tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``.

    A document is its token ids and the end id 2; a null text is the end id
    alone. Of a longer document the first piece takes what the full pieces
    leave. ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    names = ["doc_id", "piece", "start", "length", "tokens"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in (batch.slice(at, BATCH_ROWS) for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                bounds = [0, *range((len(ids) - 1) % PIECE_TOKENS + 1, len(ids) + 1, PIECE_TOKENS)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    )
