import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import training_sequences
from strata.llm.packing import packed, plan, sequences
from strata.llm.tokens import encoder, token_pieces


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_plan_uses_every_length_once(lengths):
    counts = np.bincount(lengths, minlength=65).astype(np.int64) if lengths else np.zeros(65, np.int64)
    used = np.zeros(65, np.int64)
    for pattern, times in plan(counts):
        assert sum(pattern) <= 64 and times > 0
        np.add.at(used, pattern, times)
    assert (used == counts).all()


def test_encoder_gives_the_ids_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    full, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), encoder(folder)
    for text in ["", " ", "It's  a\n\ntest \t of 123 things…", "Ünïcödé\u00a0\u3000x", "a <|endoftext|> b", "don't we'll", "\x00\x85 z"]:
        assert encode(text) == full.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_sequences(documents):
    folder = os.environ["TOKENIZER_DIR"]
    encode = encoder(folder)
    texts = {1: None, 2: "", 3: "short text", 4: "word " * 3000, 5: "a", 6: "x " * 1023}
    rows = packed(token_pieces(documents(list(texts.items()) + [(3, "short text")]), folder))
    pieces = rows.collect()
    for doc_id, text in texts.items():
        own = sorted({(r["piece"], r["start"], r["length"], bytes(r["tokens"])) for r in pieces if r["doc_id"] == doc_id})
        ids = np.array([*encode(text or ""), 2], "<u4")
        assert b"".join(p[3] for p in own) == ids.tobytes()
        assert [p[2] for p in own[1:]] == [1024] * (len(own) - 1) and [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]]
    for row in sequences(rows).collect():
        own = sorted((r["offset"], r["length"], bytes(r["tokens"])) for r in pieces if r["sequence_id"] == row["sequence_id"])
        assert [o for o, _, _ in own] == [0, *np.cumsum([n for _, n, _ in own])[:-1]]
        assert b"".join(t for _, _, t in own) == bytes(row["tokens"]) and len(row["tokens"]) <= 4096
    first = rows.where("doc_id = 3").select("tokens", F.crc32("tokens").alias("crc")).first()
    assert first["crc"] == zlib.crc32(first["tokens"])
    assert packed(token_pieces(documents({1: "a"}).limit(0), folder)).count() == 0


def test_last_stage_keeps_the_ids_to_train_on(spark, documents):
    encode = encoder(os.environ["TOKENIZER_DIR"])
    texts = {1: "short text", 2: "word " * 1500, 3: None}
    pieces = training_sequences(spark, documents(texts), "")
    stored_ids = b"".join(bytes(r["tokens"]) for r in sequences(pieces).collect())
    assert len(stored_ids) == 4 * sum(len(encode(text or "")) + 1 for text in texts.values())
    for doc_id, text in texts.items():
        own = pieces.where(F.col("doc_id") == doc_id).orderBy("piece").collect()
        assert b"".join(bytes(r["tokens"]) for r in own) == np.array([*encode(text or ""), 2], "<u4").tobytes()


def test_tokens_stay_out_of_python_while_placed(documents):
    rows = packed(token_pieces(documents({n: f"text {n}" for n in range(1200)}).coalesce(1), os.environ["TOKENIZER_DIR"]))
    plan_text = rows._jdf.queryExecution().toString()
    assert "place(length" in plan_text and "MapInArrow" not in plan_text
    assert sorted(r["doc_id"] for r in rows.select("doc_id").collect()) == list(range(1200))
