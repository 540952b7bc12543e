import random
import re
import zlib
from collections import Counter

from strata.llm import importance
from strata.llm.importance import quality_rules, trust_mark
from strata.llm.quality import drop_low_quality, quality_scores

WORDS = "time year people way day man thing woman life child world school state family student group country problem hand part".split()


def corpus(count=150):
    """Made-up texts: plain sentences, and junk between bars and marks."""
    draw = random.Random(5)
    texts = {}
    for i in range(count):
        words = [draw.choice(WORDS) + draw.choice(["", "s", "ly"]) for _ in range(draw.randint(60, 120))]
        texts[i] = " | ".join(words) + " ### $$$" if i % 3 == 0 else " ".join(words) + "."
    return texts


def test_scores_tell_held_out_documents_apart(documents, labels):
    texts = corpus()
    marks = [(i, int(i % 3 != 0), 0) for i in texts] + [(None, 1, 0), (5000, None, 0)]
    rows = quality_scores(documents([*texts.items(), (1001, None), (1002, "")]), labels(marks)).collect()
    assert len(rows) == len(texts) + 2 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    tested = [r for r in rows if r["held_out"] and r["doc_id"] in texts]
    assert sum(r["predicted"] == (r["doc_id"] % 3 != 0) for r in tested) >= 0.95 * len(tested)


def test_all_stay_where_nothing_can_be_learnt(documents, labels):
    rows = documents({1: "a", 2: None})
    assert drop_low_quality(rows, labels([(1, 1, 0)])).count() == 2
    assert drop_low_quality(rows, labels([(1, 1, 0)])).columns == rows.columns
    assert quality_scores(rows.limit(0), labels([(1, 1, 0)])).count() == 0


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), failed


def test_rules_equal_a_count_by_hand(documents, labels):
    texts = corpus() | {1001: None, 1002: "", 1003: "a b c a b c\n\n x\n x\n \u00a0é𝄞 <b>", 1004: "go on and " * 40, 1005: "a a a a a", 1006: "x" * 100_000}
    rows = quality_rules(documents(texts), labels((i, 1, 0) for i in texts if i % 3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == expected(texts[r["doc_id"]]), r["doc_id"]
        assert not (r["kept"] and r["base_failed"])
        if r["doc_id"] < 1000:
            assert r["kept"] == (r["doc_id"] % 3 != 0)
    assert quality_rules(documents(texts).limit(0), labels([])).count() == 0


def test_without_trusted_texts_only_the_base_rules_reject(documents, labels):
    texts = {i: " ".join(f"w{i * k}" for k in range(1, 80)) for i in range(20)} | {20: "too short"}
    for marks in ([], [(1, 0, 0)], [(99, 1, 0)]):
        rows = quality_rules(documents(texts), labels(marks)).collect()
        assert len(rows) == 21 and all(r["kept"] != r["base_failed"] and r["ratio"] == 0 for r in rows)


def test_nearly_all_documents_are_known_as_trusted_or_not_without_a_join(spark):
    ids = spark.range(5000).selectExpr("id * 7919 as doc_id").union(spark.sql("select cast(null as bigint)"))
    rows = ids.select("doc_id", trust_mark(ids, ids.where("doc_id % 3 = 0")).alias("trusted")).collect()
    known = [r for r in rows if r["trusted"] is not None]
    assert len(rows) == 5001 and len(known) > 4950
    assert all(r["trusted"] == (r["doc_id"] is not None and r["doc_id"] % 3 == 0) for r in known)


def test_ratios_do_not_depend_on_the_filters(documents, labels, monkeypatch):
    texts = [*corpus(60).items(), (7, "the same id again"), (None, "no id at all")]
    marks = [(i, int(i % 3 != 0), 0) for i in range(60)] + [(None, 1, 0), (1, 1, 0)]
    ratios = lambda: sorted(r["ratio"] for r in quality_rules(documents(texts), labels(marks)).collect())
    wide = ratios()
    monkeypatch.setattr(importance, "TRUST_BITS", 64)
    assert ratios() == wide
