import hashlib

from strata.llm.fill_in_middle import LONGEST_MATCH, fill_in_middle, restored, unit_ends


def by_hand(doc_id, text):
    """The same cuts with plain slices."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, first = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    text = text or ""
    a, b = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return len(text), "plain", None, None, text
    parts = [f"<P>{text[:a]}", f"<S>{text[b:]}", f"<M>{text[a:b]}"]
    if first % 100 < 20:
        return len(text), "spm", a, b - a, parts[1] + parts[0] + parts[2]
    return len(text), "psm", a, b - a, "".join(parts)


def test_cuts_and_forms_match_slices_and_every_text_comes_back(documents):
    texts = [None, "", "x", "\n", "a <S> b", "<P", "ø😀漢\r\n\x00é <S<P", "line\n" * 3000]
    rows = [(i, texts[i % len(texts)]) for i in range(160)] + [(None, "without an id"), (3, "same id"), (3, "same id")]
    found = fill_in_middle(documents(rows)).withColumn("restored", restored()).collect()
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}
    key = lambda row: str(row)
    expected = [(i, *by_hand(i, text), text or "") for i, text in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_no_rows_give_no_rows(documents):
    assert fill_in_middle(documents([])).count() == 0


def test_texts_longer_than_one_match_keep_all_units():
    text = "aé\n😀" * (LONGEST_MATCH // 2)
    assert unit_ends(text) == list(range(1, len(text) + 1))
