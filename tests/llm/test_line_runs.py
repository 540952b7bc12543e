import hashlib

from strata.llm import line_runs
from strata.llm.line_runs import drop_repeated_lines, line_report

LINE = "This line is long enough to be held against all the others."


def test_repeated_lines_stay_in_the_last_document(documents):
    texts = {i: f"own {i}\n {LINE.upper() if i % 2 else LINE}\t\n{LINE}\n" for i in range(1, 7)}
    texts |= {7: None, 8: "", 9: "short\nshort", 10: LINE[:39]}
    rows = {r["doc_id"]: tuple(r)[1:] for r in line_report(documents(texts)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i in range(1, 6):
        assert rows[i] == (4, 2, digest(f"own {i}\n"))
    for i in range(6, 11):
        assert rows[i] == ((texts[i] or "").count("\n") + 1, 0, digest(texts[i] or ""))


def test_four_documents_keep_their_line_however_often_they_repeat_it(documents):
    rows = line_report(documents({i: "\n".join([LINE] * 3) for i in range(4)})).collect()
    assert all(r["n_dropped"] == 0 for r in rows)


def test_documents_keep_their_columns_and_repeated_rows(documents):
    rows = documents([(i, LINE) for i in (1, 1, 2, 3, 4, 5)] + [(None, LINE), (6, None)])
    kept = drop_repeated_lines(rows)
    assert kept.columns == rows.columns
    found = sorted((r["doc_id"] or 0, r["text"], r["n_chars"]) for r in kept.where("text is not null").collect())
    assert found == [(0, LINE, len(LINE)), (1, "", 0), (1, "", 0), (2, "", 0), (3, "", 0), (4, "", 0), (5, LINE, len(LINE))]
    assert line_report(rows.limit(0)).count() == 0


def test_very_common_lines_are_found_like_others(documents, monkeypatch):
    texts = documents({i: "\n".join([LINE, f"{LINE} {i % 4}", f"{LINE} of {i}"]) for i in range(40)})
    found = []
    for share in (10_000, 4, 1):  # all shared lines count as common, then one of them, then none
        monkeypatch.setattr(line_runs, "COMMON_LINES", share)
        found.append(sorted(tuple(r) for r in line_report(texts).collect()))
    assert found[0] == found[1] == found[2]
    assert [r[2] for r in found[0]] == [2] * 36 + [1] * 3 + [0]
