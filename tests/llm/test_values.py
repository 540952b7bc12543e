"""Pseudonyms, licences, URLs and archives. All personal values here are made up."""

import hashlib
import random
import re

import pytest

from strata.llm import pseudonyms as ps
from strata.llm.licences import KNOWN_TEXTS, TEXTS, known_licences, licence_scan
from strata.llm.urls import judge_urls
from strata.llm.warc import archived_pages, cuts, write_archives

KEY = b"a key for tests"


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(ps.permuted(i, size, KEY, "test") for i in range(size)) == list(range(size))


def test_values_keep_their_format_and_stay_linked(documents):
    values = ["jan.12@mail.example.com", "+1 (017) 555-7713", "4111 1111 1111 1111", "2024-02-29", "10.0.0.1", "a1" * 20]
    texts = {i: f"See {value}, twice {value}!" for i, value in enumerate(values)} | {10: None, 11: "", 12: "Version 2.0 of 15 files in 1999."}
    rows = {r["doc_id"]: r for r in ps.pseudonymise(documents(texts), KEY).collect()}
    for i, value in enumerate(values):
        one, two = re.fullmatch(r"See (.*), twice (.*)!", rows[i]["text"]).groups()
        assert one == two != value and rows[i]["n_values"] == 2
        shape = lambda text: re.sub(r"[a-z]", "a", re.sub(r"\d", "9", text))
        assert i in (4, 5) or shape(one) == shape(value)
        assert i != 2 or ps.luhn_valid(one.replace(" ", ""))
    assert [rows[i]["text"] for i in (10, 11, 12)] == [texts[i] for i in (10, 11, 12)]
    assert ps.pseudonym("iban", "DE89 3704 0044 0532 0130 01", KEY) == "DE89 3704 0044 0532 0130 01"  # wrong check digits


def test_values_in_other_scripts_and_very_long_words():
    for text in ["иван.петров@mail.example", "+49 151 ٢٣٤٥ ٦٧٨٩", "٢٠٢٤-٠١-٠٢"]:
        new, found = ps.pseudonymised(text, KEY)
        assert found == 1 and new != text
        kinds = lambda value: [c if c in "@.-+ " else (c.isdecimal(), c.isascii()) for c in value]
        assert kinds(new) == kinds(text)
    assert ps.pseudonymised("x" * 1_000_000, KEY) == ("x" * 1_000_000, 0)
    long, found = ps.pseudonymised("x" * 1_000_000 + "@mail.example", KEY)
    assert found == 1 and len(long) == 1_000_013 and long.endswith("@mail.example")


def test_an_address_is_replaced_whole_where_it_begins_like_a_number():
    new, found = ps.pseudonymised("+1 555 1234567.bob@mail.example", KEY)
    assert new.startswith("+1 555 ") and "1234567" not in new and "bob" not in new and found == 1


def test_licences(spark, documents):
    mit = next(text for name, text in KNOWN_TEXTS if name == "MIT" and "hereby" in text)
    texts = {1: "Copyright (c) 2020 Somebody\n" + mit.upper().replace("SUBLICENSE", "sub-licence"), 2: "Some text.\nreleased under the MIT licence", 3: None, 4: "", 5: "All rights reserved.", 6: "mit"}
    rows = {r["doc_id"]: (r["licences"], r["whole_text"]) for r in licence_scan(documents(texts), known_licences(spark)).collect()}
    assert rows == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False), 5: ([], False), 6: ([], False)}


def test_licence_texts_are_found_whole_wrapped_and_inside_documents(spark, documents):
    full = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    mit = next(text for name, text in KNOWN_TEXTS if name == "MIT" and "hereby" in text).partition("\n\n")[2]
    header = """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.

import os
"""
    cases = [(text, name, True) for name, text in full.items()]
    cases += [(full["GPL-3.0"].partition("\n\n")[2], "GPL-3.0", True), (mit, "MIT", True)]
    cases += [(header, "Apache-2.0", False), (f"Some text.\n\n{mit}\n\nMore text.", "MIT", False)]
    rows = licence_scan(documents({i: case[0] for i, case in enumerate(cases)}), known_licences(spark)).collect()
    found = {r["doc_id"]: (r["licences"], r["whole_text"]) for r in rows}
    for i, (_, name, whole) in enumerate(cases):
        assert name in found[i][0] and found[i][1] == whole, (name, found[i])


def test_licences_join_by_digest_for_null_ids_and_repeated_titles(spark):
    rows = [(None, "Released under the MIT License"), (1, "GNU General Public License\n" * 10_000), (2, "a\n" * 100_000), (3, "Released under the\nMIT License\n" * 2)]
    scan = licence_scan(spark.createDataFrame(rows, "doc_id bigint, text string"), known_licences(spark))
    assert {r["doc_id"]: (r["licences"], r["whole_text"]) for r in scan.collect()} == {None: (["MIT"], True), 1: ([], False), 2: ([], False), 3: (["MIT"], False)}


def test_licences_equal_a_plain_search(spark, documents):
    known = {"A": "Use it\nas you like it, at your own risk and cost", "B": "Use it as you like it", "C": "Give credit"}
    parts = ["Use it as you like", "it, at your own", "risk and cost.", "it", "", "Copyright 2020 me", "Give", "credit!", "Use it"]
    chosen = random.Random(3)
    texts = {i: "\n".join(chosen.choices(parts, k=chosen.randint(0, 9))) for i in range(300)}
    plain = lambda text: re.sub(r"\W", "", text.lower())

    def search(text):
        lines = [plain(line) for line in text.split("\n") if plain(line) and not line.startswith("Copyright")]
        runs = {"".join(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)}
        return [name for name, words in known.items() if plain(words) in runs], "".join(lines) in map(plain, known.values())

    table = spark.createDataFrame(list(known.items()), "licence string, text string")
    found = {r["doc_id"]: (r["licences"], r["whole_text"]) for r in licence_scan(documents(texts), table).collect()}
    assert found == {i: search(text) for i, text in texts.items()} and any(names for names, _ in found.values())


def test_urls(spark):
    urls = ["http://a.example.com/en/1", "http://www.example.com/en/", "HTTP://B.NET/es/?x", "https://c.org/a#b", None, "no url", "http://com", "x://notnet/fr/", "http://a.com?b/c"]
    rows = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("b.net", "/es/", "net/es/"),
        ("c.org", "/a", None), ("", "", None), ("", "", None), ("com", "", None), ("notnet", "/fr/", None), ("a.com", "", None),
    ]
    assert [r["verdict"] for r in rows[:3]] == ["block", "allow", "block"] and {r["verdict"] for r in rows} <= {"allow", "block"}
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_chunks_never_hold_the_record_mark():
    payload = b"WARC/1.1\r\nWARC/1.1\r\n" * 3 + b"x" * 50
    for size in (7, 10, 33, 1000):
        chunks = list(cuts(payload, size))
        assert b"".join(chunks) == payload and not any(b"WARC/1.1\r\n" in c for c in chunks)


def test_pages_come_back_from_their_archives(spark):
    big = "é" * 1_300_000
    pages = {1: "b" * 1000, 2: "b" * 1000, 3: None, 4: "", 5: "c" * 999, 6: "c" * 999, 7: "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\x00", 8: big, 9: "b" * 1000}
    table = spark.createDataFrame([(i, f"http://a/{i}" if i > 1 else None, h, "x") for i, h in pages.items()], "page_id bigint, url string, html string, digest string")
    rows = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, write_archives(table)).collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        link = ("revisit", 9) if i in (1, 2) else ("response", None)
        assert rows[i] == (len(payload), hashlib.sha1(payload).hexdigest(), *link)
    assert archived_pages(spark, write_archives(table.limit(0))).count() == 0
