"""Licence texts in documents, found by the digest of their canonical form."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, without the space between words, and the form they are compared in.
SPELLINGS = {
    "licence": "license",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "https": "http",
    "version": "v",
}
COPYRIGHT_LINE = "^[^\\p{L}(©]*(copyright\\b(?! holder| notice)|\\(c\\)|©|all rights reserved)"

TEXTS = Path(__file__).with_name("licence_texts")
TERMS_END = "END OF TERMS AND CONDITIONS"
# Characters of the canonical form by which lines that may begin a text are found, and by which they are compared further.
START = 16
HEAD = 48
# Known texts up to this number are sent to all executors, about 100 bytes each.
BROADCAST_TEXTS = 50_000

# How one-line notices call the licences.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
NOTICES = ["Licensed under", "Released under", "This work is licensed under", "This project is licensed under"]
GNU_NOTICE = """This {} is free software; you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
GNU_WORKS = [
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "program", "GNU General Public License", "2"),
    ("GPL-3.0", "program", "GNU General Public License", "3"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
]

# Notices of several lines and short texts, by their SPDX identifiers; longer texts are in ``TEXTS``.
KNOWN_TEXTS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]


def forms(text: str) -> list[str]:
    """A text with and without what follows its terms, the numbers of its clauses and up to two title paragraphs."""
    found = []
    bodies = [text, text.partition(TERMS_END)[0] + TERMS_END] if TERMS_END in text else [text]
    for body in [*bodies, *(re.sub(r"(?m)^\s*\d+\.\s", "", body) for body in bodies)]:
        for _ in range(3):
            found.append(body)
            title, _, body = body.strip().partition("\n\n")
            if len(title) > 200 or not body:
                break
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """Public licence texts and notices as ``licence`` and ``text``; callers may add their own."""
    texts = [*KNOWN_TEXTS, *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]
    rows = [(licence, form) for licence, text in texts for form in forms(text)]
    rows += [(licence, f"{notice} {name}") for licence, names in NAMES.items() for name in names for notice in NOTICES]
    rows += [(licence, GNU_NOTICE.format(*words)) for licence, *words in GNU_WORKS]
    rows += [(licence, f"SPDX-License-Identifier: {licence}") for licence in sorted({licence for licence, _ in rows})]
    return spark.createDataFrame(rows, "licence string, text string")


def canonical_line(line: Column) -> Column:
    """Letters and digits of a line in lower case and usual spelling; nothing of a copyright line."""
    lower = F.lower(line)
    plain = F.regexp_replace(lower, "[^\\p{L}\\p{N}]+", "")
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return F.when(F.rlike(lower, F.lit(COPYRIGHT_LINE)), "").otherwise(plain)


def canonical_lines(text: str) -> Column:
    return F.transform(F.split(F.col(text).cast("string"), "\n", -1), canonical_line)


def run_of_lines(lines: Column, first: Column, length: Column) -> Column:
    """Whole lines from number ``first`` on, joined until they have ``length`` bytes or more."""
    return F.aggregate(
        F.slice(lines, first, length),
        F.lit(""),
        lambda text, line: F.when(F.octet_length(text) < length, F.concat(text, line)).otherwise(text),
    )


def licence_scan(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences of every row of ``documents``: ``doc_id``, ``licences``, ``whole_text``.

    Runs of whole lines that begin like a known text and are as long are joined
    with the known texts by the digest of their canonical form, so a text is
    found wherever it stands in a document and however it is wrapped.
    ``licences`` lists in order what was found; ``whole_text`` says that the
    document is nothing but a licence text. Null and empty texts have none.
    Rows that share a ``doc_id``, null included, share their findings; other
    columns are ignored. How the known texts begin and how long they are becomes
    part of the query, so ``licences`` should list thousands of texts, not millions.
    """
    texts = licences.select("licence", F.array_join(canonical_lines("text"), "").alias("unit")).where("unit <> ''")
    known = texts.select("licence", F.sha2("unit", 256).alias("digest")).distinct()
    shapes = texts.groupBy(F.left("unit", F.lit(HEAD)).alias("head"), F.octet_length("unit").alias("length")).count().collect()
    if not shapes:
        return documents.select("doc_id", F.array().cast("array<string>").alias("licences"), F.lit(False).alias("whole_text"))
    if sum(shape["count"] for shape in shapes) <= BROADCAST_TEXTS:
        known = F.broadcast(known)
    start = min(START, *(len(shape["head"]) for shape in shapes))
    starts = sorted({shape["head"][:start] for shape in shapes})
    lengths = F.array(*(F.struct(F.lit(shape["head"]).alias("head"), F.lit(shape["length"]).alias("length")) for shape in shapes))

    def candidates(lines: Column) -> Column:
        """Digest of every run of lines that may be a known text, and whether it is all there is."""
        size = F.octet_length(F.array_join(lines, ""))

        def beginning(i: Column, least: int) -> Column:
            """Text from line ``i`` on with ``least`` characters or more; no line is empty."""
            two = F.concat(F.get(lines, i), F.coalesce(F.get(lines, i + 1), F.lit("")))
            return F.when(F.length(two) >= least, two).otherwise(F.array_join(F.slice(lines, i + 1, F.lit(least)), ""))

        def runs(i: Column) -> Column:
            def run(shape: Column) -> Column:
                text = run_of_lines(lines, i + 1, shape["length"])
                return F.struct(F.sha2(text, 256).alias("digest"), (shape["length"] == size).alias("whole"))

            fitting = F.transform(F.array(beginning(i, HEAD)), lambda text: F.filter(lengths, lambda shape: F.startswith(text, shape["head"])))
            return F.transform(F.flatten(fitting), run)

        numbers = F.transform(lines, lambda line, i: i)
        return F.flatten(F.transform(F.filter(numbers, lambda i: F.left(beginning(i, start), F.lit(start)).isin(starts)), runs))

    # The lines are bound as a lambda's argument: as a column they would be made anew for each line.
    lines = F.filter(canonical_lines("text"), lambda line: line != "")
    runs = documents.select("doc_id", F.explode(F.flatten(F.transform(F.array(lines), candidates))).alias("run")).select("doc_id", "run.*")
    found = runs.join(known, "digest").groupBy(F.col("doc_id").alias("found_id")).agg(
        F.array_sort(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text")
    )
    return documents.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id",
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
    )
