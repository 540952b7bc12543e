"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Every value is a number within the set of all values of its format. A keyed
Feistel permutation of that set turns it into another value of the same
format: a valid card number stays one, a date stays a date. Equal values get
equal pseudonyms in all documents, different values different ones, and the
same key always gives the same result.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Longer addresses are permuted in parts of so many characters.
ADDRESS_PART = 64
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
# What stands before the @; it is looked for only where a run of its characters begins, so that long words take linear time.
ADDRESS = re.compile(r"(?<![\w.+%-])[._+%-]*+(?P<email>[^\W_](?:[\w.+%-]*\w)?)(?=@[\w-]++(?:\.[\w-]+)+)")
VALUE = re.compile(
    r"(?P<token>\b(?=\w*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})\b)"
    r"|(?P<iban>\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![./-]?\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-]))"
    r"|(?P<social>(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-]))"
    r"|(?P<account>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\d))"
)


def permuted(value: int, size: int, key: bytes, kind: str, fits: Callable[[int], bool] = lambda _: True) -> int:
    """Keyed permutation of the numbers below ``size`` that fit; ``value`` must be one of them."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            message = f"{kind}:{size}:{turn}:".encode() + right.to_bytes(width, "big")
            mix = int.from_bytes(blake2b(message, key=key, digest_size=min(64, width + 8)).digest(), "big")
            left, right = right, left ^ (mix & mask)
        value = left << half | right
        if value < size and fits(value):
            return value


def luhn_valid(digits: str) -> bool:
    """The check that payment card numbers pass."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def refilled(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order, each in its own script."""
    new = iter(digits)
    return "".join(chr(ord(c) - int(c) + int(next(new))) if c.isdecimal() else c for c in form)


@cache
def alphabet(c: str) -> str:
    """Characters that may stand for ``c`` in an address: digits or letters of its script and case; else only itself."""
    if c.isdecimal():
        return "".join(chr(ord(c) - int(c) + i) for i in range(10))
    if not c.isalpha():
        return c
    block = ord(c) & ~127
    return "".join(d for d in map(chr, range(block, block + 128)) if unicodedata.category(d) == unicodedata.category(c))


def _digits(text: str, key: bytes, kind: str, fits: Callable[[str], bool] = lambda _: True) -> str:
    old = "".join(filter(str.isdigit, text))
    new = permuted(int(old), 10 ** len(old), key, kind, lambda n: fits(f"{n:0{len(old)}}"))
    return refilled(text, f"{new:0{len(old)}}")


def _address(text: str, key: bytes) -> str:
    places = [alphabet(c) for c in text]
    value, size = 0, 1
    for c, letters in zip(text, places):
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, new = permuted(value, size, key, "".join(str(len(p)) for p in places)), []
    for letters in reversed(places):
        value, at = divmod(value, len(letters))
        new.append(letters[at])
    return "".join(reversed(new))


def _date(text: str, key: bytes) -> str:
    forms = ["%Y-%m-%d"] if text[4] == "-" else ["%d.%m.%Y"] if text[2] == "." else ["%m/%d/%Y", "%d/%m/%Y"]
    plain = "".join(str(int(c)) if c.isdecimal() else c for c in text)
    for form in forms:
        try:
            day = dt.datetime.strptime(plain, form).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return text
        late = form == "%d/%m/%Y"  # such dates have a day over 12, or they would read as month first
        fits = lambda n: not late or dt.date.fromordinal(FIRST_DAY + n).day > 12
        new = permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, form, fits)
        return refilled(text, "".join(filter(str.isdecimal, dt.date.fromordinal(FIRST_DAY + new).strftime(form))))
    return text


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    check = lambda body, two: int("".join(str(int(c, 36)) for c in body + plain[:2] + two)) % 97
    if check(plain[4:], plain[2:4]) != 1:
        return text
    body = _digits(plain[4:], key, "iban" + plain[:2]) if any(map(str.isdigit, plain[4:])) else plain[4:]
    new = iter(f"{plain[:2]}{98 - check(body, '00'):02}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def pseudonym(kind: str, text: str, key: bytes) -> str:
    """Another value of the same format; ``text`` itself if it is not valid in its format."""
    if kind == "email":
        return "".join(_address(text[i : i + ADDRESS_PART], key) for i in range(0, len(text), ADDRESS_PART))
    if kind == "token":
        new = f"{permuted(int(text, 16), 16 ** len(text), key, kind):0{len(text)}x}"
        return new if text == text.lower() else new.upper()
    if kind == "iban":
        return _iban(text, key)
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        new = ".".join(map(str, permuted(int.from_bytes(parts, "big"), 1 << 32, key, kind).to_bytes(4, "big")))
        return "".join(c if c == "." else alphabet(text[0])[int(c)] for c in new)
    if kind == "date":
        return _date(text, key)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
        return country + _digits(text[len(country) :], key, kind)
    if kind == "social":
        return _digits(text, key, kind, lambda d: not re.match(r"000|666|9|...00|.....0000", d))
    valid = luhn_valid("".join(filter(str.isdigit, text)))
    return _digits(text, key, kind, lambda d: luhn_valid(d) == valid)


def values(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every value in order; addresses come before what else their characters may be."""
    done = 0
    for address in ADDRESS.finditer(text) if "@" in text else ():
        start, end = address.span("email")
        yield from ((m.lastgroup, *m.span()) for m in VALUE.finditer(text, done, start))
        yield "email", start, end
        done = end
    yield from ((m.lastgroup, *m.span()) for m in VALUE.finditer(text, done))


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with all values replaced, and how many were."""
    pieces, done, found = [], 0, 0
    for kind, start, end in values(text):
        old = text[start:end]
        new = pseudonym(kind, old, key)
        found += new != old
        pieces += text[done:start], new
        done = end
    return "".join([*pieces, text[done:]]), found


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms and ``n_values`` replaced, for every row.

    Covers e-mail addresses (up to the @), access tokens, bank accounts, card
    and other long numbers, phone and social security numbers, IP addresses
    and dates. A null text stays null; texts without such values stay as they
    are; other columns are ignored. Whoever holds ``key`` (up to 64 bytes) can
    reverse the permutation.
    """
    worth = re.compile(r"\d|@").search

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() for value in batch.column("text"))
            rows = [pseudonymised(text, key) if text and worth(text) else (text, 0) for text in texts]
            new, counts = zip(*rows) if rows else ((), ())
            columns = [batch.column("doc_id"), pa.array(new, pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_values"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(replace, "doc_id bigint, text string, n_values bigint")
