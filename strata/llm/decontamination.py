"""Benchmark passages in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units give way to a placeholder of
their type, other words are compared in lower case and punctuation is left
out. Every run of ten template words is a window. A document holds a passage
if it shares a window with a benchmark item and its values fit: where the item
repeats a value the document repeats one too, and where the values differ they
differ in both. Windows of mostly placeholders say nothing and are skipped.

An item that has no such window, as it is short or dense in values, is one
window as a whole. With fewer than six words besides its values, it is found
only with the same values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.keyfilter import FILTER_BITS, filter_words
from strata.llm.shingles import WordHashes, mixed
from strata.llm.storage import stored

WINDOW = 10
LEAST_WORDS = 6
# Units of measure and currencies; they count as such only next to a number.
UNITS = """mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs day days week weeks month months year
years second seconds minute minutes hour hours meter meters metre metres kilometer kilometers kilometre kilometres mile
miles foot feet inch inches gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres percent
dollar dollars euro euros cent cents usd eur gbp kmh mph kwh watt watts volt volts degree degrees""".split()

_TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:\n$€£%]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD, _END, _TITLE, _SLOT = 0, 1, 2, 3
_NUMBER, _NAME, _UNIT = (np.uint64(4 * i + _SLOT) for i in (1, 2, 3))

# Hash, value pattern and size of a window.
Found = tuple[int, str, int]


class Template(dict):
    """Template value of each token met so far: a hash whose low two bits tell its kind."""

    def __init__(self):
        super().__init__()
        self.words = WordHashes()
        self.units = set(UNITS) | set("$€£%")

    def __missing__(self, token: str) -> int:
        if len(self) >= self.words.limit:
            self.clear()
        if token in ".!?:\n":
            value = _END
        elif token[0].isdigit():
            value = int(_NUMBER)
        elif token in self.units:
            value = self.words[token.encode()] & ~3 | _SLOT
        else:
            kind = _TITLE if len(token) > 1 and token[0].isupper() and token[1:].islower() else _WORD
            value = self.words[token.lower().encode("utf-8", "surrogatepass")] & ~3 | kind
        self[token] = value
        return value


class Words:
    """Template values of the words of a text, without what ends a sentence.

    A name is a capitalised word that does not begin a sentence.
    """

    def __init__(self, text: str | None, template: Template):
        tokens = _TOKEN.findall(text or "")
        codes = np.fromiter(map(template.__getitem__, tokens), np.uint64, len(tokens))
        number = np.concatenate([[False], codes == _NUMBER, [False]])
        units = (codes & np.uint64(3) == _SLOT) & ~number[1:-1]
        codes = np.where(units, np.where(number[:-2] | number[2:], _UNIT, codes & ~np.uint64(3)), codes)
        before = np.concatenate([[np.uint64(_END)], codes[:-1]])
        kinds = codes & np.uint64(3)
        names = (kinds == _TITLE) & ((before & np.uint64(3)) != _END)
        inside = np.flatnonzero(kinds != _END)
        self.tokens, self.inside, self.template = tokens, inside, template
        # What each word counts as where a text begins with it.
        self.first = np.where(kinds == _TITLE, codes & ~np.uint64(3), codes)[inside]
        self.codes = np.where(names[inside], _NAME, self.first)
        self.slots = (self.codes & np.uint64(3)) == _SLOT

    def __len__(self) -> int:
        return len(self.codes)

    def literal(self) -> np.ndarray:
        """Hashes of the words in lower case, values included."""
        codes = self.codes.copy()
        for i in np.flatnonzero(self.slots):
            word = self.tokens[self.inside[i]].lower().encode("utf-8", "surrogatepass")
            codes[i] = self.template.words[word] & ~3
        return codes

    def pattern(self, start: int, size: int, whole: bool = False) -> str:
        """Which values of a window are equal; the first word of a ``whole`` text is no name."""
        places = [i for i in range(start, start + size) if self.slots[i]]
        if whole and places[:1] == [start] and self.first[start] & np.uint64(3) != _SLOT:
            del places[0]
        values = [self.tokens[self.inside[i]].lower() for i in places]
        return " ".join(str(values.index(v)) for v in values)


def maybe_wanted(value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    place = (value & np.uint64(len(wanted) * 64 - 1)).astype(np.int64)
    return (wanted[place >> 6] >> (place & 63)) & 1 == 1


def windows(words: Words, wanted: np.ndarray | None = None) -> Iterator[Found]:
    """Windows of ten words of a text, of those only that ``wanted`` may hold."""
    count = len(words) - WINDOW + 1
    if count < 1:
        return
    value = np.zeros(count, np.uint64)
    for offset in range(WINDOW):
        value = value * _BASE + words.codes[offset : offset + count]
    value = mixed(value)
    filled = np.concatenate([[0], np.cumsum(words.slots)])
    use = filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LEAST_WORDS
    if wanted is not None:
        use &= maybe_wanted(value, wanted)
    for start in np.flatnonzero(use):
        yield int(value[start].astype(np.int64)), words.pattern(start, WINDOW), 0


def whole_windows(words: Words, sizes: list[int], wanted: np.ndarray | None = None) -> Iterator[Found]:
    """Windows of other ``sizes``, each as if it were a text of its own.

    They come as templates and, with an empty pattern, as their literal words.
    """
    sizes = [size for size in sizes if 0 < size <= len(words)]
    if not sizes:
        return
    powers, inverses = (
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), base)])) for base in (_BASE, _INVERSE)
    )
    for codes, is_template in ((words.codes, True), (words.literal(), False)):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * inverses[:-1])])
        for size in sizes:
            value = (sums[size:] - sums[:-size]) * powers[size - 1 : -1]
            if is_template:
                count = len(value)
                value = value + (words.first[:count] - codes[:count]) * powers[size - 1]
            value = mixed(value)
            use = np.ones(len(value), bool) if wanted is None else maybe_wanted(value, wanted)
            for start in np.flatnonzero(use):
                yield int(value[start].astype(np.int64)), words.pattern(start, size, True) if is_template else "", size


def item_windows(words: Words) -> Iterator[Found]:
    """Windows of a benchmark item, or the whole item as one where none says enough."""
    usual = list(windows(words))
    if usual or not len(words):
        yield from usual
        return
    template, literal = whole_windows(words, [len(words)])
    yield template if len(words) - np.count_nonzero(words.slots) >= LEAST_WORDS else literal


def template_windows(texts: DataFrame, key_name: str, find: Callable[[Words], Iterator[Found]]) -> DataFrame:
    """Distinct windows that ``find`` gives for every text.

    Columns: the text's key, ``window`` (a hash), ``pattern`` (which values are
    equal) and ``size``, which is 0 for the usual ten words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template()
        for batch in batches:
            found = [
                (key, *window)
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for window in set(find(Words(text.as_py(), template)))
            ]
            columns = list(zip(*found)) or [(), (), (), ()]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int32()]
            names = [key_name, "window", "pattern", "size"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.select(F.col(key_name).cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, f"`{key_name}` bigint, window bigint, pattern string, size int"
    )


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each such pair.

    Returns ``doc_id``, ``item_id`` and ``n_windows``, the number of windows
    they share. Texts that are null or have no words match nothing; repeated
    rows and rows with the same id count once; other columns are ignored.
    """
    known = stored(template_windows(benchmark, "item_id", item_windows).where("item_id is not null").distinct(), "benchmark_windows")
    wanted = filter_words(known, F.col("window"), FILTER_BITS)
    sizes = [row["size"] for row in known.where("size > 0").select("size").distinct().collect()]

    def document_windows(words: Words) -> Iterator[Found]:
        yield from windows(words, wanted)
        yield from whole_windows(words, sizes, wanted)

    found = template_windows(documents, "doc_id", document_windows).where("doc_id is not null")
    pairs = found.join(known, ["window", "pattern", "size"])
    return pairs.groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("n_windows"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage, in the same columns."""
    found = benchmark_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
