"""Finds documents that hold benchmark questions, also with other numbers, names and units.

Texts are turned into templates: numbers, units and names become typed
placeholders, all other words are lower-cased and lose their punctuation.  A
question whose numbers were changed still has the same template.  Capitals tell
names from words, so texts are also read without regard to them, which finds
copies in other case.  What a text's template is depends on that text alone.

Windows of ``WINDOW`` template words are joined by hash.  Documents have far more
windows than the benchmark, so tasks first look each up in a bitmap of the
benchmark's hashes.  It has ``FILTER_BITS`` bits however large the benchmark is,
and lets all matching windows pass, with few others.  Only these are shuffled.

Since placeholders also match by chance, each stretch of a document that may be a
copy is judged by itself, and its slots are compared: wherever the question
repeats a value, the stretch must repeat the one it has in its place, and
different values must stay different.  Windows that break this are not counted.
A window of nothing but placeholders says nothing by itself, so it has to have
the same values.  A document is contaminated if one stretch holds at least
``MIN_SHARE`` of a question's windows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.llm.tables import in_parts, kept, schema_with

WINDOW = 5
MIN_SHARE = 0.8
#: Size of the bitmap of window hashes: 16 MB, in parts as long as Spark's bitmaps.
FILTER_BITS = 2**27
PART_BITS = 2**15
REMEMBERED_WORDS = 200_000
#: Characters of text whose windows a task holds at a time, about: some 30 MB of hashes and codes.
CHARACTERS_AT_ONCE = 1_000_000
NUMBER, UNIT, NAME = 1, 2, 3
#: Units of measurement, time and money, singular and plural.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kmh".split()
)
#: Words for numbers, also joined by hyphens.
NUMBER_WORDS = {
    word: n
    for n, word in enumerate(
        "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
        "seventeen eighteen nineteen".split()
    )
}
NUMBER_WORDS |= {w: 10 * n for n, w in enumerate("twenty thirty forty fifty sixty seventy eighty ninety".split(), 2)}
NUMBER_WORDS |= {"hundred": 100, "thousand": 1000, "million": 10**6, "billion": 10**9}
EDGES = "€£!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’„…¿¡–—"


def is_number(word: str) -> bool:
    """Whether a lower-case word is a number, in digits or written out."""
    return word[0].isdigit() or all(part in NUMBER_WORDS for part in word.split("-"))


def amount(value: str) -> str:
    """The value, in digits if it is a number written out."""
    if not value or value[0].isdigit() or not is_number(value):
        return value
    total = 0
    for part in map(NUMBER_WORDS.__getitem__, value.split("-")):
        total = total * part if total and part >= 100 else total + part
    return str(total)


class Words(dict):
    """Numbers raw words from 1 as they come, with their template codes."""

    def __init__(self) -> None:
        self._codes = np.array([(0, 0, 0, True)], np.int64)
        self._new: list[tuple[int, int, int, bool]] = []

    def codes(self) -> np.ndarray:
        """A row for every word, after one for the end of a text.

        It has the word's code as written, where a capital makes it a name, its
        code without regard to capitals, and a hash of its value; then whether it
        ends a sentence.  Tokens without letter or digit have code -1.
        """
        if self._new:
            self._codes = np.concatenate([self._codes, np.array(self._new, np.int64)])
            self._new = []
        return self._codes

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGES)
        plain = word.lower()
        value = xxhash.xxh3_64_intdigest(amount(plain)) >> 1 | (NAME + 1)
        if not word:
            code = (-1, -1)
        elif is_number(plain):
            code = (NUMBER, NUMBER)
        elif plain in UNITS:
            code = (UNIT, UNIT)
        else:
            code = (NAME if word[0].isupper() else value, value)
        self._new.append((*code, value, raw[-1] in ".!?:"))
        self[raw] = len(self) + 1
        return self[raw]


def tokens(text: str) -> list[str]:
    return text.replace("\n", " . ").split()


class Templates:
    """All words of several texts in a row, with a 0 after each text.

    ``written``, ``caseless`` and ``values`` are the words' codes, ``begins``
    tells where a sentence begins and ``starts`` where each text does.
    """

    def __init__(self, texts: list[str], words: Words) -> None:
        ids = [np.fromiter(map(words.__getitem__, tokens(text)), np.int64) for text in texts]
        stop = np.array([0])
        joined = np.concatenate([x for i in ids for x in (i, stop)]) if ids else stop
        self.written, self.caseless, self.values, ends = (column[joined] for column in words.codes().T)
        self.begins = np.concatenate([[True], ends[:-1] > 0])
        self.starts = np.cumsum([0, *(len(i) + 1 for i in ids)])

    def windows(self, *readings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every window and the number of its first word in ``places``, which come third.

        A window comes once for each of the ``readings`` in which it is different.
        """
        places = np.flatnonzero(self.written >= 0)
        n = max(0, len(places) - WINDOW + 1)

        def throughout(words: np.ndarray) -> np.ndarray:
            return np.logical_and.reduce([words[k : k + n] for k in range(WINDOW)])

        within = throughout(self.written[places] != 0)
        hashes, found = [], []
        for reading in readings:
            codes = reading[places]
            mixed = hashed([codes[k : k + n] for k in range(WINDOW)])
            only_slots = np.flatnonzero(throughout(codes <= NAME))
            mixed[only_slots] = hashed([self.values[places[only_slots + k]] for k in range(WINDOW)])
            new = within.copy()
            for earlier in hashes:
                new &= earlier != mixed
            hashes.append(mixed)
            found.append(np.flatnonzero(new))
        return np.concatenate([h[i] for h, i in zip(hashes, found)]), np.concatenate(found), places


def hashed(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the codes that have the same place in all of ``words``."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for codes in words:
        mixed ^= codes.view(np.uint64)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def names_in(raw: list[str]) -> set[str]:
    """A question's names, in lower case: words that have a capital inside sentences and never lack it."""
    small, inside, begins = set(), set(), True
    for token in raw:
        if word := token.strip(EDGES):
            if not word[0].isupper():
                small.add(word.lower())
            elif not begins:
                inside.add(word.lower())
        begins = token[-1] in ".!?:"
    return inside - small


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * WINDOW, pa.array(rows.ravel(), pa.int64()))


def _question_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every question's windows, with the values of numbers, units and names in ``slots`` and 0 for other words."""
    for batch in in_parts(batches, CHARACTERS_AT_ONCE):
        texts = batch["text"].to_pylist()
        t = Templates(texts, Words())
        raws = [tokens(text) for text in texts]
        names = map(names_in, raws)
        known = [x for own, raw in zip(names, raws) for x in (*(w.strip(EDGES).lower() in own for w in raw), False)]
        template = np.where(t.begins & ~np.array([*known, False][: len(t.begins)], bool), t.caseless, t.written)
        hashes, numbers, places = t.windows(template, t.caseless)
        words = places[numbers[:, None] + np.arange(WINDOW)]
        owner = np.searchsorted(t.starts, words[:, 0], side="right") - 1
        _, once = np.unique(numbers, return_index=True)
        sizes = np.bincount(owner[once], minlength=len(batch))
        slots = np.where(template[words] <= NAME, t.values[words], 0)
        yield pa.RecordBatch.from_arrays(
            [batch["item"].take(pa.array(owner)), batch["item_id"].take(pa.array(owner)), pa.array(sizes[owner]),
             pa.array(hashes), pa.array(numbers), _lists(slots)],
            names=["item", "item_id", "n_windows", "hash", "asked", "slots"],
        )


def _document_windows(bits: np.ndarray) -> Callable:
    """Finds the documents' windows whose hashes are in ``bits``, with the values of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in in_parts(batches, CHARACTERS_AT_ONCE):
            if len(words) > REMEMBERED_WORDS:
                words = Words()
            t = Templates(batch["text"].to_pylist(), words)
            # At the start of a sentence, a capitalised word may be a name or not.
            hashes, numbers, places = t.windows(np.where(t.begins, t.caseless, t.written), t.written, t.caseless)
            bit = hashes & (FILTER_BITS - 1)
            known = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            found = places[numbers[known, None] + np.arange(WINDOW)]
            owner = pa.array(np.searchsorted(t.starts, found[:, 0], side="right") - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(owner), batch["doc_id"].take(owner), pa.array(hashes[known]),
                 pa.array(numbers[known]), _lists(t.values[found])],
                names=["row", "doc_id", "hash", "found", "values"],
            )

    return run


def hash_bits(windows: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the bit of every ``hash`` is set."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = windows.groupBy(F.floor(bit / PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(bit % PART_BITS).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part in parts.toLocalIterator():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def stretches(asked: np.ndarray, found: np.ndarray, length: int, least: float) -> Iterator[np.ndarray]:
    """Matches that may form one copy of a question of ``length`` words, for every place where a copy may begin.

    ``asked`` and ``found`` number the matching windows in the question and the
    document.  Their difference tells where a copy would begin.  A copy with
    words put in, left out or moved has several such beginnings, less than
    ``length`` apart; of a window's matches the nearest one counts.  Stretches
    of fewer than ``least`` windows are left out, those with the longest
    unbroken part come first.
    """
    begin = found - asked
    order = np.argsort(begin, kind="stable")
    begins, sizes = np.unique(begin, return_counts=True)
    low = np.searchsorted(begin[order], begins - length, side="right")
    high = np.searchsorted(begin[order], begins + length, side="left")
    for k in np.argsort(-sizes, kind="stable"):
        if high[k] - low[k] >= least:
            near = order[low[k] : high[k]]
            near = near[np.argsort(np.abs(begin[near] - begins[k]), kind="stable")]
            _, nearest = np.unique(asked[near], return_index=True)
            if len(nearest) >= least:
                yield near[nearest]


def consistent_share(slots: np.ndarray, values: np.ndarray, n_windows: int) -> tuple[float, bool]:
    """Share of a question's windows that a stretch holds with consistent slots, and whether slot values differ.

    For each matching window, ``slots`` has the question's values and ``values`` the document's.
    """
    pairs = [[(a, b) for a, b in zip(*w) if a] for w in zip(slots.tolist(), values.tolist())]
    votes = defaultdict(Counter)
    for window in pairs:
        for a, b in window:
            votes[a][b] += 1
    meaning, taken = {}, {}
    for a, counts in sorted(votes.items(), key=lambda x: (-max(x[1].values()), x[0])):
        # A value that stayed as it was is preferred, then the most frequent one.
        for b in sorted(counts, key=lambda b: (-counts[b], b != a, b)):
            if taken.setdefault(b, a) == a:
                meaning[a] = b
                break
    held = sum(all(meaning.get(a) == b for a, b in window) for window in pairs)
    return held / n_windows, any(a != b for a, b in meaning.items())


def _judge(min_share: float) -> Callable:
    """Share and changed slots of the best stretch for every document and question, if it is a copy."""

    def best(matches: pa.StructScalar, n_windows: int) -> tuple[float, bool]:
        rows = matches.values
        asked, found = (rows.field(c).to_numpy() for c in ("asked", "found"))
        slots, values = (rows.field(c).flatten().to_numpy().reshape(-1, WINDOW) for c in ("slots", "values"))
        result = (0.0, False)
        for stretch in stretches(asked, found, n_windows + WINDOW - 1, min_share * n_windows):
            share, changed = consistent_share(slots[stretch], values[stretch], n_windows)
            result = max(result, (share, not changed))
            if result == (1, True):
                break
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(m, n.as_py()) for m, n in zip(batch["matches"], batch["n_windows"])]
            copies = pa.array([i for i, (share, _) in enumerate(found) if share >= min_share], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(copies),
                    batch["item_id"].take(copies),
                    pa.array([share for share, _ in found], pa.float64()).take(copies),
                    pa.array([not same for _, same in found], pa.bool_()).take(copies),
                ],
                names=["doc_id", "item_id", "share", "changed_slots"],
            )

    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """doc_id, item_id, share and changed_slots for every document row and question it holds.

    ``benchmark`` has item_id and text.  Questions with fewer than ``WINDOW``
    words are ordinary phrases and match nothing, nor do null and empty texts.
    Repeated rows on either side give repeated results; other columns are ignored.
    """
    number = F.monotonically_increasing_id()
    texts = documents.filter("text IS NOT NULL").select(number.alias("row"), "doc_id", "text")
    items = benchmark.filter("text IS NOT NULL").select(number.alias("item"), "item_id", "text")
    schema = schema_with(
        items, ["item", "item_id"], "n_windows bigint, hash bigint, asked bigint, slots array<bigint>"
    )
    asked = kept(items.mapInArrow(_question_windows, schema), "benchmark-windows")
    schema = schema_with(texts, ["row", "doc_id"], "hash bigint, found bigint, values array<bigint>")
    found = kept(texts.mapInArrow(_document_windows(hash_bits(asked)), schema), "document-windows")
    matches = (
        found.join(asked, "hash")
        .groupBy("row", "item")
        .agg(
            F.any_value("doc_id").alias("doc_id"),
            F.any_value("item_id").alias("item_id"),
            F.any_value("n_windows").alias("n_windows"),
            F.collect_list(F.struct("asked", "found", "slots", "values")).alias("matches"),
        )
        .filter(F.size(F.array_distinct("matches.asked")) >= min_share * F.col("n_windows"))
        .drop("row", "item")
    )
    return matches.mapInArrow(
        _judge(min_share), schema_with(matches, ["doc_id", "item_id"], "share double, changed_slots boolean")
    )
