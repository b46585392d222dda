"""Language identification of every word with a linear-chain conditional random field.

Each word is described by itself (the lexicon), its affixes and its character
n-grams, hashed into one weight table; a learned matrix scores the change from
one word's language to the next.  Forward-backward turns both into each word's
language probabilities, so a switch of language inside a text is seen where it
happens.  A document's language is the one with the most probability over all
its words, and that share is its score.

The model is fitted on a bounded sample of labelled documents: at most
``SAMPLE_DOCUMENTS`` per language, each giving a stretch of at most
``SAMPLE_WORDS`` words.  Stretches of different documents are spliced, so the
model also learns transitions between languages.  Prediction reads whole texts.
"""

from __future__ import annotations

import random
import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portfolake.llm.tables import in_parts, schema_with

SAMPLE_DOCUMENTS = 150
SAMPLE_WORDS = 200
FEATURES = 1 << 17
ROUNDS = 30
LEARNING_RATE = 0.15
SHRINK = 1e-4
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
UNDETERMINED = "und"


def features(word: str) -> list[int]:
    """Hashes of a lower-case word's features, n-grams of bytes among them; none if it has no letter."""
    core = (word if word.isalpha() else "".join(filter(str.isalpha, word))).encode()
    if not core:
        return []
    edged = b"<%b>" % core
    found = [zlib.crc32(core)]
    for n in (1, 2, 3):
        found += (zlib.crc32(core[:n], n), zlib.crc32(core[-n:], -n))
    return found + [zlib.crc32(edged[i : i + 3], 9) for i in range(len(edged) - 2)]


class Vocabulary(dict):
    """Numbers words as they come and keeps their features: ``sizes`` of them per word, one after the other in ``flat``."""

    def __init__(self) -> None:
        self.flat, self.sizes = array("I"), array("I")

    def __missing__(self, word: str) -> int:
        found = features(word)
        self.flat.extend(found)
        self.sizes.append(len(found))
        self[word] = len(self.sizes) - 1
        return self[word]

    def sequence(self, text: str) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def word_scores(weights: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the features' weights for every word, by language."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    picked = weights[flat % FEATURES]
    return np.stack([np.bincount(owner, picked[:, k], len(sizes)) for k in range(weights.shape[1])], 1).astype(np.float32)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, change: np.ndarray, expected: np.ndarray | None = None
) -> np.ndarray:
    """Language probabilities of every word; adds the expected changes between languages to ``expected``.

    ``scores`` holds the sequences one after the other.  All of them advance
    together, one word a step; those that have ended drop out.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    first = (np.cumsum(lengths) - lengths)[order]
    last = first + sizes - 1
    steps = sizes[0] if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    moves = np.exp(change - change.max()).astype(np.float32)
    seen = np.exp(scores - scores.max(1, keepdims=True)) + np.float32(1e-12)
    alpha = np.empty_like(seen)
    now = None
    for t in range(steps):
        at = first[: active[t]] + t
        now = seen[at] if t == 0 else now[: active[t]] @ moves * seen[at]
        now /= now.sum(1, keepdims=True)
        alpha[at] = now
    later = None
    for t in range(steps):
        # Aligned at the sequences' ends: every active one is t words from its last.
        at = last[: active[t]] - t
        beta = np.ones((active[t], len(moves)), np.float32) if t == 0 else later[: active[t]] @ moves.T
        going = active[t + 1] if t + 1 < steps else 0
        later = seen[at] * beta
        later /= later.sum(1, keepdims=True)
        if going and expected is not None:
            before = alpha[at[:going] - 1]
            both = before[:, :, None] * moves * later[:going, None, :]
            expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = alpha[at] * beta
        alpha[at] = now / now.sum(1, keepdims=True)
    return alpha


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    change: np.ndarray


def fit(sample: list[tuple[str, str]], seed: int = 7) -> Model:
    """Fits the field to (text, language) rows by gradient ascent on the likelihood."""
    languages = sorted({lang for _, lang in sample})
    k, words, shuffle = len(languages), Vocabulary(), random.Random(seed)
    chunks = []
    for text, lang in sample:
        ids = words.sequence(text)
        ids = ids[np.array(words.sizes)[ids] > 0] if len(ids) else ids
        while len(ids):
            n = shuffle.randint(8, 60)
            chunks.append((ids[:n], languages.index(lang)))
            ids = ids[n:]
    weights, change = np.zeros((FEATURES, k), np.float32), np.zeros((k, k))
    if not chunks or k == 1:
        return Model(languages, weights, change)
    shuffle.shuffle(chunks)
    ids = np.concatenate([c for c, _ in chunks])
    gold = np.concatenate([np.full(len(c), lang) for c, lang in chunks])
    # Two or three chunks make a sequence.
    sizes, lengths = [len(c) for c, _ in chunks], []
    while sizes:
        n = shuffle.choice((2, 3))
        lengths.append(sum(sizes[:n]))
        sizes = sizes[n:]
    lengths = np.array(lengths)
    inside = np.ones(len(ids), bool)
    inside[np.cumsum(lengths) - lengths] = False
    observed = np.zeros((k, k))
    np.add.at(observed, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
    flat, per_word = np.array(words.flat), np.array(words.sizes)
    owner = np.repeat(np.arange(len(per_word)), per_word)
    target = np.eye(k)[gold]
    sums = [np.full_like(weights, 1e-8), np.full_like(change, 1e-8)]
    for _ in range(ROUNDS):
        expected = np.zeros_like(change)
        likely = forward_backward(word_scores(weights, flat, per_word)[ids], lengths, change, expected)
        missing = target - likely
        by_word = np.stack([np.bincount(ids, missing[:, j], len(per_word)) for j in range(k)], 1)[owner]
        step = np.stack([np.bincount(flat % FEATURES, by_word[:, j], FEATURES) for j in range(k)], 1) / len(ids) - SHRINK * weights
        for value, slope, squares in ((weights, step, sums[0]), (change, (observed - expected) / len(ids), sums[1])):
            squares += slope**2
            value += (LEARNING_RATE * slope / np.sqrt(squares)).astype(value.dtype)
    return Model(languages, weights, change)


def labelled_sample(labelled: DataFrame) -> list[tuple[str, str]]:
    """At most ``SAMPLE_DOCUMENTS`` stretches of text per language, picked by a hash of the text.

    Copies count as one text, so that they neither fill the sample nor keep others out of it.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("text_id"))
    texts = labelled.select("lang", "text_id").distinct()
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return []
    # About twice as many as needed pass the first cut, so that only few rows are ranked.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2 * SAMPLE_DOCUMENTS / n)])
    chance = F.pmod("text_id", F.lit(1_000_003))
    words = F.split("text", r"\s+")
    start = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.size("words") - SAMPLE_WORDS + 1))
    picked = (
        labelled.withColumn("chance", chance)
        .filter(F.col("chance") < 1_000_003 * share[F.col("lang")])
        .withColumn("words", words)
        .select(
            "lang",
            "chance",
            "text_id",
            F.array_join(F.slice("words", start.cast("int"), SAMPLE_WORDS), " ").alias("text"),
        )
        .distinct()
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "text"))
    rows = picked.withColumn("place", place).filter(F.col("place") <= SAMPLE_DOCUMENTS).orderBy("lang", "place")
    return [(r["text"], r["lang"]) for r in rows.select("text", "lang").collect()]


def predict(
    texts: list[str | None], model: Model, words: Vocabulary, memory: dict
) -> tuple[list[str], Sequence[float | None]]:
    """Language and score of every text.  ``memory`` keeps word scores between calls."""
    k = len(model.languages)
    if not k:
        return [UNDETERMINED] * len(texts), [None if any(map(str.isalpha, t or "")) else 0.0 for t in texts]
    known = len(memory.get("scores", ()))
    sequences = [words.sequence(t or "") for t in texts]
    sizes = np.array(words.sizes)
    fresh = word_scores(model.weights, np.array(words.flat), sizes[known:])
    words.flat = array("I")
    memory["scores"] = scores = np.concatenate([memory["scores"], fresh]) if known else fresh
    sequences = [ids[sizes[ids] > 0] for ids in sequences]
    lengths = np.array([len(ids) for ids in sequences])
    some = lengths > 0
    share = np.zeros((len(texts), k))
    if some.any():
        likely = forward_backward(scores[np.concatenate(sequences)], lengths[some], model.change)
        share[some] = np.add.reduceat(likely, np.cumsum(lengths[some]) - lengths[some]) / lengths[some][:, None]
    best = share.argmax(1)
    found = [model.languages[b] if s else UNDETERMINED for b, s in zip(best, some)]
    return found, np.clip(share[np.arange(len(texts)), best], 0, 1)


def identify_languages(documents: DataFrame, labelled: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred and score for every row of ``documents``, which needs a ``text``.

    The model is fitted to ``labelled`` (text and lang; null values are left
    out).  Texts that are null or have no letter are 'und' with score 0.  If
    nothing is labelled, all others are 'und' too, but without a score: they have
    a language, only no model to tell which.  Repeated rows give repeated results,
    and ties go to the first language in alphabetical order.  Other columns are ignored.
    """
    model = fit(labelled_sample(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, memory = Vocabulary(), {}
        for batch in in_parts(batches):
            if len(words) > REMEMBERED_WORDS:
                words, memory = Vocabulary(), {}
            found, score = predict(batch["text"].to_pylist(), model, words, memory)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(found, pa.string()), pa.array(score, pa.float64())],
                names=[*keep, "lang_pred", "score"],
            )

    texts = documents.select(*dict.fromkeys([*keep, "text"]))
    return texts.mapInArrow(run, schema_with(texts, keep, "lang_pred string", "score double"))
