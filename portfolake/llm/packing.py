"""Hierarchical packing of documents into training sequences of several lengths.

A document's tokens are routed down the tiers of context sizes: it fills as
many windows of 1024 tokens as it can, then at most one each of 512, 256 and
128.  Such windows hold one document and no padding.  What is left of each
document is shorter than the smallest window; these remainders fill windows of
the longest tier together, the longest first and gaps with ever shorter ones.

How remainders are combined depends only on how many there are of each length,
at most 127 numbers however large the corpus, so the plan is made from these
counts.  A plan entry gives the n-th remainder of a length its sequence and
offset, and each piece finds its entry by length and number in a join with the
small plan.  No group of documents is ever brought together in one task.

Sequences are grouped into steps of one window size and equal token counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.llm.numbering import numbered
from portfolake.llm.tables import kept, schema_with
from portfolake.llm.tokens import END_OF_TEXT, encoder, read_ranks

WINDOWS = (1024, 512, 256, 128)
STEP_TOKENS = 64 * 1024
PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
PLAN = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint, "
    "first_offset bigint, window bigint, first_in_window bigint, first_step bigint"
)


def cuts(n_tokens: int, windows: tuple[int, ...] = WINDOWS) -> list[int]:
    """Lengths of the pieces of a document, longest first."""
    lengths = []
    for w in windows:
        lengths += [w] * (n_tokens // w)
        n_tokens %= w
    return lengths + [n_tokens] * (n_tokens > 0)


def pieces(documents: DataFrame, tokenizer: str | None = None, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Cuts every document's token ids, closed by id 0, into pieces; a null text counts as empty."""
    ranks = read_ranks(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = np.array([*encode(text), END_OF_TEXT], "<u4")
                start = 0
                for n in cuts(len(ids), windows):
                    rows.append((i, start, n, zlib.crc32(ids[start : start + n]), len(ids)))
                    start += n
            owner, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), *map(pa.array, columns)], names=PIECES
            )

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, schema_with(texts, ["doc_id"], *(f"{c} bigint" for c in PIECES[1:])))


def plan_sequences(counts: dict[int, int], windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS) -> list:
    """Places for ``counts[length]`` pieces of every length: rows of ``PLAN``."""
    rows, sequence, step = [], 0, 0
    used = dict.fromkeys(counts, 0)

    def place(combination: list[tuple[int, int]], times: int, window: int, first: int) -> None:
        nonlocal sequence
        offset = 0
        for length, n in combination:
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset, window, first, step))
            used[length] += n * times
            offset += n * length
        sequence += times

    for window in windows[1:]:
        if n := counts.get(window, 0):
            place([(window, 1)], n, window, sequence)
            step += -(-n * window // step_tokens)
    longest, first = windows[0], sequence
    if n := counts.get(longest, 0):
        place([(longest, 1)], n, longest, first)
    left = {k: v for k, v in sorted(counts.items(), reverse=True) if k not in windows and v}
    while left:
        gap, combination = longest, []
        for length, n in left.items():
            if fits := min(n, gap // length):
                combination.append((length, fits))
                gap -= fits * length
        times = min(left[length] // fits for length, fits in combination)
        place(combination, times, longest, first)
        for length, fits in combination:
            left[length] -= fits * times
        left = {k: v for k, v in left.items() if v}
    return rows


def pack(documents: DataFrame, tokenizer: str | None = None, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """The place of every piece of every document row in the training sequences.

    Returns doc_id, start and length (the piece within the document's ids),
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (within the sequence), window (the sequence's length
    with padding) and step_id.  Null ids stay null, rows with the same id are
    packed each, an empty table gives an empty result, other columns are ignored.
    """
    cut = kept(pieces(documents, tokenizer, windows), "packing-pieces")
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = cut.sparkSession.createDataFrame(plan_sequences(counts, windows), PLAN)
    ranked = numbered(cut, ["length"], ["doc_id", "start", "ids_crc32", "doc_tokens"], sum(counts.values()), "_rank")
    behind = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), F.expr(
        "length = _length AND _rank >= first_rank AND _rank < end_rank"
    ))
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.floor(behind / F.col("per_sequence")))
    per_step = F.greatest(F.lit(1), F.floor(F.lit(STEP_TOKENS) / F.col("window")))
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (F.col("first_offset") + F.pmod(behind, F.col("per_sequence")) * F.col("length")).alias("offset"),
        "window",
        (F.col("first_step") + F.floor((F.col("sequence_id") - F.col("first_in_window")) / per_step)).alias("step_id"),
    )
