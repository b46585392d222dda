"""Compresses vectors to short codes, with one small codebook for each part of a vector.

Components become whole numbers, and every vector is cut into equal parts.  A
part's code is the nearest entry of the codebook for its place.  Codebooks are
refined by Lloyd's rounds: assign all parts, then move every entry to the mean
of its parts.

Assigning remembers each part's exact distance.  If a part's entry did not move,
no other entry that stayed can have come closer, so the part is compared with
the moved entries only; the others are compared with all entries.  Ties go to
the lower index either way, so the result is that of a full comparison.

Tasks hold one batch of vectors and the codebooks.  Only sums per entry leave
them, so what is shuffled and reaches the driver does not grow with the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.llm.tables import kept, schema_with

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are floor(SCALE * x).
SCALE = 256
#: Whole components stay below this, so that a vector's error fits 64 bits.
LARGEST = 2**25


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact distances of every part to every entry, both whole numbers.

    Products of whole numbers are exact in floating point too as long as no sum
    reaches 2**53, and much faster.
    """
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Brings ``codes`` and ``errors`` of the parts at one place up to date after entries have ``moved``."""
    again = moved[codes]
    if again.any():
        found = squared_distances(parts[again], entries)
        codes[again], errors[again] = found.argmin(1), found.min(1)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~again)
    if len(active) and len(rest):
        found = squared_distances(parts[rest], entries[active])
        nearest, least = active[found.argmin(1)], found.min(1)
        better = (least < errors[rest]) | ((least == errors[rest]) & (nearest < codes[rest]))
        codes[rest[better]], errors[rest[better]] = nearest[better], least[better]


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, label and units, for vectors without null or non-finite components."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    units = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.filter(F.col("embedding").isNotNull() & ~unusable).select("vec_id", "label", units.alias("units"))


def _units(batch: pa.RecordBatch, shape: tuple[int, int]) -> np.ndarray:
    """The batch's vectors as (vector, part, component)."""
    if set(np.diff(batch["units"].offsets)) - {shape[0] * shape[1]}:
        raise ValueError(f"every vector must have {shape[0] * shape[1]} components, as the first one has")
    units = batch["units"].flatten().to_numpy()
    if np.abs(units).max(initial=0) >= LARGEST:
        raise ValueError(f"components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return units.reshape(-1, *shape)


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Every vector with its codes (one byte a part) and errors under ``codebooks``."""
    parts, _, size = codebooks.shape
    first = "codes" not in state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch, (parts, size))
            codes, errors = np.zeros((2, len(batch), parts), np.int64)
            if not first and len(batch):
                codes[:] = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                errors[:] = batch["errors"].flatten().to_numpy().reshape(-1, parts)
            for p in range(parts):
                assign(units[:, p], codes[:, p], errors[:, p], codebooks[p], moved[p])
            ends = np.arange(0, errors.size + 1, parts, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"],
                    batch["label"],
                    batch["units"],
                    pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(ends, errors.ravel()),
                ],
                names=["vec_id", "label", "units", "codes", "errors"],
            )

    schema = schema_with(state, ["vec_id", "label", "units"], "codes binary", "errors array<bigint>")
    return kept(state.mapInArrow(run, schema), "vector-codes")


def _moved_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            units = _units(batch, (parts, size))
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            counted = np.concatenate([units, np.ones((*units.shape[:2], 1), np.int64)], axis=2)
            np.add.at(totals, (np.arange(parts), codes), counted)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], names=["cell", "total"])

    sums = state.mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
    totals = np.zeros((parts, entries, size + 1), np.int64)
    for cell, total in sums.collect():
        totals.flat[cell] = total
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, label, codes, errors (one per part) and codebooks_sha256 of every usable vector.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Vectors that are null or hold a null or non-finite component are left out.
    The codebooks start as the parts of the ``entries`` vectors with the smallest
    vec_id (null last), or of all if there are fewer; at most 256 fit a code.
    Repeated rows count each.  All vectors must have the same length, a multiple
    of ``parts``.  An empty table gives an empty result.
    """
    state = _whole_numbers(vectors)
    start = state.select("vec_id", "units").orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(entries).collect()
    if not start:
        return state.select(
            "vec_id", "label", F.lit(b"").alias("codes"), F.col("units").alias("errors"), F.lit("").alias("codebooks_sha256")
        )
    lengths = {len(r["units"]) for r in start}
    if len(lengths) > 1 or max(lengths) % parts or not max(lengths):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {sorted(lengths)}")
    codebooks = np.array([r["units"] for r in start], np.int64).reshape(len(start), parts, -1).swapaxes(0, 1)
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds):
        state = _assigned(state, codebooks, moved)
        found = _moved_entries(state, codebooks)
        codebooks, moved = found, (found != codebooks).any(2)
    state = _assigned(state, codebooks, moved)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return state.select("vec_id", "label", "codes", "errors", F.lit(digest).alias("codebooks_sha256"))


def with_label_errors(compressed: DataFrame) -> DataFrame:
    """Adds error, summed over a vector's parts, and label_error, summed over the vectors of its label (null is one)."""
    summed = compressed.withColumn("error", F.aggregate("errors", F.lit(0).cast("bigint"), lambda a, x: a + x))
    labels = summed.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    labels = kept(labels, "vector-labels")
    return summed.join(labels, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
