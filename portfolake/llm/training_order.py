"""Writes token sequences in a random but repeatable training order.

All documents' tokens form fixed-length sequences, numbered from 0 to N - 1.  A
keyed Feistel network permutes these numbers: it is a bijection on the next
power of four, and numbers that land beyond N walk on through it until they
land below.  So every sequence computes its own slot without a sort or a table,
and the same key gives the same order again.

Slots are dealt in ranges to shards of equal size.  A shard is a file of
fixed-stride records in slot order: slot s lies in shard s // ``per_shard`` at
byte (s % ``per_shard``) * stride.  Reading in order is sequential, and a
training run resumes at any slot by seeking.

Every record ends with the end-of-text id 0, which is two zero bytes: they are
the line separator of Spark's text writer, which writes the shards and commits
each of them once, whatever happens to executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portfolake.llm.tables import kept
from portfolake.llm.tokens import END_OF_TEXT, encoder, read_ranks

SEQUENCE_IDS = 1024
ID_BYTES = 2
STRIDE = SEQUENCE_IDS * ID_BYTES
PER_SHARD = 16_384
FEISTEL_ROUNDS = 6
#: Token ids are written three times on their way to the shards, so they are compressed harder than usual.
LEVEL = 9
STORED = {"compression": "zstd", "parquet.compression.codec.zstd.level": str(LEVEL)}


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequences ``numbers`` among ``count``: a permutation of 0 to count - 1 chosen by ``key``."""
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def permuted(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for n in range(FEISTEL_ROUNDS):
            mixed = right + np.uint64((key * FEISTEL_ROUNDS + n + 1) * 0x9E3779B97F4A7C15 % 2**64)
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & mask)
        return left << half | right

    found = permuted(numbers.astype(np.uint64))
    while (beyond := found >= count).any():
        found[beyond] = permuted(found[beyond])
    return found.astype(np.int64)


def sequences(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """part, place, doc_ids and ids: the tokens of each partition's documents, cut into sequences.

    Documents follow each other, each closed by id 0.  A sequence holds
    ``SEQUENCE_IDS`` - 1 of these ids as little-endian 16-bit numbers; a
    partition's last one is filled up with 0.  doc_ids are the documents in it.
    """
    ranks = read_ranks(tokenizer)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = SEQUENCE_IDS - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        rest, owners, place, doc_type = np.empty(0, "<u2"), [], 0, None

        def rows(ids: np.ndarray, docs: list, ends: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            starts = np.arange(0, len(ids), size)
            first = np.searchsorted(ends, starts, side="right")
            last = np.searchsorted(ends, starts + size - 1, side="right")
            held = [docs[a : b + 1] for a, b in zip(first, np.minimum(last, len(docs) - 1))]
            columns = [
                pa.array(np.arange(place, place + len(starts))),
                pa.array(held, pa.list_(doc_type)),
                pa.array([ids[a : a + size].tobytes() for a in starts], pa.binary()),
            ]
            place += len(starts)
            return pa.RecordBatch.from_arrays(columns, names=["place", "doc_ids", "ids"])

        for batch in batches:
            doc_type = batch["doc_id"].type
            tokens = [np.array([*encode(t), END_OF_TEXT], "<u2") for t in batch["text"].to_pylist()]
            docs = [d for d, _ in owners] + batch["doc_id"].to_pylist()
            lengths = [n for _, n in owners] + [len(t) for t in tokens]
            ids, ends = np.concatenate([rest, *tokens]), np.cumsum(lengths)
            whole = len(ids) // size * size
            if whole:
                yield rows(ids[:whole], docs, ends)
            rest = ids[whole:]
            open_from = int(np.searchsorted(ends, whole, side="right"))
            owners = [(d, int(e - max(whole, e - n))) for d, n, e in zip(docs[open_from:], lengths[open_from:], ends[open_from:])]
        if len(rest):
            ends = np.cumsum([n for _, n in owners])
            yield rows(np.pad(rest, (0, size - len(rest))), [d for d, _ in owners], ends)

    doc_type = texts.schema["doc_id"].dataType.simpleString()
    cut_up = texts.mapInArrow(cut, f"place bigint, doc_ids array<{doc_type}>, ids binary")
    return cut_up.select(F.spark_partition_id().alias("part"), "place", "doc_ids", "ids")


@F.pandas_udf(T.BinaryType())
def compressed(ids: pd.Series) -> pd.Series:
    """Token ids hardly shrink under the shuffle's own fast codec, but by a third under this one."""
    return ids.map(zstandard.ZstdCompressor(LEVEL).compress)


@F.pandas_udf(T.BinaryType())
def restored(ids: pd.Series) -> pd.Series:
    return ids.map(zstandard.ZstdDecompressor().decompress)


def write_training_order(
    documents: DataFrame, folder: str, key: int = 0, tokenizer: str | None = None, per_shard: int = PER_SHARD
) -> DataFrame:
    """Writes all documents' sequences to shards in ``folder`` and returns where each one is.

    Returns slot, shard, byte_offset and doc_ids.  Null texts count as empty,
    repeated rows are written each, an empty table writes nothing; other columns
    are ignored.
    """
    spark = documents.sparkSession
    stored = kept(sequences(documents, tokenizer), "training-sequences", **STORED)
    sizes = kept(stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "training-parts")
    count = sizes.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    @F.pandas_udf("bigint")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(slots(number.to_numpy(), count, key))

    numbered = stored.join(starts, "part").withColumn("slot", slot(F.col("start") + F.col("place")))
    placed = numbered.withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-count // per_shard))
    (
        placed.select("shard", "slot", compressed("ids").alias("ids"))
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", restored("ids").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", "\0" * ID_BYTES)
        .text(folder)
    )
    return placed.select("slot", "shard", ((F.col("slot") % per_shard) * STRIDE).alias("byte_offset"), "doc_ids")


def read_from(spark: SparkSession, folder: str, slot: int = 0, per_shard: int = PER_SHARD) -> DataFrame:
    """slot and ids of all sequences from ``slot`` on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"].to_pylist()):
                ids = np.frombuffer(content, "<u2").reshape(-1, SEQUENCE_IDS).astype(np.int32)
                numbers = shard * per_shard + np.arange(len(ids))
                later = numbers >= slot
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[later]), pa.array(list(ids[later]), pa.list_(pa.int32()))], names=["slot", "ids"]
                )

    files = spark.read.format("binaryFile").load(folder).filter(F.col("shard") >= slot // per_shard)
    return files.select(F.col("shard").cast("bigint").alias("shard"), "content").mapInArrow(cut, "slot bigint, ids array<int>")
