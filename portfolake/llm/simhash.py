"""Near duplicates by SimHash, compared exactly in tiles.

Every document gets a 64-bit fingerprint of its word shingles, and two
fingerprints are linked when at most ``radius`` bits differ.  Documents with
the same fingerprint are one node from the start, so a group of copies costs
one comparison partner however large it is.

Comparing all fingerprints with all would grow with the square of the corpus.
The 64 bits are therefore cut into blocks.  With ``radius`` + k blocks, two
linked fingerprints agree in at least k of them whatever the bits that differ,
so each choice of k blocks deals the fingerprints into groups, and every link
lies inside a group of some choice.  The more fingerprints there are, the more
blocks are used and the finer the groups.  A group is compared in tiles with
numpy's exclusive-or and bit counts; tile pairs whose population counts differ
by more than the radius cannot hold a link and are skipped.  Groups that are
still large are split into parts, and each pair of parts is a task of its own.

Tasks emit one link per fingerprint and part pair to a representative rather
than all pairs, and links are joined into components on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolake.llm.components import connected_components
from portfolake.llm.tables import kept, schema_with

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BITS = 64
#: Fingerprints that are compared at a time, and those that a group should have.
TILE = 1024
GROUP = 4096
MAX_BLOCKS_MORE = 4
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits over the XXH64 hashes of all shingles; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, shingles are
    joined by a space and count as often as they occur.
    """
    words = (text or "").encode().translate(bytes.maketrans(UPPER, LOWER)).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    set_bits = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + n // 65536):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp (the fingerprint's bits as a signed long) of every document row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(run, schema_with(texts, ["doc_id"], "fp bigint"))


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> pd.DataFrame:
    """Links that connect all fingerprints within ``radius`` between two sets, or within one.

    Both sets are ordered by population count and compared tile by tile.  A
    fingerprint is linked to the first partner found in each tile, and partners
    to it, which connects whatever the full list of pairs would connect.
    """
    left, right = (x[np.argsort(np.bitwise_count(x), kind="stable")] for x in (left, right))
    found = []
    for i in range(0, len(left), TILE):
        a = left[i : i + TILE]
        pop_a = np.bitwise_count(a).astype(int)
        for j in range(0, len(right), TILE):
            b = right[j : j + TILE]
            pop_b = np.bitwise_count(b).astype(int)
            if pop_b[0] - pop_a[-1] > radius or pop_a[0] - pop_b[-1] > radius:
                continue
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
            rows, columns = np.nonzero(near)
            pairs = np.stack([a[rows], b[columns]], 1)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            if len(pairs):
                found.append(spanning(pairs))
    links = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
    return pd.DataFrame(spanning(links).view(np.int64), columns=["a", "b"])


def spanning(pairs: np.ndarray) -> np.ndarray:
    """Pairs (smallest member, member) that connect exactly what ``pairs`` connect."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends = ends.reshape(-1, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[ends[:, 0]], label[ends[:, 1]])
        new = label.copy()
        np.minimum.at(new, label[ends[:, 0]], low)
        np.minimum.at(new, label[ends[:, 1]], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    away = label != np.arange(len(nodes))
    return np.stack([nodes[label[away]], nodes[away]], 1)


def _choices(rows: int, radius: int) -> tuple[int, int, int]:
    """Number of blocks, blocks that must agree, and bits of the group key."""
    wanted = max(0, int(np.ceil(np.log2(max(1, rows) / GROUP))))
    for agree in range(1, MAX_BLOCKS_MORE + 1):
        bits = agree * (BITS // (radius + agree))
        if bits >= wanted:
            break
    return radius + agree, agree, min(bits, wanted)


def _block(fp: Column, k: int, blocks: int) -> Column:
    low, high = BITS * k // blocks, BITS * (k + 1) // blocks
    return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def links(distinct: DataFrame, rows: int, radius: int = RADIUS) -> DataFrame:
    """Columns a and b: links that connect all of the ``rows`` fingerprints in ``distinct`` within ``radius``."""
    blocks, agree, bits = _choices(rows, radius)
    keys = [
        F.struct(
            F.lit(n).alias("choice"),
            F.pmod(F.xxhash64(*[_block(F.col("fp"), k, blocks) for k in chosen]), F.lit(1 << bits)).alias("value"),
        )
        for n, chosen in enumerate(combinations(range(blocks), agree))
    ]
    dealt = distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
    sizes = dealt.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / (4 * GROUP)).alias("parts"))
    part = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("parts"))
    split = (
        dealt.join(sizes, "key")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "fp")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group["part"] == group["i"]
        fps = group["fp"].to_numpy().view(np.uint64)
        return tile_links(fps[own], fps[~own] if not own.all() else fps, radius)

    return split.groupBy("key", "i", "j").applyInPandas(compare, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every document row.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over links.  Texts that are null or have
    no word share the fingerprint zero and are linked like any other.  Null ids
    are never the smallest unless a component has no other.  Repeated rows give
    repeated results, an empty table an empty one; other columns are ignored.
    """
    fps = kept(fingerprints(documents, shingle_words), "simhash-fingerprints")
    nodes = kept(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    edges = kept(links(nodes.select("fp"), nodes.count(), radius), "simhash-links")
    groups = connected_components(edges)
    joined = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("fp", "component_id")
    return fps.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
