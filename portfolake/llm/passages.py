"""Removes passages that an earlier document holds, with a compacted de Bruijn graph of word windows.

Every window of ``MIN_WORDS`` words is an edge of the graph, and windows that
follow each other in a text are joined edges.  A table of all edges would be
larger than the texts, so it is never made.  Neighbouring windows mostly agree in
the smallest hash of the shorter stretches in them, their anchor; such a row of
windows is a path, and a text is a sequence of paths.  Equal windows have equal
anchors, so only paths with the same anchor can share a window.

Joins then compact the graph.  Where all texts go through an anchor on the same
path, it has no branch: the path stands for all of its windows, and its source,
the first document that has it, decides for all of them.  Where different paths
meet at an anchor, one copy of each is taken apart into its windows, and these
find their sources.  Copies of a path follow its source without being taken apart.

Passages are matched by two independent 64-bit hashes, of the anchor and of the
words, which the source's coordinates must have too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.llm.tables import in_parts, kept

MIN_WORDS = 50
REMEMBERED_WORDS = 500_000
#: Stands for a missing doc_id, which comes last.
NO_ID = 2**63 - 1


class WordHashes(dict):
    """Hashes of words, remembered as they come."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of stretches that follow each other."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def over_stretches(values: np.ndarray, n: int, combine) -> np.ndarray:
    """``combine`` over every ``n`` consecutive values, put together from stretches of doubled lengths."""
    found, covered, size = None, 0, 1
    while n:
        if n & 1:
            places = max(0, len(values) - covered)
            found = values if found is None else combine(found[:places], values[covered:])
            covered += size
        n >>= 1
        if n:
            values = combine(values[:-size], values[size:])
            size *= 2
    return found


class Windows:
    """All windows of ``n`` words of some texts: ``owner`` text, ``start`` word, ``edge`` and ``anchor`` hashes."""

    def __init__(self, texts: list[bytes], n: int, hashes: WordHashes) -> None:
        split = [text.split() for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter((hashes[w] for s in split for w in s), np.uint64, sizes.sum())
        count = np.maximum(sizes - n + 1, 0)
        self.owner = np.repeat(np.arange(len(texts)), count)
        self.start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        if not len(self.owner):
            self.edge = self.anchor = np.empty(0, np.uint64)
            return
        places = self.start + np.repeat(np.cumsum(sizes) - sizes, count)
        inner = (n + 1) // 2
        self.edge = over_stretches(words, n, joined)[places]
        self.anchor = over_stretches(over_stretches(words, inner, joined), n - inner + 1, np.minimum)[places]

    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and hash of every path."""
        if not len(self.owner):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        breaks = (np.diff(self.owner) != 0) | (self.anchor[1:] != self.anchor[:-1])
        first = np.concatenate([[0], np.flatnonzero(breaks) + 1])
        sizes = np.diff([*first, len(self.owner)])
        place = np.arange(len(self.owner)) - np.repeat(first, sizes)
        return first, sizes, np.add.reduceat(joined(place.astype(np.uint64), self.edge), first)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _lists(owner: np.ndarray, rows: int, *columns: np.ndarray) -> list[pa.Array]:
    """Each column's values as one list per row."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


def _paths(texts: DataFrame, n: int) -> DataFrame:
    """Per text its paths, as arrays anchors, paths, starts (first word) and sizes (windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            windows = Windows(_texts(batch), n, hashes)
            first, sizes, digests = windows.paths()
            columns = _lists(
                windows.owner[first],
                len(batch),
                windows.anchor[first].view(np.int64),
                digests.view(np.int64),
                windows.start[first].astype(np.int32),
                sizes.astype(np.int32),
            )
            names = ["doc", "text_id", "anchors", "paths", "starts", "sizes"]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["text_id"], *columns], names=names)

    found = texts.mapInArrow(
        run,
        "doc bigint, text_id bigint, anchors array<bigint>, paths array<bigint>, starts array<int>, sizes array<int>",
    )
    return kept(found.filter("size(paths) > 0").withColumn("row", F.monotonically_increasing_id()), "passage-paths")


def _windows(texts: DataFrame, n: int) -> DataFrame:
    """row, doc, start, anchor and edge of the windows in each text's ``ranges`` of (start, size)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            windows = Windows(_texts(batch), n, hashes)
            before = np.searchsorted(windows.owner, np.arange(len(batch)))
            chosen = [np.empty(0, np.int64)]
            for text, ranges in enumerate(batch["ranges"].to_pylist()):
                chosen += [before[text] + np.arange(r["start"], r["start"] + r["size"]) for r in ranges]
            chosen = np.concatenate(chosen)
            owner = pa.array(windows.owner[chosen])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"].take(owner),
                    batch["doc"].take(owner),
                    pa.array(windows.start[chosen].astype(np.int32)),
                    pa.array(windows.anchor[chosen].view(np.int64)),
                    pa.array(windows.edge[chosen].view(np.int64)),
                ],
                names=["row", "doc", "start", "anchor", "edge"],
            )

    return texts.mapInArrow(run, "row bigint, doc bigint, start int, anchor bigint, edge bigint")


def _repeated(texts: DataFrame, paths: DataFrame, n: int) -> DataFrame:
    """row, start and size of all rows of windows that a document with a smaller id holds."""
    spans = paths.select("row", "doc", F.explode(F.arrays_zip("anchors", "paths", "starts", "sizes")).alias("p")).select(
        "row", "doc", F.col("p.anchors").alias("anchor"), F.col("p.paths").alias("path"),
        F.col("p.starts").alias("start"), F.col("p.sizes").alias("size"),
    )
    sources = spans.groupBy("anchor", "path").agg(F.min("doc").alias("source"), F.max("doc").alias("last"))
    sources = kept(sources, "passage-sources")
    crossings = sources.groupBy("anchor").agg(
        (F.min("path") < F.max("path")).alias("branches"), F.min("source").alias("least"), F.max("last").alias("most")
    )
    crossings = kept(crossings.filter("least < most").select("anchor", "branches"), "passage-anchors")
    shared = sources.join(crossings, "anchor").filter("branches OR source < last").drop("last")
    shared = kept(shared, "passage-shared")
    met = kept(
        spans.join(shared, ["anchor", "path"]).filter("doc > source OR branches").select(
            "row", "start", "size", (F.col("doc") > F.col("source")).alias("copied")
        ),
        "passage-met",
    )
    apart = met.filter("NOT copied").groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("ranges"))
    apart = kept(paths.select("row", "doc", "text_id").join(apart, "row"), "passage-branches")
    windows = kept(_windows(texts.join(apart, ["doc", "text_id"]), n), "passage-windows")
    first = windows.groupBy("anchor", "edge").agg(F.min("doc").alias("source"), F.max("doc").alias("last"))
    first = kept(first.filter("source < last").drop("last"), "passage-edges")
    later = windows.join(first, ["anchor", "edge"]).filter("doc > source")
    return met.filter("copied").drop("copied").unionByName(later.select("row", "start", F.lit(1).alias("size")))


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and text of every document row; text is the words left, with one space between.

    A word is removed if it lies in ``min_words`` consecutive words that also
    stand in a document with a smaller doc_id.  Words end at ASCII white space.
    Null and empty texts have no words.  Repeats within one document stay, and
    rows with the same doc_id are one document in this.  A null doc_id comes
    last.  doc_id is a whole number; other columns are ignored.
    """
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc")
    rows = documents.select("doc_id", doc, F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.select("doc", "text_id", "text")
    paths = _paths(texts, min_words)
    removed = _repeated(texts, paths, min_words).groupBy("row").agg(
        F.collect_list(F.struct("start", "size")).alias("ranges")
    )
    removed = paths.select("row", "doc", "text_id").join(removed, "row").groupBy("doc", "text_id").agg(
        F.any_value("ranges").alias("ranges")
    )
    removed = kept(removed, "passage-removed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, gone, left = [], [], []
            for text, ranges in zip(_texts(batch), batch["ranges"].to_pylist()):
                words = text.split()
                sizes.append(len(words))
                if ranges:
                    covered = np.zeros(len(words) + 1, np.int64)
                    for r in ranges:
                        covered[r["start"]] += 1
                        covered[r["start"] + r["size"] + min_words - 1] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
                gone.append(sizes[-1] - len(words))
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    joined_texts = rows.join(removed, ["doc", "text_id"], "left").select("doc_id", "text", "ranges")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return joined_texts.mapInArrow(cut, f"doc_id {id_type}, n_words bigint, n_removed bigint, text string")
