"""Aligns the tokens of two tokenizers on the bytes that they cover.

A text's tokens and its bytes form a sparse matrix with a 1 where a token covers
a byte, stored by rows (CSR).  With A and B the matrices of the two tokenizers,
A times B transposed holds every pair of tokens that overlap.  The product is
taken row by row after Gustavson: a row of the result merges the rows of the
right matrix that the entries of the left row name.

Places where tokens of both end cut a text into groups.  A token lies in one
group, so the product of both tokenizers' group matrices links all tokens of a
group with each other.  These matrices hold how often each id stands in a group,
so a long run of equal tokens is one entry, and the product is taken some rows at a
time, so it needs no more memory for long groups than for short ones.

Links are weighed by how many documents hold the same pair of ids.  Pairs are
counted within tasks first, and then joined to the documents' links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.llm.tables import in_parts, kept, schema_with
from portfolake.llm.tokens import encoder, encoding, read_ranks

PIECE_FILE = "piece_bpe_32k.model"
#: Texts of about so many characters are aligned together, and rows of so many tokens multiplied at once.
CHARACTERS, ROWS = 1_000_000, 250_000
#: Links within groups that are written down at once, about.
GROUP_LINKS = 2_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


@dataclass(frozen=True)
class Sparse:
    """A matrix of ones: row i has them in columns ``columns[ends[i]:ends[i + 1]]``."""

    ends: np.ndarray
    columns: np.ndarray

    def rows(self, first: int, last: int) -> Sparse:
        ends = self.ends[first : last + 1]
        return Sparse(ends - ends[0], self.columns[ends[0] : ends[-1]])

    def times(self, right: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of all entries of the product that are not 0, in order."""
        rows = np.repeat(np.arange(len(self.ends) - 1), np.diff(self.ends))
        starts = right.ends[self.columns]
        sizes = right.ends[self.columns + 1] - starts
        if (sizes != 1).any():
            rows = np.repeat(rows, sizes)
            starts = np.arange(len(rows)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        columns = right.columns[starts]
        width = int(right.columns.max(initial=0)) + 1
        entries = rows * width + columns
        if (entries[1:] < entries[:-1]).any():
            entries.sort()
        entries = entries[np.diff(entries, prepend=-1) != 0]
        return entries // width, entries % width


def tokens_by_bytes(ends: np.ndarray) -> Sparse:
    """Tokens that end at ``ends``, by the bytes that they cover."""
    return Sparse(np.concatenate([[0], ends]), np.arange(ends[-1], dtype=np.int32))


def bytes_by_tokens(ends: np.ndarray) -> Sparse:
    """The same matrix transposed: each byte has the token that covers it."""
    tokens = np.arange(len(ends), dtype=np.int32)
    return Sparse(np.arange(ends[-1] + 1, dtype=np.int32), np.repeat(tokens, np.diff(ends, prepend=0)))


def ids_by_groups(groups: np.ndarray, ids: np.ndarray, n_groups: int) -> tuple[Sparse, np.ndarray]:
    """The different ids of every group, and how often each stands there."""
    width = int(ids.max(initial=0)) + 1
    entries, times = np.unique(groups.astype(np.int64) * width + ids, return_counts=True)
    sizes = np.bincount(entries // width, minlength=n_groups)
    return Sparse(np.concatenate([[0], np.cumsum(sizes)]), entries % width), times


@dataclass(frozen=True)
class Vocabulary:
    """Per id the token's bytes, their number, and the id in decimal, followed by each of two separators."""

    tokens: list[bytes]
    sizes: np.ndarray
    names: np.ndarray


def _vocabulary(tokens: list[bytes], last: str) -> Vocabulary:
    names = np.array([f"{i}{end}" for i in range(len(tokens)) for end in (",", last)], object)
    return Vocabulary(tokens, np.array([len(t) for t in tokens], np.int64), names)


@lru_cache(maxsize=1)
def _byte_vocabulary(ranks: bytes) -> Vocabulary:
    known = encoding(ranks)
    return _vocabulary(known.decode_tokens_bytes(list(range(known.n_vocab))), "|")


@lru_cache(maxsize=1)
def _piece_vocabulary(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)])
        if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    return pieces, _vocabulary(tokens, ";")


class Alignment:
    """The tokens of some texts, one after the other: ids and byte ends of both sides, their groups and links."""

    def __init__(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray], a: Vocabulary, b: Vocabulary) -> None:
        self.a, self.b = np.concatenate(a_ids), np.concatenate(b_ids)
        self.a_text = np.repeat(np.arange(len(a_ids)), [len(x) for x in a_ids])
        a_ends, b_ends = np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b])
        closing = np.zeros(a_ends[-1] + 1, np.int8)
        closing[a_ends] = 1
        closing[b_ends] += 1
        groups = np.cumsum(closing == 2, dtype=np.int32)
        self.n_groups = int(groups[-1])
        self.a_group, self.b_group = groups[a_ends - 1], groups[b_ends - 1]
        left, right = tokens_by_bytes(a_ends), bytes_by_tokens(b_ends)
        parts = []
        for first in range(0, len(self.a), ROWS):
            rows, columns = left.rows(first, min(first + ROWS, len(self.a))).times(right)
            parts.append((rows + first, columns))
        self.link_a, self.link_b = (np.concatenate(x) for x in zip(*parts))

    def group_links(self, together: int = GROUP_LINKS) -> Iterator[tuple[np.ndarray, ...]]:
        """All pairs of ids that share a group: the group, both ids and how many of their tokens are linked, in parts."""
        (left, a_times), (right, b_times) = (
            ids_by_groups(x, ids, self.n_groups) for x, ids in ((self.a_group, self.a), (self.b_group, self.b))
        )
        # A row for each entry on the left, which names the row of its group on the right.
        groups = np.repeat(np.arange(self.n_groups), np.diff(left.ends))
        by_entry = Sparse(np.arange(len(groups) + 1), groups)
        entries = Sparse(right.ends, np.arange(len(right.columns)))
        until = np.concatenate([[0], np.cumsum(np.diff(right.ends)[groups])])
        first = 0
        while first < len(groups):
            last = max(first + 1, int(np.searchsorted(until, until[first] + together, "right")) - 1)
            rows, columns = by_entry.rows(first, last).times(entries)
            rows += first
            yield groups[rows], left.columns[rows], right.columns[columns], a_times[rows] * b_times[columns]
            first = last

    def group_names(self, a: Vocabulary, b: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Parts of the text form of all groups, and the end of every group in them."""
        n = self.n_groups
        a_until = np.cumsum(np.bincount(self.a_group, minlength=n))
        b_until = np.cumsum(np.bincount(self.b_group, minlength=n))
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[a_until - 1] = b_last[b_until - 1] = 1
        names = np.empty(len(self.a) + len(self.b), object)
        b_before = np.concatenate([[0], b_until[:-1]])
        names[np.arange(len(self.a)) + b_before[self.a_group]] = a.names[2 * self.a + a_last]
        names[np.arange(len(self.b)) + a_until[self.b_group]] = b.names[2 * self.b + b_last]
        return names, a_until + b_until


def _aligned(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """doc_id, ``COUNTS``, groups_sha256, and the different pairs of linked ids with how often each occurs."""
    texts = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, a = encoder(ranks), _byte_vocabulary(ranks)
        pieces, b = _piece_vocabulary(model)
        for batch in in_parts(batches, CHARACTERS):
            held, a_ids, b_ids = [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                if text:
                    content = f" {text}".encode()
                    x, y = encode(f" {text}"), pieces.encode(text)
                    if b"".join(map(b.tokens.__getitem__, y)) == content == b"".join(map(a.tokens.__getitem__, x)):
                        held.append(i)
                        a_ids.append(np.array(x))
                        b_ids.append(np.array(y))
            counts = np.zeros((len(COUNTS), len(batch)), np.int64)
            digests = [""] * len(batch)
            pairs, times, sizes = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(batch), np.int64)
            if held:
                found = Alignment(a_ids, b_ids, a, b)
                n = len(held)
                names, name_ends = found.group_names(a, b)
                group_text = found.a_text[np.searchsorted(found.a_group, np.arange(found.n_groups))]
                groups = np.bincount(group_text, minlength=n)
                n_group_links = np.zeros(n)
                for shared, _, _, linked in found.group_links():
                    n_group_links += np.bincount(group_text[shared], linked, minlength=n)
                counts[:, held] = [
                    [len(x) for x in a_ids],
                    [len(x) for x in b_ids],
                    groups,
                    np.bincount(found.a_text[found.link_a], minlength=n),
                    n_group_links,
                ]
                ends = [0, *name_ends[np.cumsum(groups) - 1]]
                for i, first, last in zip(held, ends, ends[1:]):
                    digests[i] = hashlib.sha256("".join(names[first:last])[:-1].encode()).hexdigest()
                # One number for text and pair, so that equal ones can be counted together.
                width = len(a.tokens) * len(b.tokens)
                keys = found.a[found.link_a] * len(b.tokens) + found.b[found.link_b]
                keys, times = np.unique(found.a_text[found.link_a] * width + keys, return_counts=True)
                pairs = keys % width
                sizes[held] = np.bincount(keys // width, minlength=n)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *map(pa.array, counts),
                    pa.array(digests),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ],
                names=["doc_id", *COUNTS, "groups_sha256", "pairs", "times"],
            )

    columns = [*(f"{c} bigint" for c in COUNTS), "groups_sha256 string, pairs array<bigint>, times array<int>"]
    return texts.mapInArrow(run, schema_with(texts, ["doc_id"], *columns))


def align_tokenizers(documents: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary fit each other, for every document row.

    A is the byte-level vocabulary (rank file ``tokenizer``), B the pieces (model
    file ``pieces``); both default to files in the folder TOKENIZER_DIR.  A space
    is put before every text, as B does by itself.  Returns doc_id, n_a and n_b
    (tokens), n_groups, n_links (overlapping tokens), n_group_links (tokens in
    the same group), groups_sha256 of the groups' ids as ``a1,a2|b1;a3|b2``, and two
    figures from the number of documents that hold a link's pair of ids: n_best,
    links whose number is the highest that their A id has, and count_sum, the sum
    over all links.

    Null and empty texts, and texts whose tokens do not give back the text, have
    no tokens: all numbers are 0 and groups_sha256 is ''.  Repeated rows count
    each.  Other columns are ignored.
    """
    ranks = read_ranks(tokenizer)
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        model = f.read()
    aligned = _aligned(documents, ranks, model).withColumn("row", F.monotonically_increasing_id())
    aligned = kept(aligned, "alignment-links", compression="zstd")
    width = _piece_vocabulary(model)[1].sizes.size
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    links = links.select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    counts = kept(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "alignment-pairs")
    a_id = F.floor(F.col("pair") / width).alias("a")
    most = counts.groupBy(a_id).agg(F.max("n").alias("most"))
    weights = kept(
        counts.withColumn("a", a_id).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")),
        "alignment-weights",
    )
    weighed = links.join(weights, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = F.lit(0).cast("bigint")
    return aligned.drop("pairs", "times").join(weighed, "row", "left").select(
        "doc_id", *COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
