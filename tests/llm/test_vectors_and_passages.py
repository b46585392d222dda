"""Vector codes, repeated passages and tokenizer alignment, against brute force.  All rows are made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portfolake.llm.alignment import Alignment, align_tokenizers
from portfolake.llm.passages import remove_repeated_passages
from portfolake.llm.tokens import encoder, encoding, read_ranks
from portfolake.llm.vector_codes import compress_vectors, with_label_errors

VECTORS = "vec_id bigint, embedding array<float>, label int"


def nearest(part, entries):
    distances = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in entries]
    return distances.index(min(distances)), min(distances)


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds that always compare everything, in Python's whole numbers."""
    usable = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    units = [[math.floor(256 * float(np.float32(x))) for x in v] for _, v, _ in usable]
    size = len(units[0]) // parts
    cut = [[u[p * size : (p + 1) * size] for p in range(parts)] for u in units]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    for n in range(rounds + 1):
        found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
        if n < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = [c[p] for c, f in zip(cut, found) if f[p][0] == e]
                    if own:
                        books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    labels = defaultdict(int)
    for (_, _, label), f in zip(usable, found):
        labels[label] += sum(d for _, d in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [
        (i, bytes(c for c, _ in f), sum(d for _, d in f), labels[label], digest) for (i, _, label), f in zip(usable, found)
    ]


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_vector_codes_match_full_comparison(spark, rounds):
    pick = random.Random(rounds)
    # Coarse values give many ties and entries that stop moving.
    rows = [(i, [pick.choice([-0.5, -0.25, 0.0, 0.3]) for _ in range(8)], pick.choice([1, 2, None])) for i in range(150)]
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [math.nan] * 8, 2), (903, [math.inf] + [0.0] * 7, 2)]
    vectors = spark.createDataFrame(rows, VECTORS).withColumns({"codes": F.lit("x"), "units": F.lit(1)}).repartition(3)
    found = with_label_errors(compress_vectors(vectors, parts=4, entries=6, rounds=rounds))
    got = sorted(tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r)) for r in found.select("vec_id", "codes", "error", "label_error", "codebooks_sha256").collect())
    assert got == plain_codes(rows, 4, 6, rounds)


def test_vector_codes_of_few_and_large_vectors(spark):
    rows = [(3, [5000.0, -70000.0], None), (3, [5000.0, -70000.0], None), (None, [1.0, 2.0], 4)]
    found = compress_vectors(spark.createDataFrame(rows, VECTORS), parts=2)
    assert sorted(bytes(r["codes"]) for r in found.collect()) == [b"\0\0", b"\0\0", b"\2\2"]
    assert with_label_errors(compress_vectors(spark.createDataFrame([(1, None, 1)], VECTORS))).count() == 0


def plain_passages(rows, n):
    """Every window of every document is looked up among those of all documents."""
    split = [(d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for d, words in split:
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            first[window] = min(first.get(window, math.inf), math.inf if d is None else d)
    out = []
    for d, words in split:
        gone = set()
        for i in range(len(words) - n + 1):
            if first[tuple(words[i : i + n])] < (math.inf if d is None else d):
                gone |= set(range(i, i + n))
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((d or -1, len(words), len(gone), left))
    return sorted(out)


@pytest.mark.parametrize("n", [1, 4, 7])
def test_repeated_passages_match_brute_force(spark, n):
    pick = random.Random(n)
    passages = [" ".join(pick.choice("abcdef") for _ in range(pick.randint(3, 30))) for _ in range(12)]
    rows = [(i, pick.choice([" ", "\n", "  \t"]).join(pick.choice(passages) for _ in range(pick.randint(0, 5)))) for i in range(60)]
    rows += [(100 + i, rows[i % 5][1]) for i in range(12)] + [(200, "a " * 90), (201, "a " * 40 + "b"), (202, None)]
    rows += [(None, rows[7][1]), (None, rows[7][1]), (3, rows[3][1]), (4, rows[9][1]), (205, "x y z é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"row": F.lit(1), "doc": F.lit("x")})
    found = remove_repeated_passages(docs.repartition(5), n)
    assert sorted((r["doc_id"] or -1, r["n_words"], r["n_removed"], r["text"]) for r in found.collect()) == plain_passages(rows, n)
    assert remove_repeated_passages(docs.limit(0), n).count() == 0


def test_long_passages(spark):
    long = " ".join(f"w{i % 9973}" for i in range(120_000))
    rows = [(1, long), (2, f"new {long} end"), (3, "e" * 300_000 + " " * 300_000 + long[:399])]
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1] == (120_000, 0) and found[2] == (120_002, 120_000)
    # The third one ends after w101.
    assert found[3] == (103, 102)


def plain_alignment(texts):
    """Compares every token of A with every token of B."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    known = encoding(read_ranks())
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, holders = [], Counter()
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        sides = []
        for ids, content in (
            (a, [known.decode_single_token_bytes(i) for i in a]),
            (b, [bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]),
        ):
            at, spans = 0, []
            for i, c in zip(ids, content):
                spans.append((i, at, at + len(c)))
                at += len(c)
            sides.append((b"".join(content), spans))
        if not text or {s[0] for s in sides} != {f" {text}".encode()}:
            rows.append(None)
            continue
        (_, a), (_, b) = sides
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([x for x, s, e in a if p < e <= q], [y for y, s, e in b if p < e <= q]) for p, q in zip([0, *ends], ends)]
        rows.append((len(a), len(b), groups, links))
        holders.update(set(links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0,) * 7 + ("",))
            continue
        n_a, n_b, groups, links = row
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        shared = sum(len(x) * len(y) for x, y in groups)
        n_best = sum(holders[link] == best[link[0]] for link in links)
        out.append((n_a, n_b, len(groups), len(links), shared, n_best, sum(holders[link] for link in links), hashlib.sha256(text.encode()).hexdigest()))
    return out


def test_alignment_matches_brute_force(spark):
    texts = [
        None, "", " ", "a", "The quick brown fox, 12,345 jumps.", "naïve — ça «va»? 你好 мир 👩‍👩‍👧", "▁ is not a space", "  two\n\nlines\t ",
        "<|endoftext|></s><s><0x41>", "x" * 900, "1" * 333, " " * 700 + "y", "antidisestablishmentarianism", "a\0b", "The fox. " * 40,
    ]
    texts += ["The quick brown fox", "The quick brown fox"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumns({"row": F.lit(1), "pairs": F.lit(2)})
    found = [tuple(r)[1:] for r in sorted(align_tokenizers(docs.repartition(3)).collect())]
    assert found == plain_alignment(texts)
    assert align_tokenizers(docs.limit(0)).count() == 0


def test_ids_that_share_a_group():
    sizes = SimpleNamespace(sizes=np.array([1, 2, 3]))
    # Two texts: both sides' tokens end together after 3, 4 and 6 bytes of the first one, and after 6 of the second.
    a = [np.array([0, 1, 0, 0, 0]), np.array([1, 1, 1])]
    b = [np.array([1, 0, 0, 1]), np.array([2, 2])]
    expected = Counter()
    for group, left, right in ((0, [0, 1], [1, 0]), (1, [0], [0]), (2, [0, 0], [1]), (3, [1, 1, 1], [2, 2])):
        expected.update((group, x, y) for x in left for y in right)
    for together in (1, 3, 100):
        parts = Alignment(a, b, sizes, sizes).group_links(together)
        assert {tuple(row[:3]): row[3] for part in parts for row in np.stack(part, 1).tolist()} == expected


def test_token_ids_of_very_long_runs():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encode = encoder(read_ranks())
    for run in (" ", "\n", "　", "7", "a", " \n"):
        for text in (run * 1_000_000, f"so{run * 1_000_000}it goes", f"{run * 1_000_000}.{run * 60_000} "):
            assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
