"""Line deduplication and SimHash near-duplicates, against brute force."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from portfolake.llm.components import connected_components
from portfolake.llm.line_dedup import BREAK, remove_repeated_lines
from portfolake.llm.simhash import fingerprint, near_duplicates


def without_repeats(docs, min_words):
    """Looks at every run of at least ``min_words`` words and takes out all but its first copy."""
    texts = [(d, re.split(BREAK, t)) for d, t in sorted(docs)]
    runs = {}
    for n, (_, units) in enumerate(texts):
        lines = [u.split("\n")[0] for u in units]
        for i in range(len(lines)):
            words = 0
            for j in range(i, len(lines)):
                words += len(lines[j].split())
                if words >= min_words:
                    runs.setdefault(tuple(lines[i : j + 1]), []).append((n, i, j))
    gone = [set() for _ in texts]
    for places in runs.values():
        for n, i, j in sorted(places)[1:]:
            gone[n] |= set(range(i, j + 1))
    return {d: "\n".join(u for i, u in enumerate(units) if i not in gone[n]) for n, (d, units) in enumerate(texts)}


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(3)
    lines = ["a b", "c d e", "f", "g h i j", "k l", "", "m n o", "p q r s t", "  "]
    docs = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randint(0, 14)))) for i in range(80)]
    docs += [(100 + i, docs[i][1]) for i in range(4)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    for min_words in (5, 9):
        found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(df, min_words).collect()}
        assert found == without_repeats(docs, min_words)


def test_repeated_lines_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"title\n{long}\nend"), (None, f"{long}\nother"), (2, None), (3, ""), (1, f"title\n{long}\nend"), (4, "title")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"n": F.lit(7), "rank": F.lit("x")})
    found = sorted((r["doc_id"] or 0, r["text"], r["n"], r["rank"]) for r in remove_repeated_lines(docs).collect() if r["text"])
    same = f"title\n{long}\nend"
    assert found == [(0, "other", 7, "x"), (1, same, 7, "x"), (1, same, 7, "x"), (4, "title", 7, "x")]
    assert remove_repeated_lines(docs).count() == 6
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in (None, "", " \n", "One", "Ä b C", "a b c d e f a b c", "x " * 5000, "É É \x0b y z\r\nq"):
        assert fingerprint(text) == plain_fingerprint(text)


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(5)
    base = [[f"w{pick.randrange(500)}" for _ in range(300)] for _ in range(12)]
    rows = []
    for i in range(300):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(4)):
            words[pick.randrange(300)] = f"x{pick.randrange(99)}"
        rows.append((i, " ".join(words)))
    rows += [(400, None), (401, ""), (402, rows[0][1]), (402, rows[0][1]), (None, "lonely words here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"fp": F.lit("x"), "first": F.lit(0)})
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    fps = np.array([int(r["fingerprint"], 16) for r in found], np.uint64)
    near = np.bitwise_count(fps[:, None] ^ fps[None]) <= 3
    reach = near
    while (wider := reach @ near > 0).sum() > reach.sum():
        reach = wider
    for i, r in enumerate(found):
        ids = [found[j]["doc_id"] for j in np.flatnonzero(reach[i]) if found[j]["doc_id"] is not None]
        assert r["component_id"] == (min(ids) if ids else None)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
