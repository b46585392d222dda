"""Packing, training order, archives, preferences and the pipeline: exact round trips."""

import hashlib
import os
import sys
import tempfile
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

from portfolake.llm.archives import arc_to_warc, read_arc, read_warc
from portfolake.llm.packing import pack, plan_sequences
from portfolake.llm.preferences import format_preferences
from portfolake.llm.training_order import read_from, slots, write_training_order

# Texts made up for the test, odd ones among them.
TEXTS = [None, "", "a", "Some text,  with\n\n blanks 12.", "naïve — ça «va»? 你好", "word " * 3000, "<|endoftext|>", "x" * 700]


def token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def documents(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(None, "no id"), (3, TEXTS[3]), (3, TEXTS[3])]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"length": F.lit(1), "part": F.lit("x")})


def test_packed_pieces(spark):
    rows, docs = documents(spark)
    found = [r.asDict() for r in pack(docs).collect()]
    ids = {i: token_ids(t) for i, t in rows}
    assert sum(r["length"] for r in found) == sum(len(ids[i]) for i, _ in rows)
    for r in found:
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(piece) == r["length"] and zlib.crc32(piece) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and sum(n & (n - 1) != 0 for n in ends.values()) <= 2
    assert pack(docs.limit(0)).count() == 0


def test_plan_places_every_piece_once():
    counts = {1024: 3, 512: 5, 127: 40, 100: 1, 64: 1, 7: 300, 1: 9}
    placed = dict.fromkeys(counts, 0)
    for length, first, end, *_ in plan_sequences(counts):
        assert first == placed[length]
        placed[length] = end
    assert placed == counts


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 17, 1000, 4097):
        found = slots(np.arange(count), count, 9)
        assert sorted(found) == list(range(count))
    assert (slots(np.arange(1000), 1000, 1) != slots(np.arange(1000), 1000, 2)).any()


def test_training_order_round_trip(spark):
    rows, docs = documents(spark)
    folder = tempfile.mkdtemp(prefix="order-") + "/shards"
    places = {r["slot"]: r for r in write_training_order(docs, folder, key=4, per_shard=5).collect()}
    read = {r["slot"]: r["ids"] for r in read_from(spark, folder, per_shard=5).collect()}
    assert sorted(read) == sorted(places) == list(range(len(places)))
    assert all(len(x) == 1024 and x[-1] == 0 for x in read.values())
    assert all(p["shard"] == s // 5 and p["byte_offset"] == s % 5 * 2048 for s, p in places.items())
    wanted = sum(len(token_ids(t)) - 1 for _, t in rows)
    assert sum(i != 0 for x in read.values() for i in x) == wanted - sum(token_ids(t)[:-1].count(0) for _, t in rows)
    later = read_from(spark, folder, slot=7, per_shard=5).collect()
    assert {r["slot"]: r["ids"] for r in later} == {s: x for s, x in read.items() if s >= 7}


def test_training_order_keeps_all_ids_in_place(spark):
    rows, docs = documents(spark)
    folder = tempfile.mkdtemp(prefix="order-") + "/shards"
    n = write_training_order(docs.coalesce(1), folder, key=7).count()
    read = {r["slot"]: r["ids"] for r in read_from(spark, folder).collect()}
    # Put back in order, the sequences are the ids of all documents in a row; each has a closing 0 of its own.
    found = [i for slot in slots(np.arange(n), n, 7) for i in read[slot][:-1]]
    wanted = [i for _, t in rows for i in token_ids(t)]
    assert found[: len(wanted)] == wanted and not any(found[len(wanted) :])


def test_archive_round_trip(spark):
    """ARC files of both versions, made up for the test, with bytes that are no text and a copied payload."""
    first, second, picture = b"<p>" + b"same " * 40, b"line\r\n\r\nWARC/1.0\r\n", bytes(range(256))
    http = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"

    def record(line, content):
        return f"{line} {len(content)}\n".encode() + content + b"\n"

    v1 = record("filedesc://a 0.0.0.0 20010101000000 text/plain", b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n")
    v1 += record("http://a/with space 192.0.2.1 20010203040506 text/html", http + first)
    v1 += record("http://a/2 192.0.2.1 20010203040507 text/html", http + second)
    v2 = record("filedesc://b 0.0.0.0 20010101000000 text/plain 200 - - 0 b", b"2 0 Test\n")
    v2 += record("http://b/1 192.0.2.2 20020203040506 text/html 200 - - 0 b", http + first)
    v2 += record("http://b/2 192.0.2.2 20020203040506 image/x 200 - - 0 b", picture) + record("http://b/3 192.0.2.2 20020203040506 text/html 200 - - 0 b", b"")
    folder = tempfile.mkdtemp(prefix="arc-")
    os.mkdir(f"{folder}/arc")
    for name, data in (("a.arc", v1), ("b.arc", v2)):
        with open(f"{folder}/arc/{name}", "wb") as f:
            f.write(data)
    assert read_arc(spark, f"{folder}/arc").count() == 5
    arc_to_warc(spark, f"{folder}/arc", f"{folder}/warc")
    found = {r["url"]: r for r in read_warc(spark, f"{folder}/warc").collect()}
    wanted = {"http://a/with space": first, "http://a/2": second, "http://b/1": first, "http://b/2": picture, "http://b/3": b""}
    assert {u: (r["payload_digest"], r["payload_bytes"]) for u, r in found.items()} == {
        u: (hashlib.sha256(p).hexdigest(), len(p)) for u, p in wanted.items()
    }
    assert [found[u]["record_type"] for u in wanted] == ["response", "response", "revisit", "resource", "resource"]
    assert found["http://b/1"]["refers_to"] == found["http://a/with space"]["record_id"]
    assert found["http://a/2"]["payload"] == second and found["http://b/2"]["payload"] == picture
    assert found["http://a/2"]["date"] == "2001-02-03T04:05:07Z"


def test_preferences(spark):
    # Chat turns made up for the test.
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "good"), (1, "rejected", 0, "user", "hi")]
    turns += [(1, "rejected", 1, "assistant", "bad"), (1, "rejected", 2, "user", None), (2, "chosen", 0, "user", "x")]
    turns += [(2, "rejected", 0, "user", "x"), (None, "rejected", 0, None, "y")]
    df = spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")
    found = {r["pair_id"]: r for r in format_preferences(df.withColumn("chosen", F.lit(1))).collect()}
    pair = found[1]
    assert (pair["prompt"], pair["shared_turns"]) == ("<|user|>\nhi<|end|>\n", 1)
    for side, text in (("chosen", "good"), ("rejected", "bad")):
        assert [pair[side][a:b] for a, b in pair[f"{side}_loss_spans"]] == [f"{text}<|end|>\n"]
    assert pair["rejected"].endswith("<|user|>\n<|end|>\n")
    assert (found[2]["prompt"], found[2]["chosen"], found[2]["rejected"]) == ("<|user|>\nx<|end|>\n", "", "")
    assert found[None]["rejected"] == "<||>\ny<|end|>\n"


def test_pipeline_stages(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns({"_kept": F.lit(1), "score": F.lit("x")})
    docs = docs.union(docs.limit(1)).union(docs.limit(1).withColumns({"doc_id": F.lit(None), "text": F.lit(None)}))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.dtypes, docs.count()
        docs = corpus_pipeline.kept(stage(spark, docs, source), "pipeline-test")
        assert docs.dtypes == columns and 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_passes_on_columns_of_any_name(spark):
    """Columns named like those that the stages add for themselves come through as they were."""
    names = ["_key", "key", "row", "rest", "cut", "own", "units", "left", "n_lines_removed", "text_id", "item"]
    # Texts made up for the test.
    shared = "\n".join(f"line {i} of a passage in two texts" for i in range(12))
    rows = [(i, f"The text number {i} says {'abcdef'[i] * 9}.\n{shared if i < 2 else ''}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in names])
    benchmark = tempfile.mkdtemp(prefix="benchmark-")
    items = spark.createDataFrame([(1, "Nothing of this kind is in any of them")], "item_id int, text string")
    items.write.parquet(f"{benchmark}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        left = stage(spark, docs, benchmark)
        assert left.columns == docs.columns and left.count() > 0
        assert all(r[c] == f"{c} {r['doc_id']}" for r in left.collect() for c in names)


def test_pipeline_keeps_documents_without_language_labels(spark):
    # Texts made up for the test.
    rows = [(1, "the cat and the dog", None), (2, "12 - 34", None), (3, None, None), (4, "der Hund und die Katze", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id")
    assert [tuple(r) for r in kept.collect()] == [rows[0], rows[3]]
    labelled = docs.union(spark.createDataFrame([(5, "the dog and the cat", "en"), (6, "die Katze und der Hund", "de")], docs.schema))
    kept = corpus_pipeline.keep_known_languages(spark, labelled, "").orderBy("doc_id")
    assert [(r["doc_id"], r["lang"]) for r in kept.collect()] == [(1, "en"), (4, "de"), (5, "en"), (6, "de")]
