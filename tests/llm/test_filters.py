"""Quality rules, language identification, URL rules and decontamination, against plain versions."""

import re
import tempfile
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from portfolake.llm.decontamination import FILTER_BITS, _document_windows, contaminated
from portfolake.llm.language_id import identify_languages, labelled_sample
from portfolake.llm.quality_rules import quality_verdicts
from portfolake.llm.queries import document_languages
from portfolake.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    worded = [x for x in lines if WORD.search(x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), len("".join(words)), symbols, len(worded) - len(set(worded)), len(repeated)


# Texts made up for the test, odd ones among them.
TEXTS = [
    None,
    "",
    " \n\t",
    "a b c a b c a b c d",
    "x\nx\n\n \nx y\nx y",
    "ä # ö ü *\x0b|z<>",
    "one two three " * 40,
    " ".join(f"w{i}" for i in range(80)),
    "\n".join(f"w{i} &&& ###" for i in range(60)),
]


def test_quality_counts_and_verdicts(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", 1.5) for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words double")
    found = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        n_words, *rest = plain_counts(text)
        r = found[i]
        assert [r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]] == [n_words, *rest]
        assert r["base_failed"] == (n_words < 50 or 100 * rest[-1] > 50 * n_words)
        assert not (r["base_failed"] and r["kept"])
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_quality_limits_follow_the_group(spark):
    """Symbols are normal in one source and a fault in the other."""
    clean, marked = (" ".join(f"{c}{i}" for i in range(100)) for c in ("w", "#"))
    rows = [(i, marked, "en", "code") for i in range(150)] + [(200 + i, clean, "en", "news") for i in range(150)]
    rows.append((999, marked, "en", "news"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert [r["doc_id"] for r in quality_verdicts(docs).filter("NOT kept").collect()] == [999]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.filter(held), docs.filter(~held), keep=("doc_id", "lang"))
    labelled = found.filter("lang IS NOT NULL")
    assert labelled.filter("lang = lang_pred").count() >= 0.97 * labelled.count()
    assert found.filter("score < 0 OR score > 1").count() == 0


def test_languages_of_odd_texts(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 - 34", None), (4, "the cat and the dog", "en"), (4, "der Hund und", "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("score", F.lit("x"))
    found = identify_languages(docs, docs).orderBy("doc_id", "lang_pred").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "de", "en"]
    assert {r["lang_pred"] for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).count() == 0


def test_language_sample_counts_copies_once(spark):
    """However often texts are copied, each is in the sample once, and no language is left out."""
    # Texts made up for the test.
    rows = [(f"{word} und der Hund", "de") for word in ("Katze", "Maus", "Vogel")] * 2000
    rows += [("the cat and the dog", "en")] * 2000 + [(f"the cat and {i} dogs", "en") for i in range(100)]
    sample = labelled_sample(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(sample) == sorted(set(rows))


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in RULES:
        rule_host, _, rest = rule.partition("/")
        if f".{host}".endswith(f".{rule_host}") and path.startswith(f"/{rest}"):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_rules(spark):
    urls = """http://NET/ http://a.net http://a..net//en/ http://b.example.net/en http://b.example.net/en/x?y=/
        http://.org/fr// http://ex://ample.com/de/ HTTP://Ä.EXAMPLE.com/de/?q http://notexample.com/de/ http://net:80/
        http://a.net./x :// x http://example.com/de/#/en/ http://www.example.net/en/1/2/3""".split()
    rows = [(i, u, "rule") for i, u in enumerate([*urls, None, "", urls[0]])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u, _ in rows}
    assert judge_urls(pages, rules.limit(0)).filter("verdict = 'allow' AND rule IS NULL").count() == len(rows)


QUESTION = "Alice has 12 apples and gives Bob 5 apples. How many apples does Alice have?"


def test_contaminated_documents(spark):
    # Questions and documents are made up for the test.
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None)], "item_id int, text string")
    rows = [
        (1, f"Some words before.\n{QUESTION}\nAnd after."),
        (2, "Carol has 30 apples and gives Dan 7 apples. How many apples does Carol have?"),
        (3, "Carol has 30 pears and sells Dan 7 plums. How many fruits does Carol own?"),
        (4, None),
        (5, ""),
        (None, QUESTION.lower()),
        (6, "too short"),
        (1, f"Some words before.\n{QUESTION}\nAnd after."),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("item_id", F.lit("x"))
    found = contaminated(docs, items).collect()
    ids = Counter((r["doc_id"], r["item_id"], r["changed_slots"]) for r in found)
    assert ids[1, 1, False] == 2 and ids[2, 1, True] == 1 and ids[None, 1, False] == 1
    assert not {3, 4, 5, 6} & {r["doc_id"] for r in found}
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0


def test_slots_have_to_be_consistent(spark):
    """The same template, but a value that the question repeats is two different ones in the document."""
    question = "If 7 cats eat 7 mice and 7 dogs eat 7 bones then 7 birds eat 7 worms"
    changed, mixed = question.replace("7", "9"), "If 1 cats eat 2 mice and 3 dogs eat 4 bones then 5 birds eat 6 worms"
    items = spark.createDataFrame([(1, question)], "item_id int, text string")
    docs = spark.createDataFrame([(1, changed), (2, mixed)], "doc_id bigint, text string")
    assert [r["doc_id"] for r in contaminated(docs, items).collect()] == [1]


def test_copies_are_found_among_chance_matches(spark):
    """Lines that match parts of the question with other values neither hide a copy nor add up to one."""
    # Questions and documents are made up for the test.
    line, other = "Carol has 30 apples and left.\n", QUESTION.replace("12", "8").replace("Alice", "Erin")
    broken = QUESTION.replace("apples. How", "apples. Think well. How")
    long = f"{QUESTION} {QUESTION.replace('apples', 'pears').replace('Alice', 'Frank')}"
    halves = long.split("? ")
    rows = [
        (1, f"{QUESTION}\n{line * 4}"),
        (2, f"{line * 40}{QUESTION}\n{line * 40}"),
        (3, f"{line * 9}{other}\n{line * 9}"),
        (4, f"{line * 9}{long.replace('? ', '? Now think well. ')}\n{line * 9}"),
        (5, f"{halves[1]} {halves[0]}?"),
        (6, f"{halves[0]}?\n{'Nothing of this kind. ' * 50}\n{halves[1]}"),
        (7, f"{line * 9}{broken}"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, QUESTION), (2, long)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["changed_slots"]) for r in contaminated(docs, items).collect()}
    assert found[1, 1] == found[2, 1] == (1, False) and found[3, 1] == (1, True)
    assert found[4, 2][0] >= 0.8 and found[5, 2][0] >= 0.8
    assert (6, 2) not in found and (7, 1) not in found


def test_copies_in_other_words_for_numbers_and_other_case(spark):
    # Questions and documents are made up for the test.
    written = QUESTION.replace("12", "twelve")
    second = "If Will buys twenty-one pens for £4 then how many pens will Will and Bob share?"
    texts = {
        (1, True): [written.replace("twelve", "nine"), written.replace("twelve", "9").lower()],
        (1, False): [QUESTION, written.upper(), written.title()],
        (2, True): [second.replace("twenty-one", "thirty").replace("£4", "£5"), second.replace("Will", "Carol")],
        (2, False): [second.lower(), second.upper(), second.replace("twenty-one", "21")],
    }
    rows = [(text, *wanted) for wanted, several in texts.items() for text in several]
    docs = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(rows)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, written), (2, second), (3, "They will go on.")], "item_id int, text string")
    found = sorted((r["doc_id"], r["item_id"], r["changed_slots"]) for r in contaminated(docs, items).collect())
    assert found == [(i, *wanted) for i, (_, *wanted) in enumerate(rows)]


def test_number_tables_are_no_copies_of_a_number_series(spark):
    # Made up for the test: a series, a long table of other numbers, and a text that repeats the series.
    series = "Which number comes next: " + " ".join(str(n * n) for n in range(1, 40))
    table = " ".join(str((n * 7919) % 10007) for n in range(50_000))
    docs = spark.createDataFrame([(1, table), (2, f"intro {series}"), (3, f"{table} {series}")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, series)], "item_id int, text string")
    assert sorted(r["doc_id"] for r in contaminated(docs, items).collect()) == [2, 3]


def test_questions_are_read_alone(spark):
    """Which words are names is a matter of each question, whatever else the benchmark holds."""
    # Questions and documents are made up for the test.
    first = "Rose walks 3 miles to the market. Then Rose buys 8 eggs. How many eggs has Rose bought?"
    second = "A rose has 5 petals and the market sells many eggs. In the Market, How Many eggs are left?"
    texts = [first, first.replace("Rose", "Tom").replace("3", "4"), first.lower(), first.upper(), second, second.lower()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, first), (2, second)], "item_id int, text string")
    alone = [tuple(r) for i in (1, 2) for r in contaminated(docs, items.filter(F.col("item_id") == i)).collect()]
    together = [tuple(r) for r in contaminated(docs, items).collect()]
    assert sorted(together) == sorted(alone)
    assert {r[:2] for r in together} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (5, 2)}


def test_windows_of_many_documents_take_little_memory():
    # Texts made up for the test, 6 million characters in all.
    texts = [" ".join(f"word{(i * k) % 5000}" for k in range(1, 700)) for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"row": range(1000), "doc_id": range(1000), "text": texts})
    find = _document_windows(np.zeros(FILTER_BITS // 8, np.uint8))
    tracemalloc.start()
    try:
        assert sum(len(found) for found in find(iter([batch]))) == 0
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_whole_copies_equal_a_plain_search(spark, data_root):
    """Documents that hold a question word for word, in a table where some do."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text")
    questions = {r["item_id"]: " ".join(r["text"].split()) for r in items.filter("text IS NOT NULL").collect()}
    texts = {r["doc_id"]: " ".join(r["text"].split()) for r in docs.filter("text IS NOT NULL").collect()}
    wanted = {(d, i) for d, text in texts.items() for i, q in questions.items() if len(q.split()) >= 9 and q in text}
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).filter("share = 1").collect()}
    assert wanted and wanted <= found


def test_documents_without_any_known_language_score_zero(spark):
    folder = tempfile.mkdtemp(prefix="languages-")
    rows = [(i, "made up for the test", None, "a") for i in range(8)] + [(9, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    assert [r.score for r in document_languages(spark, folder).collect()] == [0.0] * 9
