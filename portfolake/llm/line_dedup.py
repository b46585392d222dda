"""Removes runs of lines that the corpus already holds, with a suffix array over line ids.

A passage that many documents share is a run of whole lines.  A repeated run is
removed wherever it comes back if it has at least ``MIN_WORDS`` words; its first
copy, by doc_id and then by place in the text, stays.  Shorter repeats, such as
a common heading, are ordinary text and stay everywhere.

Suffixes of the line sequences are ranked by prefix doubling: knowing the order
of all suffixes by their first h lines, the ranks at a place and h lines later
give the order by 2h lines.  Each round sorts the distinct pairs of ranks across
the cluster and drops places whose prefix occurs once, as no longer prefix of
them can repeat.  Suffixes that agree in their first n lines form one interval
of the suffix array whose common prefixes have n lines or more, and the two
ranks that cover these n lines name it.

A repeated run is covered by its shortest stretches of ``MIN_WORDS`` words: one
from every line forwards and one from every line backwards.  Equal text has
equal stretches, so the intervals of the stretches' lengths decide exactly
which lines lie in a repeated run, and no run needs more rounds than it takes
to span ``MIN_WORDS`` lines, however long the documents are.

Documents with the same text are one sequence from the start; later copies are
removed whole if they are long enough to be a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portfolake.llm.tables import kept

MIN_WORDS = 50
#: A line break before a line that has a word; blank lines stay with the line above them.
BREAK = r"\n(?=[ \t\x0B\f\r]*[^ \t-\r])"
WORD = r"[^ \t-\r]+"


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, text_id, and per line its id and number of words."""
    lines = documents.filter(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_id"), F.split("text", BREAK).alias("lines")
    )
    return lines.select(
        "doc_id",
        "text_id",
        F.transform("lines", lambda x: F.xxhash64(F.substring_index(x, "\n", 1))).alias("ids"),
        F.transform("lines", lambda x: F.regexp_count(x, F.lit(WORD))).alias("words"),
    )


def _reach(words: Column, min_words: int) -> Column:
    """How many of ``words``' leading entries it takes to sum up to ``min_words``; null if all are too few."""
    return F.aggregate(
        words,
        F.struct(F.lit(min_words).alias("missing"), F.lit(0).alias("n")),
        lambda acc, x: F.when(acc["missing"] <= 0, acc).otherwise(
            F.struct((acc["missing"] - x).alias("missing"), (acc["n"] + 1).alias("n"))
        ),
        lambda acc: F.when(acc["missing"] <= 0, acc["n"]),
    )


def _stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """text_id, doc, start, n: the shortest stretches of ``min_words`` words from and up to every line.

    Lines without words could make a stretch long, but a text has them only at its very start.
    """
    places = F.sequence(F.lit(1), F.size("words"))
    span = min_words + 1
    forwards = F.transform(
        places, lambda i: F.struct((i - 1).alias("start"), _reach(F.slice("words", i, span), min_words).alias("n"))
    )

    def back(i: Column) -> Column:
        first = F.greatest(F.lit(1), i - span + 1)
        n = _reach(F.reverse(F.slice("words", first, i - first + 1)), min_words)
        return F.struct((i - n).alias("start"), n.alias("n"))

    both = F.array_distinct(F.concat(forwards, F.transform(places, back)))
    return texts.select("text_id", "doc", F.explode(both).alias("s")).select("text_id", "doc", "s.*").filter("n > 0")


def _double(ranks: DataFrame, h: int) -> DataFrame:
    """Ranks by 2h lines from ranks by h lines, for places whose first 2h lines occur elsewhere too."""
    later = ranks.select("text_id", (F.col("place") - h).alias("place"), F.col("rank").alias("next"))
    pairs = ranks.join(later, ["text_id", "place"])
    repeated = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Row ids rise along the sorted partitions, so they are ranks, if not gapless ones.
    ordered = kept(repeated.orderBy("rank", "next").withColumn("new", F.monotonically_increasing_id()), "line-ranks")
    return kept(
        pairs.join(ordered, ["rank", "next"]).select("text_id", "place", F.col("new").alias("rank")), "line-suffixes"
    )


def repeated_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """text_id, start, n: stretches of lines that occur earlier, in another text or the same one.

    ``texts`` has text_id, doc (which orders texts), ids and words, and each text once.
    """
    lines = texts.select("text_id", F.posexplode("ids").alias("place", "rank"))
    common = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("rank")
    # Stored first, the frequent lines can be split or broadcast in the join.
    common = kept(common, "line-common")
    ranks = kept(lines.join(common, "rank").select("text_id", "place", "rank"), "line-suffixes")
    stretches = _stretches(texts, min_words)
    starts = ranks.select("text_id", F.col("place").alias("start"))
    stretches = kept(stretches.join(starts, ["text_id", "start"]), "line-stretches")
    longest = stretches.agg(F.max("n")).first()[0] or 0
    intervals, h = None, 1
    while h <= longest:
        first = ranks.select("text_id", F.col("place").alias("start"), F.col("rank").alias("head"))
        last = ranks.select("text_id", F.col("place").alias("end"), F.col("rank").alias("tail"))
        named = (
            stretches.filter(F.col("n").between(h, 2 * h - 1))
            .withColumn("end", F.col("start") + F.col("n") - h)
            .join(first, ["text_id", "start"])
            .join(last, ["text_id", "end"])
            .select("n", "head", "tail", "doc", "text_id", "start")
        )
        intervals = named if intervals is None else intervals.union(named)
        if 2 * h <= longest:
            ranks = _double(ranks, h)
        h *= 2
    if intervals is None:
        return stretches.select("text_id", "start", "n")
    intervals = kept(intervals, "line-intervals")
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "text_id", "start")
    interval = ["n", "head", "tail"]
    firsts = intervals.groupBy(*interval).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = kept(firsts.filter("copies > 1"), "line-firsts")
    later = intervals.join(firsts, interval).filter(place > F.col("first"))
    return later.select("text_id", "start", "n")


def _merged(runs: DataFrame) -> DataFrame:
    """text_id and its removed ranges of lines, as arrays ``starts`` and ``ends``, in order and apart."""
    in_order = Window.partitionBy("text_id").orderBy("start", "end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("end", F.col("start") + F.col("n"))
    fresh = F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))
    islands = runs.withColumn("fresh", fresh.cast("int")).withColumn("island", F.sum("fresh").over(in_order))
    ranges = islands.groupBy("text_id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return ranges.groupBy("text_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts"), F.sort_array(F.collect_list("end")).alias("ends")
    )


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows of ``documents`` with repeated runs taken out of ``text``.

    Adds n_lines_removed.  A text of which nothing is left becomes ''.  Null and
    empty texts stay as they are.  Rows that repeat both doc_id and text count
    as one document and get the same result.  A null doc_id comes last in the
    order of copies.  Other columns are passed on; one named n_lines_removed is
    replaced.
    """
    lines = kept(_lines(documents), "line-ids")
    total = F.aggregate("words", F.lit(0), lambda a, x: a + x)
    texts = lines.groupBy("text_id").agg(
        F.min("doc_id").alias("doc"), F.any_value("ids").alias("ids"), F.any_value("words").alias("words"),
        F.count(F.lit(1)).alias("copies"),
    )
    texts = kept(texts, "line-texts")
    removed = _merged(repeated_runs(texts.select("text_id", "doc", "ids", "words"), min_words))
    changed = (
        texts.withColumn("copied", (F.col("copies") > 1) & (total >= min_words))
        .select("text_id", "doc", "copied")
        .join(removed, "text_id", "left")
        .filter(F.col("copied") | F.col("starts").isNotNull())
        .select(F.struct("text_id", "doc", "copied", "starts", "ends").alias("cut"))
    )
    # In a struct of their own, the caller's columns can't clash with those added here.
    own = [c for c in documents.columns if c != "text"]
    joined = documents.select(F.struct(*own).alias("own"), "text")
    joined = joined.join(changed, F.xxhash64("text") == F.col("cut.text_id"), "left")
    joined = joined.withColumn("units", F.when(F.col("cut").isNotNull(), F.split("text", BREAK)))
    later_copy = F.col("cut.copied") & ~F.col("own.doc_id").eqNullSafe(F.col("cut.doc"))
    left = F.flatten(
        F.zip_with(
            F.concat(F.array(F.lit(0)), F.col("cut.ends")),
            F.concat(F.col("cut.starts"), F.array(F.size("units"))),
            lambda start, end: F.slice("units", start + 1, end - start),
        )
    )
    joined = joined.withColumn(
        "left",
        F.when(later_copy, F.array().cast("array<string>")).when(F.col("cut.starts").isNotNull(), left),
    )
    columns = {c: F.col("own")[c] for c in own} | {
        "text": F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")),
        "n_lines_removed": F.when(F.col("left").isNull(), 0).otherwise(F.size("units") - F.size("left")),
    }
    return joined.select(*[columns[c].alias(c) for c in dict.fromkeys([*documents.columns, "n_lines_removed"])])
