"""Quality rules whose thresholds follow the data.

Text statistics differ between languages and sources, so a fixed cutoff is too
strict for one and too lax for another.  Here every (language, source) group
gets its own limits, read from KLL quantile sketches.  Sketches are built per
group with partial aggregation, so a group that holds a third of all documents
costs one small sketch per task, and they merge: the sketch of a language is
the merger of its groups', and stands in for groups too small to judge alone.
The limits are then joined to the documents' statistics.

A statistic is out of bounds when it lies more than ``FENCE`` spreads from the
group's median, where the spread is the distance from the median to the outer
quartile on that side.  ``SPREAD_FLOOR`` keeps groups that are all but constant
from rejecting documents over a difference that means nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portfolake.llm.tables import kept

FENCE = 6.0
#: Statistic -> the smallest spread that is taken seriously.
SPREAD_FLOOR = {
    "symbols_per_word": 0.02,
    "repeated_line_share": 0.08,
    "repeated_word_share": 0.04,
    "mean_word_length": 0.25,
}
#: Groups with fewer usable documents are judged by their language's limits.
MIN_GROUP = 100
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: White space that separates words: space and the control characters tab to carriage return.
BLANKS = r"[ \t-\r]+"


def _ordered_windows(hashes: Column) -> Column:
    """The windows' hashes in order, each with its position; empty if all differ."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), ordered).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))


def _repeated_words(ordered: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Equal windows are neighbours in ``ordered``.  The positions that have an
    equal neighbour are put in order, and each adds the words that the one
    before it has not covered yet.
    """
    twins = F.zip_with(
        ordered, F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    return F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(
            i.alias("last"), (acc["words"] + F.least(F.lit(3), i - acc["last"])).alias("words")
        ),
        lambda acc: acc["words"],
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """One row of counts per document row; a null text has no words and no lines.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in
    three-word windows found twice or more).  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    base = documents.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]+", "")))
        .cast("long")
        .alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(F.translate(x, "\t\x0b\f\r", "    "))) > 0).alias(
            "lines"
        ),
    )
    pairs = F.zip_with(
        F.col("words"),
        F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
        lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)),
    )
    base = base.withColumn("pairs", pairs)
    windows = F.filter(
        F.zip_with(
            F.col("pairs"),
            F.slice("words", 3, F.greatest(F.size("words"), F.lit(1))),
            lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)),
        ),
        lambda x: x.isNotNull(),
    )
    base = base.withColumn("windows", windows).withColumn("ordered", _ordered_windows(F.col("windows")))
    return base.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        _repeated_words(F.col("ordered")).cast("long").alias("n_repeat_words"),
    )


def _limits(sketch: str, statistic: str) -> list[Column]:
    low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
    floor = F.lit(SPREAD_FLOOR[statistic])
    return [
        (mid - FENCE * F.greatest(mid - low, floor)).alias(f"{statistic}_from"),
        (mid + FENCE * F.greatest(high - mid, floor)).alias(f"{statistic}_to"),
    ]


def adaptive_limits(statistics: DataFrame) -> DataFrame:
    """The bounds of every statistic for each (lang, source) among ``statistics``."""
    groups = statistics.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SPREAD_FLOOR]
    )
    groups = kept(groups, "quality-sketches")
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(s).alias(f"{s}_lang") for s in SPREAD_FLOOR])
    joined = groups.alias("g").join(languages.alias("l"), F.expr("g.lang <=> l.lang"))
    chosen = joined.select(
        "g.lang",
        "source",
        *[F.when(F.col("n") >= MIN_GROUP, F.col(s)).otherwise(F.col(f"{s}_lang")).alias(s) for s in SPREAD_FLOOR],
    )
    return chosen.select("lang", "source", *[c for s in SPREAD_FLOOR for c in _limits(s, s)])


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document row.

    ``base_failed``: under ``MIN_WORDS`` words, or more than half of the words
    in repeated windows.  ``kept``: not base_failed and every statistic within
    its group's limits.  The limits are taken over documents that pass the base
    rules.  Null languages and sources are groups of their own; repeated rows
    are judged each; an empty table gives an empty result.
    """
    counts = kept(text_statistics(documents), "quality-statistics")
    n = F.greatest("n_words", F.lit(1))
    counts = counts.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
            "symbols_per_word": F.col("n_symbols") / n,
            "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / n,
            "mean_word_length": F.col("word_chars") / n,
        }
    )
    limits = adaptive_limits(counts.filter(~F.col("base_failed")))
    within = F.lit(True)
    for s in SPREAD_FLOOR:
        within &= F.col(s).between(F.col(f"{s}_from"), F.col(f"{s}_to"))
    return (
        counts.alias("c")
        .join(limits.alias("l"), F.expr("c.lang <=> l.lang AND c.source <=> l.source"), "left")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
            *SPREAD_FLOOR,
        )
    )
