"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir), where
``docs`` is what the step before it returned, and all but the last return the
columns of ``docs``.  ``run`` writes every step's result to the shared folder
and reads it again, so a step that fails can be repeated from there.

Repeated rows (equal doc_id and text) count as one document: the near-duplicate
step leaves one of them.  Null and empty texts leave in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.llm.decontamination import contaminated
from portfolake.llm.language_id import UNDETERMINED, identify_languages
from portfolake.llm.line_dedup import remove_repeated_lines
from portfolake.llm.packing import pack
from portfolake.llm.simhash import near_duplicates
from portfolake.llm.tables import kept, read_table, row_key


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, null texts and those without a letter, and fills in missing languages.

    If no document has a ``lang`` to learn from, it stays null.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    found = identify_languages(docs.select(rest, "text"), docs, keep=("rest", "text"))
    known = found.filter((F.col("lang_pred") != UNDETERMINED) | F.col("score").isNull())
    columns = {c: F.col("rest")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    columns["lang"] = F.coalesce(columns["lang"], F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return known.select(*[columns[c].alias(c) for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``row``, apart from what is added to it, and the ``key`` that repeated rows share."""
    return docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out runs of lines that an earlier document holds, and documents of which nothing is left."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    left = remove_repeated_lines(docs.select("doc_id", "text", rest)).filter("text <> ''")
    columns = {c: F.col("rest")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every near-duplicate group."""
    groups = near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    chosen = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return _keyed(docs).join(chosen, "key").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    leaks = contaminated(keyed, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("key"))
    leaks = kept(leaks.distinct(), "benchmark-leaks")
    return _keyed(docs).join(leaks, "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return pack(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of all documents in ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline-{name.lower().replace(' ', '-')}")
    return docs
