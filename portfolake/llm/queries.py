"""Ready-to-run jobs over the text tables: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolake.llm.alignment import align_tokenizers
from portfolake.llm.decontamination import contaminated
from portfolake.llm.language_id import identify_languages
from portfolake.llm.line_dedup import remove_repeated_lines
from portfolake.llm.packing import pack
from portfolake.llm.passages import remove_repeated_passages
from portfolake.llm.quality_rules import quality_verdicts
from portfolake.llm.simhash import near_duplicates
from portfolake.llm.tables import read_table
from portfolake.llm.training_order import write_training_order
from portfolake.llm.url_rules import judge_urls
from portfolake.llm.vector_codes import compress_vectors, with_label_errors
from portfolake.session import new_run_folder

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and adaptive verdict of every document."""
    return quality_verdicts(read_table(spark, source_dir, "documents"))


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of up to 1024 tokens."""
    return pack(read_table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that the corpus already holds."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_lines_removed", "text")


def held_out() -> Column:
    """A quarter of the documents, by a hash of doc_id, is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language and score of every document, learned from those that aren't held out.

    If none of them names its language, nothing is known and every score is 0.
    """
    documents = read_table(spark, source_dir, "documents")
    found = identify_languages(documents, documents.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.coalesce("score", F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)


def training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token shards in training order and returns where each sequence is."""
    return write_training_order(read_table(spark, source_dir, "documents"), new_run_folder(spark, "training-order"))


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, re-parameterised ones included."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code of every usable embedding, with what compression loses per vector and per label."""
    found = with_label_errors(compress_vectors(read_table(spark, source_dir, "embeddings")))
    return found.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", "codebooks_sha256")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the others."""
    found = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return align_tokenizers(read_table(spark, source_dir, "documents"))
