"""The stages of the corpus pipeline. Each takes ``(spark, docs, data_dir)``; all but the
last return the columns of ``docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe_codec import tokenized_documents
from panelcast.llm.exact_dedup import without_copies
from panelcast.llm.language_id import UNKNOWN, language_profiles, predicted_language
from panelcast.llm.near_dedup import without_near_copies
from panelcast.llm.source_mix import mixed_documents


def drop_unreadable_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language, that is without a text or a letter. Where the
    language was not given, the predicted one is filled in; it stays null if no document
    has one to learn from."""
    found = predicted_language(F.col("text"), language_profiles(docs, "text", "lang"))
    read = docs.withColumn("__found", found).where("__found.letters")
    return read.withColumn("lang", F.coalesce("lang", F.nullif("__found.lang", F.lit(UNKNOWN)))).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text; null counts as an empty text, and repeated rows as one."""
    return without_copies(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the documents of each source as often as its weight asks for. Rows without a
    source form one; texts without a word, null ones too, are taken at their source's rate."""
    return mixed_documents(docs, "doc_id", "text", "source")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again. A null or empty
    text has no ids; repeated rows stay repeated."""
    coded = tokenized_documents(docs)
    same = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("decodes"))
