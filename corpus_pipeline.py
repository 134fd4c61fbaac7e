"""From raw documents to packed training tokens, in five stages.

Every stage takes what the one before it kept, and its result is written before the next one
starts, so no stage is computed twice and each result can be looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import bpe, language, mixing, near_duplicates, personal_data
from tripstar.llm.tables import read_corpus
from tripstar.session import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; ``lang`` becomes the language found in the text.

    Texts that are null, empty or without letters have no language and go.
    """
    found = language.add_language(docs, language.learn_profiles(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= language.MIN_SCORE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of exact and near copies."""
    return near_duplicates.without_duplicates(docs)


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the documents to the target weights; a document used in several epochs comes as often."""
    mixed = mixing.mix(docs, mixing.document_levels())
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, lang, source, n_tokens and the packed token ids (none for null and empty texts)."""
    encoded = bpe.encode(docs, bpe.default_ranks(), keep=["doc_id", "lang", "source"])
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("personal_data", no_personal_data),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; the last one's result."""
    docs, folder = read_corpus(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
