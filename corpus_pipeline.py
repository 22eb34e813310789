"""From raw documents to token ids: five stages, each written and read again before the next.

Run with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.llm import language, mixing, secret_scan, similarity_join, word_bpe
from demlake.llm.queries import WORD_TOKENIZER, held_out, tokenizer_file
from demlake.session import checkpoint_dir
from demlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear. It is learned from those of ``docs`` that have a label."""
    learned = language.fit_dictionaries(docs.where(~held_out()))
    return language.identify_language(docs, learned).where("accepted").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, if any has one."""
    return similarity_join.drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced by their kind in brackets."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources by target weight; a document taken twice is two rows."""
    return mixing.sample_mix(docs)


def word_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the mix: ``doc_id, ids``."""
    return word_bpe.encode_words(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("word_token_ids", word_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is a table in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
