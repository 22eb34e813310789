"""The operators applied to whole tables, with results small enough to compare: counts, places and digests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zlib
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demlake.llm import language, line_cleaning, mixing, personal_data, repeated_passages, secret_scan
from demlake.llm import similarity_join, token_blocks, vector_search, word_bpe
from demlake.llm.spans import count_kind, listed
from demlake.session import checkpoint_dir
from demlake.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as packed blocks and read back: ``doc_id, start, n_tokens, ids_crc32``."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-blocks-{uuid.uuid4().hex}"
    token_blocks.write_token_blocks(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), path)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(t.as_buffer()) for t in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             [*batch.schema.names[:3], "ids_crc32"])

    return token_blocks.read_token_blocks(spark, path).mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by known form, a digest of the known ones' places, and all places."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_columns(found, "secrets", secret_scan.KINDS)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by known form, a digest of the known ones' places, and all places."""
    return _span_columns(personal_data.find_personal_data(read_table(spark, folder, "documents")), "personal",
                         personal_data.KINDS)


def _span_columns(found: DataFrame, column: str, kinds: list[str]) -> DataFrame:
    *known, learned = kinds
    base = F.filter(column, lambda s: s["kind"] != learned)
    return found.select("doc_id", *[count_kind(F.col(column), k).alias(f"n_{k}") for k in known],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col(column)).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from the four fifths of them that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    learned = language.fit_dictionaries(docs.where(~held_out()))
    found = language.identify_language(docs.select("doc_id", "text", held_out().alias("held_out")), learned)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def held_out() -> Column:
    """A fixed fifth of the documents, by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return similarity_join.similarity_components(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is kept after its bad lines are gone."""
    found = line_cleaning.clean_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "n_removed_lines", F.char_length("cleaned").alias("cleaned_chars"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' word tokens and of the text decoded from them."""
    encoded = word_bpe.encode_words(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(
        F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return word_bpe.decode_words(digests, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the passages that recur in any of them."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
