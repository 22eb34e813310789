"""Language identification by compression.

For each language, sample text makes a raw-content zstandard dictionary. A text in lower case is
compressed with every dictionary; the one that makes it smallest names the language. A text that two
languages compress almost alike is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.llm.pieces import text_slices

SAMPLE_DOCUMENTS = 400  #: documents of each language from which its dictionary is made, about
EXCERPT_CHARACTERS = 1000  #: taken from each of them
DICTIONARY_BYTES = 112_000
CHUNK_BYTES = 1024  #: a text is compressed in chunks, so that it can't serve as its own dictionary
LEVEL = 9
LEAST_MARGIN = 0.005  #: part by which the second-best language must be larger
UNDETERMINED = "und"


def fit_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Sample text for each language of ``labelled``; rows without text or language don't count.

    About ``SAMPLE_DOCUMENTS`` distinct texts are drawn from each language by hash, so reruns
    agree. What reaches the driver is bounded by them and by the number of languages.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in labelled.select(F.col(lang_col).alias("lang")).groupBy("lang").count().collect()}
    shares = [F.lit(x) for lang, n in counts.items() if lang is not None
              for x in (lang, min(int(2 * SAMPLE_DOCUMENTS / n * (1 << 40)), 1 << 40))]
    if not shares:
        return {}
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sample = (rows.withColumn("drawn", drawn).where(F.col("drawn") < F.create_map(*shares)[F.col("lang")])
              .select("lang", "drawn", F.substring("text", 1, EXCERPT_CHARACTERS).alias("excerpt")).distinct()
              .groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct("drawn", "excerpt"))), 1,
                                           SAMPLE_DOCUMENTS).excerpt.alias("excerpts")))
    return {r.lang: "\n".join(r.excerpts).lower().encode()[-DICTIONARY_BYTES:] for r in sample.orderBy("lang").collect()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted`` (columns of these names are replaced).

    ``score`` runs from 0 to 1: how much smaller the best language makes the whole text than the
    second. Texts that are null or have no letter are ``und`` with score 0. ``accepted`` is false
    for them and where the score is below ``LEAST_MARGIN``. A tie goes to the first name. All
    rows and other columns stay. Without ``dictionaries`` all texts are ``und``.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    if not dictionaries:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    names = sorted(dictionaries)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    lettered = docs.withColumn("lettered_", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [_encoder(dictionaries[x]) for x in names]
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column(text_col)):
                part = batch.slice(first, len(texts))
                first += len(texts)
                has_letters = part.column("lettered_").to_numpy(zero_copy_only=False)
                sizes = np.array([_sizes(encoders, t.as_buffer()) if known else [1] * len(names)
                                  for t, known in zip(pc.utf8_lower(texts), has_letters)], dtype=np.float64)
                best = sizes.argmin(axis=1)
                least = sizes[np.arange(len(sizes)), best]
                sizes[np.arange(len(sizes)), best] = np.inf
                second = sizes.min(axis=1) if len(names) > 1 else np.full(len(sizes), np.inf)
                score = np.where(has_letters, 1 - least / second, 0)
                lang = [names[k] if known else UNDETERMINED for k, known in zip(best, has_letters)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(lang), pa.array(score), pa.array(score >= LEAST_MARGIN)],
                    [*part.schema.names[:-1], "lang_pred", "score", "accepted"])

    return lettered.mapInArrow(identify, f"{schema}, lang_pred string, score double, accepted boolean")


def _encoder(content: bytes) -> zstandard.ZstdCompressor:
    sample = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    sample.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=sample, write_content_size=False, write_dict_id=False)


def _sizes(encoders: list[zstandard.ZstdCompressor], text: pa.Buffer) -> list[int]:
    text = memoryview(text)
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    return [sum(len(e.compress(c)) for c in chunks) for e in encoders]
