"""Cached token counting, so that the same tokenizer never encodes the same content twice."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill.files import Files, escape_glob
from chainmill.llm import arrays
from chainmill.llm.jobs import (
    Batches,
    map_batches,
    save,
    normalize_whitespace,
    text_or_empty,
)
from chainmill.llm.vocabulary import Vocabulary
from chainmill.operators.skew import lookup_join

ENCODING_BYTES = 8 * 2**20

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """A Parquet table of token counts keyed by content digest and partitioned by tokenizer version.

    The cache is append-only. Entries are valid regardless of which run wrote them, so an
    interrupted or retried run can at worst leave duplicates. Only one job should write at a time.
    """

    def __init__(self, spark: SparkSession, root: str, vocabulary: Vocabulary):
        self._spark = spark
        self._folder = f"{root}/tokenizer={vocabulary.version}"
        self.vocabulary = vocabulary

    def digest(self, text: Column) -> Column:
        """Return a text's cache key, normalizing whitespace only if the tokenizer ignores it."""
        content = (
            normalize_whitespace(text) if self.vocabulary.ignores_spacing else text
        )
        return F.unhex(F.sha2(content, 256))

    def entries(self) -> DataFrame:
        if not Files(self._spark, self._folder).exists(self._folder):
            return self._spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(escape_glob(self._folder))

    def add(self, texts: DataFrame) -> None:
        """Tokenize the ``text`` column and append the token counts to the cache."""
        vocabulary = self.vocabulary

        def count_batch_tokens(batches: Batches) -> Batches:
            for chunk in arrays.iter_text_chunks(batches, ENCODING_BYTES):
                _, offsets = vocabulary.encode(chunk["text"])
                yield pa.record_batch(
                    {"digest": chunk["digest"], "n_tokens": np.diff(offsets)}
                )

        keyed = texts.select(self.digest(F.col("text")).alias("digest"), "text")
        counts = map_batches(keyed, count_batch_tokens, _CACHE_SCHEMA).hint(
            "rebalance", "digest"
        )
        counts.write.mode("append").parquet(self._folder)


def count_tokens(
    docs: DataFrame,
    cache: TokenCountCache,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each input row.

    Only digests are joined against the cache. For each cache miss, one representative row is
    tokenized and cached, once even if the entire row is duplicated. With few misses no other text
    is shuffled, and with no misses the text is read only once.

    Null text is treated as empty. Ids are passed through, so they may be null or duplicated.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    # Include the id in the hash used as the join key, so heavily duplicated text causes no skew.
    rows = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).withColumn("row_hash", F.xxhash64("id", "text"))
    digests = save(
        rows.select(
            "id",
            "row_hash",
            F.octet_length("text").cast("long").alias("n_bytes"),
            cache.digest(F.col("text")).alias("digest"),
        )
    ).rows
    cache_misses = save(
        digests.groupBy("digest", "row_hash")
        .agg(F.expr("count(*) > 1 AS is_repeated"))
        .groupBy("digest")
        .agg(F.expr("min(struct(is_repeated, row_hash)) AS chosen"))
        .join(cache.entries(), "digest", "left_anti")
        .select("chosen.*")
    )
    for (is_repeated,) in cache_misses.rows.select("is_repeated").distinct().collect():
        representatives = cache_misses.rows.filter(F.col("is_repeated") == is_repeated)
        texts = rows.join(representatives, "row_hash", "left_semi").select("text")
        cache.add(texts.distinct() if is_repeated else texts)
    cache_misses.discard()
    counts = cache.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return lookup_join(digests, counts, ["digest"]).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens"
    )
