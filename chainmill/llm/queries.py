"""Corpus operators with their production settings, exposed as functions of (spark, data_dir).

``data_dir`` contains the ``documents``, ``labels`` and ``embeddings`` tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmill import scratch
from chainmill.files import escape_glob
from chainmill.llm import language, mixing, packing, quality, repeats
from chainmill.llm.jobs import normalize_whitespace, text_or_empty
from chainmill.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from chainmill.llm.token_counts import TokenCountCache, count_tokens
from chainmill.llm.vector_duplicates import cluster_duplicate_vectors
from chainmill.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.5
REPEAT_WORDS = 20
# Weight by the square root of source size to upsample small sources without excessive repetition.
SOURCE_WEIGHTS = mixing.temperature_weights(0.5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and add a CRC32 checksum of each piece's token ids."""
    pieces = packing.pack_documents(
        docs, Vocabulary.load(TOKENIZER_FILE), end_id=END_ID, capacity=SEQUENCE_TOKENS
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length.

    Without ``cache_dir``, the cache starts empty and lasts only until the program exits.
    """
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    cache = TokenCountCache(spark, cache_dir or scratch.new_folder(spark), vocabulary)
    counts = count_tokens(read_table(spark, data_dir, "documents"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of five-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    model = language.train_language_filter(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, with a ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.co_train(docs, read_table(spark, data_dir, "labels"))
    scores = quality.score_quality(docs, model)
    return scores.withColumn("kept", F.col("score") >= QUALITY_THRESHOLD)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and cluster near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    return cluster_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning per-document removed word counts and retained text hashes."""
    deduplicated = repeats.deduplicate_passages(
        read_table(spark, data_dir, "documents"), REPEAT_WORDS
    )
    digest = F.sha2(normalize_whitespace(text_or_empty("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of about the same size, resampled to the target source weights."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, SOURCE_WEIGHTS, copy_col="copy", position_col="position"
    )
