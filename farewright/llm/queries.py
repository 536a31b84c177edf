"""Queries that run the corpus operators on a data directory with production settings.

A data directory contains the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). Classifiers exclude a fixed holdout set from training and flag it as ``held_out``, so
their accuracy can be evaluated from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.llm import (
    embedding_dedup,
    language_id,
    mixing,
    packing,
    quality,
    records,
    simhash,
    top_k,
    toxicity,
)
from farewright.llm.common.token_ids import TokenEncoder, ids_crc32
from farewright.sources.tables import read_table
from farewright.sources.workspace import resolve_output_folder

SCORE_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.93
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return fit_training_mix(read_table(spark, data_dir, "documents")).decisions()


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's near-duplicate embeddings by cosine similarity, keeping one of each."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_embedding_duplicates(vectors, MIN_COSINE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        toxicity.with_toxicity(docs, model), "toxicity", held_out
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into training sequences and return their metadata and token id checksums."""
    docs = read_table(spark, data_dir, "documents")
    return build_training_sequences(docs, tokenizer_dir).drop("token_ids")


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents' token ids as binary records, read them back and return their metadata."""
    folder = resolve_output_folder(spark, "token_records", output_dir)
    records.write_records(
        read_table(spark, data_dir, "documents"), folder, _load_encoder(tokenizer_dir)
    )
    index = records.read_index(spark, folder).select("shard", "offset", "start")
    return (
        records.read_records(spark, folder)
        .withColumn("ids_crc32", ids_crc32("token_ids", "n_tokens"))
        .join(index, ["shard", "offset"])
        .select("doc_id", "start", "n_tokens", "ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th embedding, quantized to 8-bit fixed point."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = simhash.find_simhash_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, holding out a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.with_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.size("language.spans").alias("n_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.with_quality(docs, train_quality_model(spark, data_dir))
    return _select_predictions(scored, "quality", _is_quality_holdout())


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def fit_training_mix(docs: DataFrame) -> mixing.Mix:
    """Fit a mix 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most 2 copies."""
    return mixing.fit_mix(
        docs, mixing.cyclic_weights((3, 1, 2)), total=1.5, max_copies=2
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into token id sequences. Each holds one chunk, so ``offset`` is always 0."""
    return packing.pack_documents(
        docs, _load_encoder(tokenizer_dir), SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        ids_crc32("token_ids", "length").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket_position",
        "token_ids",
    )


def _load_encoder(tokenizer_dir: str | None) -> TokenEncoder:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return TokenEncoder(os.path.join(folder, TOKENIZER_FILE), EOS_TOKEN_ID)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(5) == 0


def _select_predictions(
    scored: DataFrame, score_column: str, held_out: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col(score_column).alias("score"),
        (F.col(score_column) >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    )
