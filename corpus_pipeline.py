"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. See each operator's documentation for how it handles
nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewright.llm import queries
from farewright.llm.common.columns import unique_column_name
from farewright.llm.quality import with_quality
from farewright.llm.secret_scan import redact_secrets
from farewright.llm.simhash import drop_near_duplicates
from farewright.sources.tables import read_table
from farewright.sources.workspace import ScratchSpace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and empty documents with a classifier fitted on the labels in ``sf_dir``."""
    score_col = unique_column_name(docs, "quality")
    scored_df = with_quality(
        docs, queries.train_quality_model(spark, sf_dir), score_col
    )
    return scored_df.filter(F.col(score_col) >= queries.SCORE_THRESHOLD).drop(score_col)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest document id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Duplicated rows keep their id."""
    return queries.fit_training_mix(docs).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Convert each row into token id sequences with power-of-two lengths."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences.

    Each stage's output is checkpointed to shared storage, so losing an executor only reruns its
    in-flight tasks. Each checkpoint is deleted once the next one has been written.
    """
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        scratch.keep_only(docs)
    return docs
