"""Deterministic, size-bounded samples for fitting classifiers and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.llm.common.columns import sanitize_text
from farewright.operators.joins import lookup_join
from farewright.operators.ordering import top_n_per_group
from farewright.sources.workspace import materialize


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows whose unique ``key`` hashes lowest, regardless of partitioning."""
    return _sample_by_estimated_rank(df, key, F.lit(df.count()), size)


def balanced_sample(df: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """Like :func:`bounded_sample`, but sample about equally from each sufficiently large group."""
    counted_df = lookup_join(
        df, materialize(df.groupBy(group).count(), "group-sizes"), [group]
    )
    return _sample_by_estimated_rank(counted_df, key, F.col("count"), size).select(
        *df.columns
    )


def _sample_by_estimated_rank(
    df: DataFrame, key: str, row_count: Column, size: int
) -> DataFrame:
    """Sample by each row's estimated hash rank among ``row_count`` rows, avoiding a full sort."""
    estimated_rank = draws.uniform("sample", key) * row_count
    return (
        df.filter(estimated_rank < 2 * size + 100)
        .orderBy(estimated_rank, key)
        .limit(size)
    )


def join_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a broadcastable sample of distinct ``doc_id`` values.

    If several documents share an id, return one row with the lexicographically smallest text.
    """
    joined_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    return top_n_per_group(joined_df, ["doc_id"], ["text"], 1, "_copy").drop("_copy")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` for up to ``size`` labelled documents.

    Null labels are dropped, and multiple labels for the same document are averaged.
    """
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg((F.col(label_col).cast("double") > 0).cast("double")).alias("label"))
    )
    return join_texts(bounded_sample(doc_labels, "doc_id", size), docs)
