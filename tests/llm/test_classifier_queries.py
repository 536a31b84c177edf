"""Shared tests for the quality, toxicity and language queries."""

import re

import pandas as pd
import pytest

from farewright.llm import quality, toxicity
from farewright.llm.queries import document_languages, quality_scores, toxicity_scores

LANGUAGES = ("de", "en", "es", "fr")


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "least_recall"),
    [
        (quality_scores, "labels", "quality", "predicted", {0: 0.95, 1: 0.99}),
        (toxicity_scores, "labels", "toxic", "predicted", {0: 0.99, 1: 0.9}),
        (
            document_languages,
            "documents",
            "lang",
            "lang_pred",
            dict.fromkeys(LANGUAGES, 0.98),
        ),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_recall_meets_per_class_minimum(
    spark, large_dir, query, table, truth, guess, least_recall
):
    held_out_pdf = query(spark, large_dir).where("held_out").toPandas()
    labelled_pdf = held_out_pdf.merge(
        pd.read_parquet(f"{large_dir}/{table}.parquet"), on="doc_id"
    )
    recall = (
        (labelled_pdf[truth] == labelled_pdf[guess]).groupby(labelled_pdf[truth]).mean()
    )
    assert all(
        recall[label] >= min_recall for label, min_recall in least_recall.items()
    ), recall
