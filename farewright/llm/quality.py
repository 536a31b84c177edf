"""Quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Each text is converted to a TF-IDF vector of hashed terms and projected onto the leading singular
vectors of the labelled texts (truncated SVD). The labelled vectors are broadcast. Each document is
compared with all of them by exact cosine similarity, computed in blocks, and scored by a
similarity-weighted vote of its nearest neighbours.

Scoring takes a single pass over the full texts and requires no shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farewright.llm.common.samples import labelled_sample
from farewright.llm.common.tasks import apply_text_udf
from farewright.llm.common.words import hash_strings, tokenize

# Each token (word or punctuation) produces three terms: its hashed spelling, its shape (case and
# length), and its context, or "rhythm" (which of the previous two tokens are words or equal it).
NUM_SPELLING_TERMS = 1024
NUM_SHAPE_LENGTHS = 12
NUM_SHAPE_TERMS = 4 * NUM_SHAPE_LENGTHS
NUM_RHYTHM_TERMS = 16
NUM_TERMS = NUM_SPELLING_TERMS + NUM_SHAPE_TERMS + NUM_RHYTHM_TERMS

_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the latent projection, unit training vectors (``voters``) and their labels."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return L2-normalized latent vectors. A text without tokens maps to the zero vector."""
        return _normalize_rows(term_frequencies(texts) @ self.projection)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the similarity-weighted share of positive labels among each text's neighbours."""
        if not len(self.voters):
            return pa.array(np.full(len(texts), 0.5))
        blocks = np.array_split(self.embed(texts), len(texts) // _BLOCK_ROWS + 1)
        return pa.array(np.concatenate([self._vote(block) for block in blocks]))

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.voters.T
        k = min(self.neighbours, len(self.voters))
        thresholds = (
            np.partition(similarities, -k, axis=1)[:, [-k]] - _TIE_TOLERANCE
        ).clip(min=0)
        text_idx, neighbour_idx = np.nonzero(similarities > thresholds)
        weights = similarities[text_idx, neighbour_idx]
        positive_weight = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        return positive_weight / np.bincount(text_idx, weights, len(vectors)).clip(
            min=_TIE_TOLERANCE
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_192,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on the full text of up to ``sample_rows`` documents with a ``quality`` label.

    The sample size bounds the data collected to the driver (``NUM_TERMS`` values per document) and
    the later broadcast (``dimensions`` values per document and per term, 3.6 MB by default).
    """
    if min(sample_rows, dimensions, neighbours) < 1:
        raise ValueError("sample_rows, dimensions and neighbours must be at least 1")
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    compressed_terms = apply_text_udf(
        sample, _compressed_term_frequencies, "binary"
    ).alias("terms")
    rows = sorted(sample.select("doc_id", "label", compressed_terms).collect())

    def iter_blocks() -> Iterator[np.ndarray]:
        for start in range(0, max(len(rows), 1), _BLOCK_ROWS):
            terms = b"".join(
                zlib.decompress(row.terms) for row in rows[start:][:_BLOCK_ROWS]
            )
            yield np.frombuffer(terms, np.float32).reshape(-1, NUM_TERMS)

    doc_frequencies = sum(np.count_nonzero(block, axis=0) for block in iter_blocks())
    idf = 1 + np.log((1 + len(rows)) / (1 + doc_frequencies))
    tfidf_blocks = (_normalize_rows(block * idf) for block in iter_blocks())
    _, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tfidf_blocks))
    projection = idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(rows))]
    train_vectors = np.vstack(
        [_normalize_rows(block @ projection) for block in iter_blocks()]
    )
    return QualityModel(
        projection, train_vectors, np.array([row.label for row in rows]), neighbours
    )


def with_quality(
    docs: DataFrame, model: QualityModel, column: str = "quality"
) -> DataFrame:
    """Add a quality score from 0 to 1; higher is better.

    Training examples tied with the k-th neighbour are included in the vote. Null or empty texts
    score 0, as do texts with no positive similarity to any training example. A model without
    training examples scores every text 0.5. The score depends only on the text, so duplicate rows
    and null ids need no special handling.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        column,
        apply_text_udf(
            docs, lambda texts: broadcast_model.value.scores(texts), "double"
        ),
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the term counts, with one row per text."""
    tokens = tokenize(texts)
    vocabulary = tokens.vocabulary
    vocab_idx = tokens.entry
    spelling = (hash_strings(vocabulary) % NUM_SPELLING_TERMS).astype(np.int64)
    case_checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case = np.select(
        [np.asarray(check(vocabulary)) for check in case_checks], [1, 2, 3]
    )
    shape = (
        case * NUM_SHAPE_LENGTHS
        + pc.utf8_length(vocabulary).to_numpy().clip(max=NUM_SHAPE_LENGTHS)
        - 1
    )

    context = np.zeros(len(vocab_idx), np.int8)
    for lag in (1, 2):
        in_same_text = tokens.text[lag:] == tokens.text[:-lag]
        context *= 4
        context[lag:] += (in_same_text & tokens.is_word[:-lag]) * np.int8(2)
        context[lag:] += in_same_text & (vocab_idx[lag:] == vocab_idx[:-lag])

    row_offsets = tokens.text * NUM_TERMS
    terms = (
        spelling[vocab_idx] + NUM_SHAPE_TERMS + NUM_RHYTHM_TERMS,
        shape[vocab_idx] + NUM_RHYTHM_TERMS,
        context,
    )
    counts = sum(
        np.bincount(row_offsets + term, minlength=len(texts) * NUM_TERMS)
        for term in terms
    )
    return np.sqrt(counts.reshape(-1, NUM_TERMS), dtype=np.float32)


def _compressed_term_frequencies(texts: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.compress(row, 1) for row in term_frequencies(texts)], pa.binary()
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=_TIE_TOLERANCE
    )
