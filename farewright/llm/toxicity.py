"""Toxicity scoring with a weighted finite-state clause grammar.

``clause_grammar`` weights each hostile word by its context. The rest is learned from labels:
additional slurs in any language, each word's severity, and a length correction for chance matches
in long texts. A text's log-odds of being toxic are the sum of its matched clause scores minus that
correction.

Scoring is a single pass over full texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.llm.clause_grammar import CUE_WORDS, Symbol, match_clause
from farewright.llm.common.samples import labelled_sample
from farewright.llm.common.tasks import apply_text_udf, split_batches, ship_package
from farewright.llm.common.words import group_by_text, lengths_to_offsets, tokenize
from farewright.sources.workspace import ScratchSpace

# Without labels, a short text with one targeted insult or two untargeted ones scores about 0.5.
PRIOR_SEVERITY = 1.5
PRIOR_BIAS = -3.0
PRIOR_LENGTH_WEIGHT = -0.2

# A word is learned as a slur if most texts with it are toxic, across this many length buckets.
# Near-duplicates have similar lengths, so words from one heavily duplicated text do not qualify.
MIN_LENGTH_BUCKETS = 3

_CLAUSE_END_PATTERN = r"[.!?;\n。！？]"
_QUOTATION_MARK_PATTERN = '["“”„«»]'
_MATCHES_SCHEMA = "struct<words long, terms array<long>, weights array<double>>"
_FITTING_STEPS = 600


@dataclass(frozen=True)
class Lexicon:
    """Distinct lowercase words and their grammar symbols."""

    words: tuple[str, ...]
    symbols: tuple[Symbol, ...]

    @classmethod
    def with_slurs(cls, slurs: list[str]) -> Lexicon:
        """Build a lexicon from the cue words and ``slurs``. Cue words take precedence."""
        cues = {
            word: symbol
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        entries = dict.fromkeys(slurs, Symbol.SLUR) | cues
        return cls(tuple(entries), tuple(entries.values()))

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, hostile terms, and term weights summed over clauses."""
        tokens = tokenize(pc.utf8_lower(texts))
        term_ids = (
            pc.index_in(tokens.vocabulary, pa.array(self.words))
            .fill_null(-1)
            .to_numpy()
        )
        vocab_symbols = np.array([*self.symbols, Symbol.WORD], np.int8)[term_ids]
        vocab_symbols[_contains(tokens.vocabulary, _QUOTATION_MARK_PATTERN)] = (
            Symbol.QUOTE
        )
        symbols = vocab_symbols[tokens.entry]

        # A punctuation token belongs to the next clause, as it may contain its opening quote.
        starts_clause = _contains(tokens.vocabulary, _CLAUSE_END_PATTERN)[tokens.entry]
        closes_quote = _contains(
            tokens.vocabulary, _QUOTATION_MARK_PATTERN + r"\S*\s+$"
        )[tokens.entry]
        symbols[starts_clause & closes_quote] = Symbol.WORD
        bounds = np.union1d(
            np.flatnonzero(starts_clause), lengths_to_offsets(tokens.count_per_text())
        )

        hostile_idx = np.flatnonzero(
            (symbols == Symbol.SLUR) | (symbols == Symbol.VIOLENCE)
        )
        weights = np.zeros(len(symbols))
        for clause_idx in np.unique(np.searchsorted(bounds, hostile_idx, "right")):
            clause_span = slice(bounds[clause_idx - 1], bounds[clause_idx])
            weights[clause_span] = match_clause(symbols[clause_span].tolist())

        pair_keys = (
            tokens.text[hostile_idx] * len(self.words)
            + term_ids[tokens.entry[hostile_idx]]
        )
        unique_keys, inverse = np.unique(pair_keys, return_inverse=True)
        text_idx, term_idx = np.divmod(unique_keys, len(self.words))
        totals = np.bincount(inverse, weights[hostile_idx]).astype(float)
        lists = (
            group_by_text(pa.array(values), text_idx, len(texts))
            for values in (term_idx, totals)
        )
        word_counts = np.bincount(tokens.text[tokens.is_word], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(word_counts), *lists], ["words", "terms", "weights"]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its coefficients: per-word severities, then the bias and the length weight."""

    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _MatchFeatures(self.lexicon.match(texts)).probabilities(self.coefficients)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 40_000,
    max_slurs: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the ``toxic`` labels of at most ``sample_rows`` untruncated documents.

    At most ``max_slurs`` words are added to the lexicon. Both limits also bound the data collected
    to the driver: the terms matched in each sampled text. With no labels, the model falls back to
    the default English grammar.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample_df = scratch.store(
            labelled_sample(docs, labels, "toxic", sample_rows), "sample"
        )
        lexicon = Lexicon.with_slurs(_select_discriminative_words(sample_df, max_slurs))
        matches = apply_text_udf(sample_df, lexicon.match, _MATCHES_SCHEMA).alias(
            "matches"
        )
        train_table = (
            sample_df.select("doc_id", "label", matches).toArrow().sort_by("doc_id")
        )
    prior = np.array(
        [PRIOR_SEVERITY] * len(lexicon.words) + [PRIOR_BIAS, PRIOR_LENGTH_WEIGHT]
    )
    features = _MatchFeatures(train_table["matches"].combine_chunks())
    return ToxicityModel(lexicon, features.fit(train_table["label"].to_numpy(), prior))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. It is 0 if no clause matches, as in null or empty text.

    The score depends only on the text, so duplicate rows and null ids need no special handling.
    """
    return docs.withColumn("toxicity", apply_text_udf(docs, model.scores, "double"))


def _contains(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


class _MatchFeatures:
    """Lexicon matches for a batch of texts, as sparse logistic regression features."""

    def __init__(self, matches: pa.StructArray) -> None:
        self._text = pc.list_parent_indices(matches.field("terms")).to_numpy()
        self._term = matches.field("terms").flatten().to_numpy()
        weights = matches.field("weights").flatten().to_numpy()
        # Scale sublinearly: a repeated word adds little signal after its first few occurrences.
        self._weight = np.minimum(weights, np.sqrt(2 * weights))
        self._length = np.log1p(matches.field("words").to_numpy() / 100)
        self._is_matched = self._per_text(weights) > 0

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text, values, len(self._length))

    def probabilities(self, coefficients: np.ndarray) -> np.ndarray:
        match_scores = self._per_text(self._weight * coefficients[self._term])
        log_odds = match_scores + coefficients[-2] + coefficients[-1] * self._length
        return self._is_matched * (1 + np.tanh(log_odds / 2)) / 2

    def fit(self, labels: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Fit MAP coefficients under a unit-variance normal prior, with non-negative severities."""
        coefficients = prior.copy()
        grad_sq_sum = np.full(len(prior), 1e-9)
        for _ in range(_FITTING_STEPS):
            error = (self.probabilities(coefficients) - labels) * self._is_matched
            term_grad = np.bincount(
                self._term, self._weight * error[self._text], len(prior) - 2
            )
            gradient = np.append(term_grad, [error.sum(), error @ self._length])
            gradient += coefficients - prior
            grad_sq_sum += gradient**2
            coefficients -= gradient / np.sqrt(grad_sq_sum)
            coefficients[:-2] = coefficients[:-2].clip(min=0)
        return coefficients


def _select_discriminative_words(sample_df: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` words that occur in many toxic texts of the sample and few others."""
    ship_package(sample_df.sparkSession)
    num_toxic = F.col("toxic")
    num_texts = F.col("texts")
    num_buckets = F.bit_count("lengths")
    # A word's toxic rate must be closer to 1 than to the sample's base rate.
    (base_rate,) = sample_df.agg(F.avg("label")).first()
    min_toxic_rate = (1 + (base_rate or 0)) / 2
    words_df = (
        sample_df.mapInArrow(
            _count_words, "word string, texts long, toxic double, lengths long"
        )
        .groupBy("word")
        .agg(
            F.sum(num_texts).alias("texts"),
            F.sum(num_toxic).alias("toxic"),
            F.bit_or("lengths").alias("lengths"),
        )
        .filter(
            (num_buckets >= MIN_LENGTH_BUCKETS)
            & (num_toxic / (num_texts + 1) > min_toxic_rate)
        )
    )
    return [
        row.word
        for row in words_df.orderBy(num_buckets.desc(), "word").limit(limit).collect()
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's text count, toxic text count and toxic length-bucket bitmask per batch."""
    for batch in split_batches(batches):
        words = tokenize(pc.utf8_lower(batch["text"])).words()
        pair_keys = np.unique(words.entry * np.int64(len(batch)) + words.text)
        vocab_idx, text_idx = np.divmod(pair_keys, len(batch))
        word_ids, offsets, counts = np.unique(
            vocab_idx, return_index=True, return_counts=True
        )
        labels = batch["label"].to_numpy()
        length_bucket = (8 * np.log2(1 + words.count_per_text())).astype(np.int64) % 63
        length_bit = (labels > 0).astype(np.int64) << length_bucket
        yield pa.record_batch(
            {
                "word": words.vocabulary.take(word_ids),
                "texts": counts,
                "toxic": np.add.reduceat(labels[text_idx], offsets),
                "lengths": np.bitwise_or.reduceat(length_bit[text_idx], offsets),
            }
        )
