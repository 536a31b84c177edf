"""Word- and text-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, its prefixes and suffixes, and its language in a
lexicon. Learned transitions use neighbouring words to disambiguate words shared by several
languages, and forward-backward computes each word's marginal probabilities.

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences
built from runs of the documents' words. Inference is a single pass over whole texts with no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.llm.chain_crf import forward_backward
from farewright.llm.common.samples import balanced_sample, join_texts
from farewright.llm.common.tasks import apply_text_udf
from farewright.llm.common.words import (
    Tokens,
    code_points,
    hash_strings,
    group_by_text,
    lengths_to_offsets,
    tokenize,
    utf8_bytes,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
HASH_BITS = 17
LEXICON_MIN_TEXTS = 3
MAX_TRAINING_WORD_LENGTH = 64

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RUNS_PER_CHAIN = 3
_RUNS_PER_STEP = 96
_LEARNING_RATE = 0.25
_WORD_BATCH_SIZE = 2**14
_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start long, end long, lang string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification CRF: feature weights, transition weights and a lexicon."""

    languages: tuple[str, ...]
    lexicon: pa.Table
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened feature indices of lowercase words and the count per word."""
        wrapped = pc.binary_join_element_wise("<", words, ">", "")
        codes = code_points(utf8_bytes(wrapped)[0])
        lengths = pc.utf8_length(wrapped).to_numpy()
        offsets = lengths_to_offsets(lengths)
        remaining = np.repeat(offsets[1:], lengths) - np.arange(len(codes))
        at_start = np.repeat(lengths, lengths) == remaining

        table = np.full((len(codes), MAX_AFFIX_LENGTH + 2), -1, np.int32)
        padded = np.pad(codes, (0, MAX_AFFIX_LENGTH))
        hashes = np.zeros_like(codes)
        for size in range(1, MAX_AFFIX_LENGTH + 2):
            hashes = (
                hashes ^ hashes >> 15 ^ padded[size - 1 :][: len(codes)]
            ) * _HASH_MULTIPLIER
            is_feature = remaining >= size
            if size > MAX_NGRAM_LENGTH:
                is_feature &= at_start | (remaining == size)
            np.copyto(
                table[:, size],
                hashes >> 32 - HASH_BITS,
                casting="unsafe",
                where=is_feature,
            )

        lang_ids = self.lexicon["language"].take(
            pc.index_in(words, self.lexicon["word"])
        )
        table[offsets[:-1], 0] = (
            2**HASH_BITS + lang_ids.fill_null(len(self.languages)).to_numpy()
        )
        indices = np.flatnonzero(table >= 0)
        return table.ravel()[indices], np.diff(
            np.searchsorted(indices, offsets * table.shape[1])
        )

    def emissions(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each word's emission score for each language."""
        starts = lengths_to_offsets(counts)[:-1]
        return np.column_stack(
            [np.add.reduceat(row[features], starts) for row in self.weights]
        )

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language, score and language spans of each text.

        The language with the highest probability summed over the text's words is chosen, and the
        score is its fraction of the total.
        """
        words = tokenize(pc.utf8_lower(texts)).words()
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probs, lengths = np.empty((0, len(self.languages))), words.count_per_text()
        if lengths.any():
            starts = range(0, len(words.vocabulary), _WORD_BATCH_SIZE)
            batches = (
                words.vocabulary.slice(start, _WORD_BATCH_SIZE) for start in starts
            )
            emissions = np.vstack(
                [self.emissions(*self.features(batch)) for batch in batches]
            )
            probs, _ = forward_backward(
                emissions[words.entry], lengths, self.transitions
            )

        totals = np.column_stack(
            [np.bincount(words.text, col, len(texts)) for col in probs.T]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        lang = names.take(
            np.where(has_letter, totals.argmax(axis=1), len(self.languages))
        )
        score = has_letter * totals.max(axis=1) / totals.sum(axis=1).clip(min=1e-9)
        fields = [
            lang,
            pa.array(score),
            _build_spans(words, probs.argmax(axis=1), names),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])


def fit_languages(
    docs: DataFrame, sample_rows: int = 8_000, words_per_row: int = 48, epochs: int = 3
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``sample_rows`` documents.

    The sample is balanced across languages as far as the data allows, and each document contributes
    ``words_per_row`` consecutive words from a random offset. Rows with a null ``lang`` or ``doc_id``
    or with no words are ignored. If no rows remain, the model labels every text as undetermined.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    doc_labels = labelled.groupBy("doc_id").agg(
        F.min(F.col("lang").cast("string")).alias("lang")
    )
    sample = join_texts(
        balanced_sample(doc_labels, "doc_id", "lang", sample_rows), labelled
    )
    excerpt = apply_text_udf(
        sample, lambda texts: _extract_excerpts(texts, words_per_row), "array<string>"
    )
    rows = (
        sample.select("doc_id", "lang", excerpt.alias("words"))
        .toArrow()
        .sort_by("doc_id")
    )
    return _train_crf(
        rows.filter(pc.greater(pc.list_value_length(rows["words"]), 0)), epochs
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column with ``lang``, a ``score`` from 0 to 1 and ``spans``.

    A span is a run of words in one language, with ``start`` and ``end`` code point offsets and
    ``lang``. Ties go to the language that sorts first. Null texts and texts without letters are
    labelled ``und`` with score 0. Only the text is read, so duplicate rows and null ids need no
    special handling.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "language",
        apply_text_udf(docs, lambda texts: model_bc.value.label(texts), _RESULT_SCHEMA),
    )


def _build_spans(words: Tokens, labels: np.ndarray, names: pa.Array) -> pa.Array:
    key = words.text * len(names) + labels
    first = np.flatnonzero(np.diff(key, prepend=-1))
    last = np.flatnonzero(np.diff(key, append=-1))
    fields = [
        pa.array(words.start[first]),
        pa.array(words.end[last]),
        names.take(labels[first]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return group_by_text(spans, words.text[first], words.texts)


def _extract_excerpts(texts: pa.Array, max_words: int) -> pa.Array:
    words = tokenize(pc.utf8_lower(texts)).words()
    lengths = words.count_per_text()
    starts = (hash_strings(texts) >> 1).astype(np.int64) % np.maximum(
        lengths - max_words + 1, 1
    )
    positions = (
        np.arange(len(words.text))
        - (lengths_to_offsets(lengths)[:-1] + starts)[words.text]
    )
    in_excerpt = (positions >= 0) & (positions < max_words)
    excerpt_words = words.vocabulary.take(words.entry[in_excerpt])
    truncated = pc.utf8_slice_codeunits(excerpt_words, 0, MAX_TRAINING_WORD_LENGTH)
    return group_by_text(truncated, words.text[in_excerpt], len(texts))


def _build_lexicon(excerpts: pa.ChunkedArray, labels: np.ndarray) -> pa.Table:
    """Map each word found in at least ``LEXICON_MIN_TEXTS`` texts to its most common language."""
    word_labels: dict[str, list[int]] = defaultdict(list)
    for excerpt, label in zip(excerpts, labels.tolist(), strict=True):
        for word in dict.fromkeys(excerpt.as_py()):
            word_labels[word].append(label)
    common = {
        word: langs
        for word, langs in word_labels.items()
        if len(langs) >= LEXICON_MIN_TEXTS
    }
    languages = [Counter(langs).most_common(1)[0][0] for langs in common.values()]
    columns = pa.array(list(common), pa.string()), pa.array(languages, pa.int32())
    return pa.table(list(columns), ["word", "language"])


def _iter_code_switched_batches(
    offsets: np.ndarray, epochs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield minibatches of code-switched sequences as (word positions, sequence lengths)."""
    rng = np.random.default_rng(draws.SEED)
    for _ in range(epochs):
        bounds = np.union1d(offsets, rng.integers(offsets[:-1], offsets[1:]))
        order = rng.permutation(len(bounds) - 1)
        for start in range(0, len(order), _RUNS_PER_STEP):
            runs = [
                np.arange(bounds[i], bounds[i + 1])
                for i in order[start:][:_RUNS_PER_STEP]
            ]
            seq_starts = np.arange(0, len(runs), _RUNS_PER_CHAIN)
            yield np.concatenate(runs), np.add.reduceat(
                list(map(len, runs)), seq_starts
            )


def _train_crf(rows: pa.Table, epochs: int) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    languages = tuple(sorted(set(rows["lang"].to_pylist()))) or (UNDETERMINED,)
    n_langs = len(languages)
    lengths = pc.list_value_length(rows["words"]).to_numpy()
    text_labels = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    words = pc.list_flatten(rows["words"]).combine_chunks()
    labels = np.repeat(text_labels, lengths)
    weights = np.zeros((n_langs, 2**HASH_BITS + n_langs + 1), np.float32)
    transitions = np.eye(n_langs)
    model = LanguageModel(
        languages, _build_lexicon(rows["words"], text_labels), weights, transitions
    )

    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    for positions, seq_lens in _iter_code_switched_batches(
        lengths_to_offsets(lengths), epochs
    ):
        features, counts = model.features(words.take(positions))
        marginals, pair_counts = forward_backward(
            model.emissions(features, counts), seq_lens, transitions
        )

        # Gradients are expected counts minus observed counts.
        targets = labels[positions]
        marginals[np.arange(len(targets)), targets] -= 1
        non_initial = np.setdiff1d(
            np.arange(len(targets)), lengths_to_offsets(seq_lens)
        )
        np.subtract.at(pair_counts, (targets[non_initial - 1], targets[non_initial]), 1)
        active, inverse = np.unique(features, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, np.repeat(col, counts)) for col in marginals.T]
        )

        weight_grad_sq[:, active] += gradient**2
        weights[:, active] -= (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active])
        )
        transition_grad_sq += pair_counts**2
        transitions -= _LEARNING_RATE * pair_counts / np.sqrt(transition_grad_sq)
    return model
