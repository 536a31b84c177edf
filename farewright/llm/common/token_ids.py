"""Encode text as packed binary token ids using a ``tokenizers`` tokenizer file.

Ids are stored as little-endian uint16 if the vocabulary fits, and as uint32 otherwise.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

MAX_CACHE_BYTES = 48 * 2**20

_WORDS_PER_CALL = 128
_DIGEST_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACING_PROBE = (
    " It's 42.\tA\x0bb\x0cc\r\n\n e\u0301 \u0301 -  - 'll ΟΔΟΣ 東京 New York "
)

# A "plain" word consists of Latin, Greek or Cyrillic letters and optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = ".,;:!?#$%&*)"


def unpack_ids(packed: bytes, count: int) -> np.ndarray:
    """Unpack ``count`` token ids from a binary value. ``count`` must be at least 1."""
    return np.frombuffer(packed, f"<u{len(packed) // count}")


def ids_crc32(packed_col: str, count_col: str) -> Column:
    """Return the unsigned CRC-32 of packed token ids, computed over little-endian uint32s."""

    def compute_crc32(values, counts):
        rows = zip(
            values.to_numpy(zero_copy_only=False), counts.to_numpy(), strict=True
        )
        return pa.array(
            [zlib.crc32(unpack_ids(*row).astype("<u4")) for row in rows], pa.int64()
        )

    return F.arrow_udf(compute_crc32, "long")(packed_col, count_col)


def _digests(words: pa.Array) -> np.ndarray:
    """Hash each word from its byte length and its first, middle and last eight bytes."""
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0]
    content = joined.as_buffer().to_pybytes() + bytes(8)
    windows = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    starts = np.cumsum(sizes) - sizes
    last_offset = np.maximum(sizes - 8, 0)
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    digests = sizes.astype(np.uint64)
    for offsets in (starts, starts + last_offset // 2, starts + last_offset):
        digests = (
            digests ^ digests >> 32 ^ windows[offsets] << excess_bits
        ) * _DIGEST_MULTIPLIER
    return digests


class _TokenCache:
    """Cache of packed token ids by word. Lookups search by digest, then compare the full word."""

    def __init__(self) -> None:
        # The empty word is a sentinel with no ids. It sorts last, keeping every search in bounds.
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._digests = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        """Size of the cache in bytes."""
        return sum(
            array.nbytes
            for array in (self._words, self._ids, self._digests, self._rows)
        )

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed token ids for distinct words, calling ``encode`` only on cache misses."""
        digests = _digests(words)
        order = np.argsort(digests)
        positions = np.searchsorted(self._digests, digests[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = words.filter(is_miss)
            ranks = np.flatnonzero(is_miss[order])
            rows[is_miss] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._digests = np.insert(
                self._digests, positions[ranks], digests[order[ranks]]
            )
            self._rows = np.insert(self._rows, positions[ranks], rows[order[ranks]])
        return self._ids.take(rows)


class TokenEncoder:
    """Encodes texts without adding special tokens and appends ``end_id`` to each.

    The encoder holds the tokenizer file's contents, so executors do not need the file. Two fast
    paths produce the same ids several times faster, each enabled only if a probe of the tokenizer
    shows it is safe: distinct words are encoded once and cached, and plain words are passed
    directly to the tokenizer's model in batches. Broadcast the encoder to reuse its cache across
    tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._known = _TokenCache()

    @cached_property
    def id_type(self) -> np.dtype:
        """The dtype used to store token ids."""
        max_id = max(self._end_id, *self._tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must be non-null."""
        if self._drops_white_space:
            words = pc.ascii_split_whitespace(texts)
            encoded = words.values.dictionary_encode()
            per_word = self._word_ids(encoded.dictionary).take(encoded.indices)
            per_text = pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, per_word), b""
            )
            packed = per_text.to_numpy(zero_copy_only=False)
        else:
            packed = (self._ids(text).tobytes() for text in texts.to_pylist())
        end_bytes = np.array(self._end_id, self.id_type).tobytes()
        return [ids + end_bytes for ids in packed]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _SPACING_PROBE.split()]
        )
        return np.array_equal(per_word_ids, self._ids(_SPACING_PROBE))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return packed ids per word, caching a plain word's stem and punctuation separately."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = self._after_letters(words)
        word_len, stem_len, suffix_len = (
            pc.binary_length(part).to_numpy() for part in (words, stems, suffixes)
        )
        is_split = pa.array((suffix_len > 0) & (stem_len + suffix_len == word_len))
        parts = [pc.if_else(is_split, stems, words), suffixes.filter(is_split)]
        ids = self._recall(pa.concat_arrays(parts))
        stem_ids = ids[: len(words)]
        suffix_ids = ids[len(words) :]
        joined = pc.binary_join_element_wise(stem_ids.filter(is_split), suffix_ids, b"")
        return pc.replace_with_mask(stem_ids, is_split, joined)

    def _after_letters(self, words: pa.Array) -> pa.Array:
        return pc.utf8_ltrim(words, "".join(map(chr, self._plain_spelling)))

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._known = _TokenCache()
        encoded = words.dictionary_encode()
        return self._known.recall(encoded.dictionary, self._new_ids).take(
            encoded.indices
        )

    def _new_ids(self, words: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.equal(self._after_letters(words), ""), pc.not_equal(words, "")
        )
        not_plain = pc.invert(is_plain)
        fallback_ids = [
            self._ids(word).tobytes() for word in words.filter(not_plain).to_pylist()
        ]
        ids = pa.nulls(len(words), pa.binary())
        ids = pc.replace_with_mask(ids, not_plain, pa.array(fallback_ids, pa.binary()))
        return pc.replace_with_mask(
            ids, is_plain, self._model_ids(words.filter(is_plain))
        )

    def _model_ids(self, words: pa.Array) -> pa.Array:
        """Return packed ids for plain words without punctuation, calling the model directly."""
        bounds = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        batches = pc.binary_join(
            pa.ListArray.from_arrays(bounds, words), " "
        ).to_pylist()
        normalized = [text.translate(self._plain_spelling) for text in batches]
        if self._ends_word.any():
            raw_ids = []
            for text in normalized:
                raw_ids += self._bare_model.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            ids = np.array(raw_ids, self.id_type)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            # A word whose last letter is out of vocabulary gets no end-of-word token.
            if len(word_ends) == len(words):
                offsets = (np.append(0, word_ends) * ids.itemsize).astype(np.int32)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                return pa.Array.from_buffers(pa.binary(), len(words), buffers)
        tokenize = self._tokenizer.model.tokenize
        tokens = (
            tokenize(word.translate(self._plain_spelling)) for word in words.to_pylist()
        )
        packed = (
            np.array([token.id for token in word], self.id_type).tobytes()
            for word in tokens
        )
        return pa.array(packed, pa.binary())

    @cached_property
    def _bare_model(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Mask of the token ids that have the model's end-of-word suffix, if it defines one."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix and not set(suffix) <= set("".join(self._plain_spelling.values())):
            mask[
                [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
            ] = True
        return mask

    @cached_property
    def _plain_spelling(self) -> dict[int, str]:
        """Translation table from plain letters to model input; empty if it cannot be predicted."""
        tokenizer = self._tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_plain_token = any(
            set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        if (
            has_plain_token
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        if any(
            pre_tokenize(f"a{punct}") != ["a", *pre_tokenize(punct)]
            for punct in _PUNCTUATION
        ):
            return {}
        pairs = ((letter, "".join(pre_tokenize(letter))) for letter in _LETTERS)
        return {
            ord(src): dst
            for src, dst in pairs
            if pre_tokenize(f"a{src}" * 2) == [f"a{dst}" * 2]
        }
