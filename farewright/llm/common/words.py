"""Vectorized word tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BATCH_SIZE = 2**16


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    hashes = np.empty(len(strings), np.uint64)
    for start in range(0, len(strings), _HASH_BATCH_SIZE):
        batch = slice(start, start + _HASH_BATCH_SIZE)
        raw = strings[batch].cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, raw, repeat(seed)), np.uint64
        )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_by_text(items: pa.Array, text_idx: np.ndarray, n_texts: int) -> pa.Array:
    """Group items into one list per text. ``text_idx`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=n_texts)), items
    )


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, in reading order.

    A token is either a word (a run of letters and combining marks) or the separator between two
    words. Single-space separators are dropped. Operations that depend only on the token string
    run on ``vocabulary``.
    """

    texts: int
    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray
    is_word: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def words(self) -> Tokens:
        """Return only the word tokens."""
        per_token = (self.entry, self.text, self.is_word, self.start, self.end)
        return Tokens(
            self.texts, self.vocabulary, *(values[self.is_word] for values in per_token)
        )

    def count_per_text(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.text, minlength=self.texts)


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize non-null texts. ``start`` and ``end`` are code point offsets within each text."""
    data, text_offsets = utf8_bytes(texts)
    in_word = _word_byte_mask(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    runs = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )

    first_run = np.searchsorted(bounds, text_offsets)
    token_runs = np.flatnonzero((np.diff(bounds) > 1) | (data[bounds[:-1]] != ord(" ")))
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(token_runs, first_run))
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(runs).to_numpy())
    base_offsets = char_offsets[first_run][text_idx]
    encoded = runs.take(token_runs).dictionary_encode()
    return Tokens(
        texts=len(texts),
        vocabulary=encoded.dictionary,
        entry=encoded.indices.to_numpy(),
        text=text_idx,
        is_word=in_word[bounds[token_runs]],
        start=char_offsets[token_runs] - base_offsets,
        end=char_offsets[token_runs + 1] - base_offsets,
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and their byte offsets."""
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    lowered = data | 0x20
    in_word = (lowered >= ord("a")) & (lowered <= ord("z"))
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = code_points(data[non_ascii])
    distinct, inverse = np.unique(codes, return_inverse=True)
    is_letter = np.array(
        [unicodedata.category(chr(code))[0] in "LM" for code in distinct], bool
    )
    in_word[non_ascii] = np.repeat(
        is_letter[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return in_word
