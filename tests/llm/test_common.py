import cProfile
import operator
import pstats
import random
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from farewright.llm.common import components, tasks
from farewright.llm.common.columns import prefix_scan, sanitize_text
from farewright.llm.common.components import connected_components
from farewright.llm.common.token_ids import TokenEncoder
from farewright.llm.common.words import tokenize
from farewright.llm.queries import TOKENIZER_FILE
from farewright.sources.tables import create_small_dataframe
from tests.compare import rows_of

TEXTS = st.lists(
    st.text("aZé東\U00010400́\U0001f600 \n\x0b .1'^s", max_size=20), max_size=6
)


@given(TEXTS)
def test_tokenize_splits_text_into_letter_and_non_letter_runs(texts):
    tokens = tokenize(pa.array(["skipped", *texts], pa.string())[1:])
    token_strings = tokens.vocabulary.take(tokens.entry).to_pylist()
    assert list(
        zip(tokens.text, token_strings, tokens.start, tokens.end, tokens.is_word)
    ) == [
        (i, match[0], *match.span(), bool(match[1]))
        for i, text in enumerate(texts)
        for match in regex.finditer(r"([\pL\pM]+)|[^\pL\pM]+", text)
        if match[0] != " "
    ]


def test_slices_respect_size_limits_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    monkeypatch.setattr(tasks, "SLICE_ROWS", 3)
    texts = ["ab", "cd", "too long", "", "", "", "e"]
    batches = [
        texts[text_slice] for text_slice in tasks.iter_text_slices(pa.array(texts))
    ]
    assert batches == [["ab", "cd"], ["too long"], ["", "", ""], ["e"]]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # The malformed text is synthetic test data.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        malformed_df.select(F.hex(sanitize_text())).first()[0]
        == "a�b".encode().hex().upper()
    )


def test_prefix_scan_computes_running_totals_for_any_array_length(spark):
    arrays = [list(range(size, 0, -1)) for size in (0, 1, 2, 7, 8, 9, 100)]
    arrays_df = create_small_dataframe(
        spark, [(items,) for items in arrays], "items array<int>"
    )
    totals_df = arrays_df.select(prefix_scan(F.col("items"), operator.add))
    assert rows_of(totals_df) == [(list(accumulate(items)),) for items in arrays]


def test_connected_components_resolves_pairs_cliques_and_stars_without_iterating(
    spark, stop_at
):
    small_star_calls = stop_at(components, "_small_star", 0)
    edges = [
        (1, 2),
        *combinations(range(10, 20), 2),
        *((30, leaf) for leaf in range(31, 40)),
    ]
    edges_df = create_small_dataframe(spark, edges, "root long, id long")
    expected = [
        (2, 1),
        *((node, node // 10 * 10) for node in [*range(11, 20), *range(31, 40)]),
    ]
    assert (
        sorted(rows_of(connected_components(edges_df))) == expected
        and not small_star_calls
    )


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TokenEncoder(tokenizer_dir / TOKENIZER_FILE, 1)


@settings(deadline=None)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    packed = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == list(
        map(plain_ids, texts)
    )


def test_fast_path_matches_reference_tokenizer_for_letters_and_marks(
    encoder, plain_ids
):
    rng = random.Random(1)
    symbols = [chr(code_point) for code_point in range(0x21, 0x520)]
    words = (
        rng.choices(symbols, k=3) + rng.choices(symbols[:32], k=i % 3)
        for i in range(9000)
    )
    text = " ".join(map("".join, words))
    assert np.frombuffer(
        encoder.encode(pa.array([text]))[0], "<u2"
    ).tolist() == plain_ids(text)


def test_uncached_simple_words_are_encoded_without_per_word_calls(
    tokenizer_dir, plain_ids
):
    fresh_encoder = TokenEncoder(tokenizer_dir / TOKENIZER_FILE, 1)
    fresh_encoder.encode(pa.array(["ready"]))
    words = list(map("".join, product(*["abcdéfGHзω"] * 4, ["", ",", "?!"])))
    text = " ".join(words)
    with cProfile.Profile() as profiler:
        (packed,) = fresh_encoder.encode(pa.array([text]))
    assert np.frombuffer(packed, "<u2").tolist() == plain_ids(text)
    assert pstats.Stats(profiler).total_calls < len(words) / 10


def test_long_words_differing_by_one_letter_do_not_collide(encoder, plain_ids):
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    for texts in (words[::2], words, words[::-1]):
        packed = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == list(
            map(plain_ids, texts)
        )


@pytest.mark.parametrize(
    "model",
    [
        models.BPE(
            {"a": 0, "b": 1, "a</w>": 2, ".</w>": 3}, [], end_of_word_suffix="</w>"
        ),
        models.WordPiece({"[UNK]": 0, "a": 1, "##b": 2, ".": 3}),
    ],
    ids=["an unknown last letter", "no end-of-word suffix"],
)
def test_word_boundaries_are_preserved_without_end_of_word_markers(tmp_path, model):
    tokenizer = Tokenizer(model)
    path = str(tmp_path / "tokenizer.json")
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Whitespace(),
    )
    tokenizer.save(path)
    texts = ["ab Ba. a", "c a.", "", "aba ab"]
    packed = TokenEncoder(path, 9).encode(pa.array(texts))
    expected = [[*tokenizer.encode(text).ids, 9] for text in texts]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == expected
