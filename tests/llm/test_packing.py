import pytest
from hypothesis import given
from hypothesis import strategies as st
from farewright.llm.packing import pack_documents, chunk_lengths
from farewright.llm.queries import packed_sequences


@given(st.integers(1, 100_000))
def test_documents_split_into_fewest_power_of_two_chunks(num_tokens):
    lengths = chunk_lengths(num_tokens, 2048)
    assert sum(lengths) == num_tokens and {
        length.bit_count() for length in lengths
    } == {1}
    assert (
        max(lengths) <= 2048
        and len(lengths) == num_tokens // 2048 + (num_tokens % 2048).bit_count()
    )
