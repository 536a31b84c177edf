import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from farewright.llm.queries import nearest_embeddings
from farewright.llm.sql import NEAREST_EMBEDDINGS
from farewright.llm.top_k import SortedLists, quantize, top_inner_products
from farewright.sources.tables import create_small_dataframe
from tests.compare import rows_of


@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=25),
        elements=st.integers(-2, 2),
    ),
    st.integers(1, 4),
)
def test_search_breaks_ties_by_smallest_id_despite_early_termination(matrix, k):
    vectors = matrix[:, :3].astype(float)
    ids = np.arange(len(matrix))
    for query_id in ids:
        hits = SortedLists(ids, vectors).search(ids[[query_id]], vectors[[query_id]], k)
        ranking = sorted(
            (-vectors[query_id] @ vectors[row], row) for row in ids if row != query_id
        )
        assert list(hits.rows[np.isfinite(hits.scores)]) == [
            row for _, row in ranking[:k]
        ]


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(1).normal(scale=100, size=(20_000, 3)).round()
    query = np.array([[3.0, -2.0, 1.0]])
    hits = SortedLists(np.arange(20_000), vectors).search(np.array([-1]), query, 5)
    assert (
        list(hits.scores[0]) == sorted(vectors @ query[0])[:-6:-1]
        and hits.scored[0] < 4_000
    )


def test_handles_duplicates_nulls_mixed_lengths_and_scores_beyond_double_precision(
    spark,
):
    large_value = 2**30 + 1
    valid_rows = [
        (0, [large_value, 1]),
        (0, [large_value, 1]),
        (1, [large_value]),
        (2, [large_value, 1, 9]),
        (3, []),
        (4, [2**62]),
    ]
    invalid_rows = [(None, [1]), (5, None), (6, [1, None])]
    vectors_df = create_small_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<long>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df, 9, block_numbers=2
    )
    expected = [
        (4, 2**63 - 1),
        (2, large_value * large_value + 1),
        (1, large_value * large_value),
        (3, 0),
    ]
    assert sorted(rows_of(result_df)) == [
        (0, rank, *hit) for rank, hit in enumerate(expected, 1)
    ]
