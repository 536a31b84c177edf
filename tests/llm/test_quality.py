import numpy as np
import pyarrow as pa
import pytest

from farewright.llm.quality import fit_quality, with_quality
from farewright.sources.tables import read_table


def test_quality_score_is_weighted_average_of_nearest_neighbour_labels(
    spark, small_dir
):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs_df, labels_df, sample_rows=60, dimensions=10, neighbours=5)
    assert model.voters.shape == (60, 10) and np.allclose(
        np.linalg.norm(model.voters, axis=1), 1
    )
    for row in with_quality(docs_df, model).collect():
        similarities = model.voters @ model.embed(pa.array([row.text]))[0]
        weights = similarities.clip(min=0) * (
            similarities >= sorted(similarities)[-5] - 1e-9
        )
        assert row.quality == pytest.approx(np.average(model.labels, weights=weights))
