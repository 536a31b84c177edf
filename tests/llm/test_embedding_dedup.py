import numpy as np
import pytest
from pyspark.sql import functions as F
from farewright.llm.embedding_dedup import (
    CellIndexConfig,
    find_embedding_duplicates,
    spherical_kmeans,
)
from farewright.llm.queries import embedding_near_duplicates
from farewright.llm.sql import EMBEDDING_NEAR_DUPLICATES
from farewright.sources.tables import create_small_dataframe
from tests.compare import rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label string"


@pytest.mark.parametrize(
    ("sigmas", "least_recall"), [(CellIndexConfig().sigmas, 1.0), (4.0, 0.995)]
)
def test_recall_of_pairs_just_above_the_threshold(spark, sigmas, least_recall):
    rng = np.random.default_rng(1)
    orthonormal_bases = np.linalg.qr(rng.normal(size=(600, 64, 2)))[0]
    points = np.vstack(
        [
            orthonormal_bases[:, :, 0],
            orthonormal_bases @ [0.9301, np.sqrt(1 - 0.9301**2)],
        ]
    )
    vectors_df = create_small_dataframe(
        spark, ((i, list(row), "") for i, row in enumerate(points)), VECTOR_SCHEMA
    )
    result_pdf = find_embedding_duplicates(
        vectors_df, 0.93, CellIndexConfig(cell_rows=20, sigmas=sigmas)
    ).toPandas()
    assert result_pdf.n_links.max() == 1 and result_pdf.n_links.mean() >= least_recall


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    points = 1 + np.random.default_rng(1).normal(scale=0.01, size=(1500, 8))
    vectors_df = create_small_dataframe(
        spark, ((i, list(row), "") for i, row in enumerate(points)), VECTOR_SCHEMA
    )
    result_df = find_embedding_duplicates(
        vectors_df, 0.93, CellIndexConfig(min_cells=2)
    )
    assert rows_of(result_df.groupBy("n_links", "component_id").count()) == [
        (1499, 0, 1500)
    ]


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_and_null_vectors_do_not_skew_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    vectors_df = spark.range(0, 4000, 1, 32).select(
        F.col("id").alias("vec_id"),
        F.when(F.col("id") % 2 == 1, F.lit([1.0, 2.0])).alias("embedding"),
        F.lit("a").alias("label"),
    )
    result_df = find_embedding_duplicates(vectors_df, 0.93).withColumn(
        "task", F.spark_partition_id()
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.n_links.value_counts().to_dict() == {0: 2000, 1999: 2000}
    assert result_pdf.groupby(["n_links", "task"]).size().max() < 800


def test_spherical_kmeans_recovers_directions_of_separated_clusters():
    points = (
        np.tile(np.eye(3), (200, 1))
        + np.random.default_rng(1).normal(size=(600, 3)) * 0.1
    )
    centroids = spherical_kmeans(
        points / np.linalg.norm(points, axis=1, keepdims=True), 3, 5
    )
    assert np.allclose(centroids, np.eye(3), atol=0.03)
