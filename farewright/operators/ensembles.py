"""Fit, apply and evaluate random forests and gradient-boosted trees."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import MinMaxScaler, StringIndexer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions import metrics
from farewright.functions.draws import SEED
from farewright.operators.vectors import (
    FEATURES_COL,
    build_assembler,
    get_num_categories,
    mark_categorical,
)
from farewright.sources.tables import ROW_KEY
from farewright.sources.workspace import ScratchSpace, cached_on_disk

PREDICTION_COL = "prediction"
SCALED_FEATURES_COL = "scaled_features"
REINDEXED_FEATURES_COL = "renumbered_features"
DUPLICATE_COUNT_COL = "_equal_rows"

MODEL_FAMILIES = ("forest", "boosted")

# Every tree level is one Spark job. Below this many rows, task startup costs more than the work.
MIN_ROWS_PER_TASK = 14_000

# Spark computes bins without sampling up to this many rows, or ``max_bins`` squared if larger.
UNSAMPLED_ROWS = 10_000

# Aggregating rows with identical features takes extra jobs, which smaller groups do not justify.
MIN_MEAN_GROUP_ROWS = 20

# Checking this many rows usually detects a high-cardinality feature without a full distinct count.
GLANCE_ROWS = 1_000


@dataclass(frozen=True)
class ModelSpec:
    """Model settings. With ``scaled``, all features are min-max scaled and treated as numeric."""

    family: str
    features: tuple[str, ...]
    label: str
    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    scaled: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.family not in MODEL_FAMILIES:
            raise ValueError(
                f"family must be one of {MODEL_FAMILIES}, not {self.family!r}"
            )

    def without(self, feature: str) -> ModelSpec:
        """Return a copy of this spec with ``feature`` removed."""
        return replace(
            self, features=tuple(name for name in self.features if name != feature)
        )

    def suited_to(self, rows: DataFrame) -> ModelSpec:
        """Return a copy with ``max_bins`` large enough for each categorical feature in ``rows``."""
        cardinalities = (
            []
            if self.scaled
            else [get_num_categories(rows, name) for name in self.features]
        )
        return replace(self, max_bins=max([self.max_bins, *cardinalities]))


class RegressionMetrics(NamedTuple):
    """Row count and evaluation metrics. The metrics are ``None`` for empty input."""

    rows: int
    r2: float | None
    rmse: float | None


@dataclass(frozen=True)
class Model:
    """A fitted ensemble and its preprocessing stages. ``spec`` holds the effective settings."""

    spec: ModelSpec
    stages: PipelineModel
    fit_rows: int

    @property
    def ensemble(self) -> RandomForestRegressionModel | GBTRegressionModel:
        """The fitted tree ensemble, which is the last pipeline stage."""
        return self.stages.stages[-1]

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """Append the ensemble's input feature vector."""
        return PipelineModel(self.stages.stages[:-1]).transform(rows)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Append the feature vector and ``prediction``."""
        return self.stages.transform(rows)

    def evaluate(self, rows: DataFrame) -> RegressionMetrics:
        """Compute the row count, R2 and RMSE in one pass."""
        cols = (self.spec.label, PREDICTION_COL)
        metrics_df = self.predict(rows).agg(
            F.count("*"), metrics.r2(*cols), metrics.rmse(*cols)
        )
        return RegressionMetrics(*metrics_df.first())

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return features with their variance-reduction importance, descending, ties by name."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        pairs = zip(self.spec.features, importances, strict=True)
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows with a vector of the ``assembled`` features. Fitting is thread-safe."""

    stored: DataFrame
    size: int
    assembled: tuple[str, ...]
    scratch: ScratchSpace
    _groups: dict = field(default_factory=dict, init=False, compare=False)
    _grouping: threading.Lock = field(
        default_factory=threading.Lock, init=False, compare=False
    )

    @property
    def rows(self) -> DataFrame:
        """The input rows, without the feature vector."""
        return self.stored.drop(FEATURES_COL)

    def subsets(self, *conditions: Column) -> list[TrainingSet]:
        """Return a filtered view of the same checkpoint per condition, all counted in one pass."""
        _, *sizes = self.rows.agg(F.count("*"), *map(F.count_if, conditions)).first()
        return [
            replace(self, stored=self.stored.filter(condition), size=size)
            for condition, size in zip(conditions, sizes, strict=True)
        ]

    def fit(self, spec: ModelSpec) -> Model:
        """Fit the assembler, optional scaler and ensemble as one pipeline on all rows.

        Categorical columns are split as unordered sets, and ``max_bins`` is raised to their
        cardinality if necessary.
        """
        if not self.size:
            raise ValueError("there are no rows to fit a model on")
        spec = spec.suited_to(self.rows)
        stages: list[Transformer] = [build_assembler(spec.features)]
        train_df = (
            self.stored
            if spec.features == self.assembled
            else stages[0].transform(self.rows)
        )
        if spec.scaled:
            stages.append(
                MinMaxScaler(inputCol=FEATURES_COL, outputCol=SCALED_FEATURES_COL).fit(
                    train_df
                )
            )
            train_df = stages[-1].transform(train_df)
        else:
            train_df = self._renumber_levels(train_df, spec, stages)
        regressor = _build_regressor(spec, featuresCol=stages[-1].getOutputCol())
        if (groups := self._lossless_groups(spec)) is not None:
            ensemble = regressor.setWeightCol(DUPLICATE_COUNT_COL).fit(
                PipelineModel(stages).transform(groups)
            )
        elif train_df is self.stored:
            ensemble = regressor.fit(train_df)
        else:
            # Spark scans its input three times, so cache the vectors to avoid recomputing them.
            with cached_on_disk(
                train_df.select(regressor.getFeaturesCol(), spec.label)
            ) as cached_df:
                ensemble = regressor.fit(cached_df)
        # Evaluation data has no weight column.
        ensemble.clear(ensemble.weightCol)
        return Model(spec, PipelineModel([*stages, ensemble]), self.size)

    def evaluate(self, model: Model) -> RegressionMetrics:
        """Evaluate a model on this set, reusing the stored feature vector if the features match."""
        if model.spec.features != self.assembled:
            return model.evaluate(self.rows)
        _, *remaining_stages = model.stages.stages
        return replace(model, stages=PipelineModel(remaining_stages)).evaluate(
            self.stored
        )

    def _lossless_groups(self, spec: ModelSpec) -> DataFrame | None:
        """Return the count and mean label per feature combination, or ``None`` if not applicable.

        Boosting with squared loss needs only these sufficient statistics, so one pass replaces a
        pass per tree level. Every distinct value must get its own bin, or the bins would depend on
        the aggregation. A random forest samples individual rows, so it is never fitted on groups.
        """
        if spec.family != "boosted":
            return None
        sample_rows = self.rows.select(*spec.features).take(GLANCE_ROWS)
        if any(
            len(set(values)) > spec.max_bins
            for values in zip(*sample_rows, strict=True)
        ):
            return None
        groups, num_groups, max_cardinality = self._grouped(spec.features, spec.label)
        min_groups = max(get_num_categories(self.rows, name) for name in spec.features)
        max_groups = min(
            max(UNSAMPLED_ROWS, spec.max_bins**2), self.size // MIN_MEAN_GROUP_ROWS
        )
        if (
            max_cardinality > spec.max_bins
            or not max(min_groups, 2) <= num_groups <= max_groups
        ):
            return None
        return groups.coalesce(1).sortWithinPartitions(*spec.features)

    def _grouped(
        self, features: tuple[str, ...], label: str
    ) -> tuple[DataFrame, int, int]:
        """Return the groups, group count and maximum feature cardinality, cached across fits."""
        with self._grouping:
            if (features, label) not in self._groups:
                aggs = (
                    F.avg(label).alias(label),
                    F.count("*").alias(DUPLICATE_COUNT_COL),
                )
                groups = self.scratch.store(
                    self.rows.groupBy(*features).agg(*aggs), "equal-rows"
                )
                num_groups, *cardinalities = groups.agg(
                    F.count("*"), *map(F.count_distinct, features)
                ).first()
                self._groups[features, label] = (groups, num_groups, max(cardinalities))
            return self._groups[features, label]

    def _renumber_levels(
        self, df: DataFrame, spec: ModelSpec, stages: list[Transformer]
    ) -> DataFrame:
        """Add stages to reindex features with more categories than rows, which Spark rejects."""
        input_cols = {name: name for name in spec.features}
        for name in spec.features:
            if get_num_categories(df, name) > self.size:
                input_cols[name] = f"{name}_level"
                indexer = StringIndexer(
                    inputCol=name, outputCol=input_cols[name], handleInvalid="keep"
                )
                stages.append(indexer.fit(df))
                num_categories = len(stages[-1].labels)
                df = mark_categorical(
                    stages[-1].transform(df), input_cols[name], num_categories
                )
        if len(stages) == 1:
            return df
        stages.append(
            build_assembler(list(input_cols.values()), REINDEXED_FEATURES_COL)
        )
        return stages[-1].transform(df)


def choose_num_partitions(num_rows: int) -> int:
    """Return a partition count: 5 for 150,000 rows, about 1,700 for a billion, on any cluster."""
    return max(math.ceil((num_rows / MIN_ROWS_PER_TASK) ** (2 / 3)), 1)


def repartition_and_sort_by_key(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort within partitions by ``row_key`` for a deterministic layout."""
    row_hash = F.xxhash64(*(rows[i] for i in range(len(rows.columns))))
    return rows.repartition(num_partitions, ROW_KEY).sortWithinPartitions(
        ROW_KEY, row_hash
    )


@contextmanager
def training_set(rows: DataFrame, features: Sequence[str]) -> Iterator[TrainingSet]:
    """Checkpoint the rows once for all fits in a ``with`` block, and clean up on exit.

    The vector of ``features`` is stored with them; a model with other features assembles its own.
    Spark samples per partition for binning and bootstrapping, so input with a ``row_key`` is
    partitioned and sorted by it to give the same model however it was read. Other input is
    repartitioned only if a partition exceeds twice the target size, since a scan can pack millions
    of narrow rows into one partition.
    """
    sizes_df = (
        rows.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    num_rows, max_partition_rows = (
        sizes_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    num_partitions = choose_num_partitions(num_rows)
    if ROW_KEY in rows.columns:
        rows = repartition_and_sort_by_key(rows, num_partitions)
    elif max_partition_rows > 2 * num_rows / num_partitions:
        rows = rows.repartition(num_partitions)
    assembled_df = build_assembler(features).transform(rows)
    # Boosting zips rows with their errors by position, so a lost partition must be recovered in
    # the same order. Checkpointing guarantees this.
    with ScratchSpace(rows.sparkSession) as scratch:
        yield TrainingSet(
            scratch.checkpoint(assembled_df), num_rows, tuple(features), scratch
        )


def fit_model(spec: ModelSpec, rows: DataFrame) -> Model:
    """Fit a single model; see :meth:`TrainingSet.fit`."""
    key_cols = [ROW_KEY] if ROW_KEY in rows.columns else []
    with training_set(
        rows.select(*key_cols, *spec.features, spec.label), spec.features
    ) as train_set:
        return train_set.fit(spec)


def _build_regressor(
    spec: ModelSpec, **column_params: str
) -> RandomForestRegressor | GBTRegressor:
    common_params = {
        "labelCol": spec.label,
        "predictionCol": PREDICTION_COL,
        "maxDepth": spec.max_depth,
        "maxBins": spec.max_bins,
        "seed": spec.seed,
        **column_params,
    }
    if spec.family == "forest":
        return RandomForestRegressor(
            numTrees=spec.num_trees, featureSubsetStrategy="onethird", **common_params
        )
    return GBTRegressor(
        maxIter=spec.num_trees,
        lossType="squared",
        stepSize=0.1,
        checkpointInterval=3,
        **common_params,
    )
