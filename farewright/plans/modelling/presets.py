"""Fare model presets and their hyperparameter tuning configuration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from farewright.operators.ensembles import ModelSpec
from farewright.operators.tuning import Search, candidate_grid
from farewright.plans.preparation.rules import FEATURES, LABEL
from farewright.plans.preparation.splits import (
    FOLDS,
    TRAIN_RATIO,
    fold_number,
    is_held_out,
)

FOREST = ModelSpec("forest", FEATURES, LABEL, num_trees=20, max_depth=5, max_bins=32)
BOOSTED = ModelSpec("boosted", FEATURES, LABEL, num_trees=15, max_depth=7, max_bins=25)

# Boosting is listed first because it is the slowest to fit, so a job pool should start it first.
MODELS = {"boosted": BOOSTED, "forest": FOREST}

GRIDS = {"boosted": {}, "forest": {"num_trees": (10, 20)}}
GRID_SETTINGS = ("num_trees", "max_depth", "max_bins")

# Fraction of the training rows used for fitting in holdout validation.
HOLDOUT_TRAIN_RATIO = {"boosted": 0.75, "forest": 0.8}

TUNERS = ("kfold", "holdout")


def build_importance_spec(
    family: str, features: tuple[str, ...] = FEATURES
) -> ModelSpec:
    """Build the untuned model spec, with feature scaling, used to rank feature importance."""
    return ModelSpec(
        family, features, LABEL, num_trees=20, max_depth=5, max_bins=32, scaled=True
    )


@dataclass(frozen=True)
class StudyConfig:
    """Candidate models, in order of preference, and data split settings for a tuning study."""

    candidates: tuple[ModelSpec, ...]
    train_share: float
    fit_share: float
    folds: int

    @classmethod
    def of(
        cls,
        family: str,
        features: Sequence[str] = FEATURES,
        grid: Mapping[str, Iterable[int]] | None = None,
        train_share: float = TRAIN_RATIO,
        fit_share: float | None = None,
        folds: int = FOLDS,
    ) -> StudyConfig:
        """Create a config from a model family's defaults, with optional overrides.

        ``features`` may name any numeric or boolean column of the input or of the modelling table.
        ``grid`` gives the values to try for ``num_trees``, ``max_depth`` and ``max_bins``; ties are
        broken by the smaller value, in that order. ``fit_share`` is the fraction of the training
        rows used for fitting in holdout validation.
        """
        grid = GRIDS[family] if grid is None else grid
        fit_share = HOLDOUT_TRAIN_RATIO[family] if fit_share is None else fit_share
        if not features or LABEL in features or len(set(features)) < len(features):
            raise ValueError(
                f"features must be one or more different columns other than {LABEL}"
            )
        if not (0 < train_share < 1 and 0 < fit_share < 1 and folds >= 2):
            raise ValueError(
                "shares must lie between 0 and 1, and there must be 2 folds or more"
            )
        param_grid = {
            name: sorted(set(grid[name])) for name in GRID_SETTINGS if name in grid
        }
        if len(param_grid) < len(grid) or not all(param_grid.values()):
            raise ValueError(
                f"a grid gives one or more values to some of {GRID_SETTINGS}"
            )
        candidates = candidate_grid(
            replace(MODELS[family], features=tuple(features)), **param_grid
        )
        return cls(tuple(candidates), train_share, fit_share, folds)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns shared by all candidates."""
        return self.candidates[0].features

    def search(self, tuner: str) -> Search:
        """Build a search over the candidates using ``kfold`` or ``holdout`` validation."""
        folds_by_tuner = {
            "kfold": [fold_number(self.folds) == fold for fold in range(self.folds)],
            "holdout": [is_held_out(self.fit_share)],
        }
        return Search(self.candidates, folds_by_tuner[tuner])


def build_search(family: str, tuner: str) -> Search:
    """Build a model family's default search using ``kfold`` or ``holdout`` validation."""
    return StudyConfig.of(family).search(tuner)
