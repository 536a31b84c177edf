"""Resample sources to target weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Among all rates that meet each
source's target word count without exceeding ``max_copies``, entropy balancing selects those with
the lowest relative entropy from a uniform rate of 1. The solution is an exponential tilt,

    rate = min(max_copies, exp(tilt * size)),

where a source's ``tilt`` is the dual variable of its word count constraint. Long documents
therefore absorb most of the adjustment, and as few documents as possible are dropped or repeated.
Tilts are solved with Newton's method, using one Spark aggregation per iteration to compute all
gradients and curvatures.

The fitted plan has one row per source, and a document needs only its source's row to compute its
copy count. Texts are thus never sorted or grouped by source, and no per-source data is sent to a
Python process.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.functions import draws
from farewright.llm.common.columns import sanitize_text
from farewright.operators.joins import lookup_join
from farewright.operators.ordering import with_row_number, with_running_totals
from farewright.sources.workspace import ScratchSpace, materialize

WORD = r"[^\x20\x09-\x0D]+"

NEWTON_TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 60

# A tilt of this magnitude drives the rate of any document with words to zero or max_copies.
_SATURATION_LIMIT = 1000.0

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources, including the null source, get ``default``."""
    _validate_weights([default, *weights.values()])

    def assign_weights(sources: DataFrame) -> DataFrame:
        matches = (
            F.when(F.col("source") == name, float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*matches, F.lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_index)
        )

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            f"weights must be finite numbers of zero or more, not {list(weights)}"
        )


@dataclass(frozen=True)
class Mix:
    """A fitted mix: document statistics plus each source's target, tilt and priority cutoff."""

    measured: DataFrame
    plan: DataFrame
    max_copies: int

    def decisions(self) -> DataFrame:
        """Return each fitted document's ``size``, ``rate``, ``copies`` and ``taken`` word count."""
        return self._decide(self.measured).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "source",
            "rate",
            "copies",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document. Sources not in the plan are dropped."""
        wrapped = docs.select(F.struct("*").alias("document"), *_doc_stat_columns())
        copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
        return (
            self._decide(wrapped)
            .select("document", F.explode(copies))
            .select("document.*")
        )

    def _decide(self, doc_stats: DataFrame) -> DataFrame:
        doc_rates = _with_sampling_rates(doc_stats, self.plan, self.max_copies)
        rounds_up = F.coalesce(F.col("priority") <= F.col("cut"), F.lit(False))
        return doc_rates.withColumn("copies", F.floor("rate") + rounds_up.cast("long"))


def fit_mix(
    docs: DataFrame, weighting: Weighting, total: float = 1.0, max_copies: int = 2
) -> Mix:
    """Fit a mix of ``total`` times the corpus word count, allocated to sources by weight.

    A document's size is its word count, split on ASCII whitespace. A source's target is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others by weight. Each
    source's sampled word count is within half a document of its target.

    Null is treated as a regular source. A document without words has size 0 and is used once.
    Duplicate rows all count and get the same number of copies. Random draws are hashes of
    ``doc_id`` and size, so the result is deterministic and independent of partitioning.
    """
    if total < 0 or max_copies < 1:
        raise ValueError(
            "total must not be negative, and max_copies must be at least 1"
        )
    source = F.col("source").cast("string").alias("source")
    doc_stats = materialize(
        docs.select("doc_id", source, *_doc_stat_columns()), "document-sizes"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        # Documents with the same source and size share a rate, so the solver only needs totals.
        size_totals = scratch.store(
            doc_stats.groupBy("key", "source", "size").agg(
                F.sum("size").alias("words")
            ),
            "sizes",
        )
        word_count = F.sum("words")
        sum_squares = F.sum(F.col("words") * F.col("size").cast("double"))
        sources = size_totals.groupBy("key", "source").agg(
            word_count.alias("source_size"),
            F.try_divide(sum_squares, word_count).alias("typical_size"),
        )
        targets = _with_targets(
            scratch.store(weighting(sources), "sources"), total, max_copies
        )
        tilts = _solve_tilts(size_totals, targets, max_copies, scratch)
        plan = materialize(
            _with_priority_cutoffs(doc_stats, size_totals, tilts, max_copies, scratch),
            "mix-plan",
        )
    return Mix(doc_stats, plan, max_copies)


def _doc_stat_columns() -> list[Column]:
    """Return columns for a non-null source join key, the document size and the sampling seed."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("long")
    return [key.alias("key"), size.alias("size"), F.col("doc_id").alias("seed")]


def _with_targets(sources: DataFrame, total: float, max_copies: int) -> DataFrame:
    """Add ``target``, increasing the words per unit of weight until no more sources are capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > size * max_copies
        remaining_words = (
            F.sum(size) * total
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_copies
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, size * float(max_copies))
            )
        scale = next_scale


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_tilts(
    size_totals: DataFrame, targets: DataFrame, max_copies: int, scratch: ScratchSpace
) -> DataFrame:
    """Solve for each source's tilt by minimising the dual objective.

    The gradient per source is its expected word count minus its target. Sources are disjoint, so
    the Hessian is diagonal. Newton steps use the log of the expected word count, which is nearly
    linear, and fall back to bisection when they leave the interval that brackets the solution.
    """
    tilt, low, high, target = map(F.col, ("tilt", "low", "high", "target"))
    log_ratio = F.log(F.try_divide(target, F.col("source_size")))
    initial_tilt = (
        F.when(target >= F.col("source_size") * max_copies, _SATURATION_LIMIT)
        .when(target <= 0, -_SATURATION_LIMIT)
        .otherwise(log_ratio / F.col("typical_size"))
    )
    state = scratch.store(
        targets.select(
            "key",
            "source_size",
            "target",
            _round_to_single_precision(initial_tilt).alias("tilt"),
            F.least(log_ratio, F.lit(0.0)).alias("low"),
            F.greatest(log_ratio, F.lit(0.0)).alias("high"),
        ),
        "tilts",
    )

    rate = _sampling_rate(max_copies)
    expected = F.col("expected")
    slope = F.when(rate < max_copies, F.col("words") * rate * F.col("size"))
    has_converged = F.abs(expected - target) <= F.greatest(
        target * NEWTON_TOLERANCE, F.lit(0.25)
    )
    newton_tilt = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "curvature"
    )
    next_tilt = F.when(newton_tilt.between(low, high), newton_tilt).otherwise(
        (low + high) / 2
    )
    state_columns = state.columns
    for _ in range(MAX_NEWTON_STEPS):
        next_state = (
            size_totals.join(state, "key")
            .groupBy(*state_columns)
            .agg(
                F.sum(F.col("words") * rate).alias("expected"),
                F.sum(slope).alias("curvature"),
            )
            .withColumn("low", F.when(expected < target, tilt).otherwise(low))
            .withColumn("high", F.when(expected > target, tilt).otherwise(high))
            .withColumn(
                "tilt",
                F.when(has_converged, tilt).otherwise(
                    _round_to_single_precision(next_tilt)
                ),
            )
        )
        state = scratch.store(next_state, "tilts")
        if state.filter(~has_converged).isEmpty():
            return state.select("key", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _round_to_single_precision(value: Column) -> Column:
    """Round to float32 to discard low-order digits, which depend on summation order."""
    return value.cast("float").cast("double")


def _with_sampling_rates(
    doc_stats: DataFrame, plan: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, a Pareto sampling ``priority`` (Rosén, 1997).

    Rounding up the documents with the lowest priority values selects each with a probability
    close to the fractional part of its rate.
    """
    doc_rates = lookup_join(doc_stats, plan, ["key"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    draw = draws.uniform("mix", "seed", "size")
    fraction = F.col("rate") % 1
    return doc_rates.withColumn(
        "priority", F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    )


def _with_priority_cutoffs(
    doc_stats: DataFrame,
    size_totals: DataFrame,
    tilts: DataFrame,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``cut``, the round-up priority cutoff that brings each source closest to its target."""
    rounded_down_words = F.sum(F.floor(_sampling_rate(max_copies)) * F.col("words"))
    shortfalls = (
        size_totals.join(tilts, "key")
        .groupBy("key")
        .agg((F.max("target") - rounded_down_words).alias("owed"))
    )
    candidates = (
        _with_sampling_rates(doc_stats, tilts, max_copies)
        .filter(F.col("priority").isNotNull())
        .groupBy("key", "priority")
        .agg(F.sum("size").alias("words"))
    )
    running_totals = with_running_totals(candidates, ["key"], ["priority"], ["words"])
    cutoffs = (
        lookup_join(running_totals, scratch.store(shortfalls, "owed-words"), ["key"])
        .filter(F.col("running_words") - F.col("words") / 2 <= F.col("owed"))
        .groupBy("key")
        .agg(F.max("priority").alias("cut"))
    )
    return tilts.join(cutoffs, "key", "left")
