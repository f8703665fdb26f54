"""The purchase classifier: gradient-boosted trees with the loss, splits and model of Spark's `GBTClassifier`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratecast.functions.draws import SEED, uniform_draw
from cratecast.models.binned_rows import (
    BinnedRows,
    Block,
    Blocks,
    CachedBlocks,
    Leaves,
    signs_of,
)
from cratecast.models.spark_models import boosted_model
from cratecast.models.tree_growth import Node, TreeRules, grow_trees, leaves_of
from cratecast.prepare.cell_panel import CELL_KEY
from cratecast.prepare.holdout import Holdout, TemporalSplit, shuffle_rows
from cratecast.session import run_in_parallel
from cratecast.sources.scratch import checkpoint

PATIENCE, TOLERANCE = 10, 0.001
# The initial tree count is this multiple of the patience, which is usually enough to pass the minimum validation loss.
INITIAL_PATIENCE_MULTIPLIER = 3
# Recompute scores from the binned rows at this interval to truncate the lineage, so a lost partition recovers quickly.
RESCORE_INTERVAL_TREES = 15
# Maximum number of models trained concurrently, sharing passes over the data.
MAX_PARALLEL_FITS = 8
# Losses are summed as fixed-point integers with this scale, so row order cannot affect the selected tree count.
LOSS_FIXED_POINT_SCALE = 2**32


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    `min_leaf_share` is the minimum fraction of training rows per leaf. Training stops at `max_trees`, or when
    the last `patience` trees together improve the best validation loss by no more than the relative
    `tolerance`. The ensemble is truncated at the iteration with the lowest loss.
    """

    learning_rate: float = 0.15
    max_depth: int = 8
    subsample: float = 0.9
    feature_share: float = 0.85
    max_trees: int = 100
    min_leaf_share: float = 0.005
    min_gain: float = 0.0
    patience: int = PATIENCE
    tolerance: float = TOLERANCE

    @classmethod
    def from_document(cls, config: Mapping[str, Any]) -> BoostingSettings:
        """Build settings from a parsed config file. Unknown keys are ignored and missing keys use their defaults."""
        return cls(
            **{
                field.name: config[field.name]
                for field in fields(cls)
                if field.name in config
            }
        )

    @property
    def is_usable(self) -> bool:
        """Whether these settings are valid for training at least one tree."""
        fractions = (self.learning_rate, self.subsample, self.feature_share)
        return (
            self.max_trees >= 1
            and self.max_depth >= 0
            and all(0 < fraction <= 1 for fraction in fractions)
        )


def sample_in_stable_order(
    examples: DataFrame, size: int, seed: int = SEED
) -> DataFrame:
    """Return about `size` examples in balanced partitions, in an order that depends only on their keys.

    Tree learners sample rows by position, so a deterministic order is required for reproducible training.
    """
    return checkpoint(shuffle_rows(examples, size, seed).drop(*CELL_KEY))


def build_binned_examples(
    examples: DataFrame, size: int | None = None, seed: int = SEED
) -> BinnedRows:
    """Bin examples for tree learners, adding a key-based random draw that makes sampling reproducible."""
    return BinnedRows.of(
        examples.withColumn("draw", uniform_draw("learning", *CELL_KEY, seed=seed)),
        size,
    )


class BoostingResult(NamedTuple):
    """The trees up to the lowest validation loss, and the total number of trees trained."""

    trees: list[Node]
    grown: int


class TrainingData(NamedTuple):
    """The training set and the validation set used for early stopping.

    Fits share `binned` and `binned_stopping` when provided, and reuse any result cached in `grown` for the
    same settings and seed.
    """

    train: DataFrame
    stopping: DataFrame | None
    binned: BinnedRows | None = None
    binned_stopping: CachedBlocks | None = None
    grown: Mapping[tuple[BoostingSettings, int], BoostingResult] | None = None

    def in_bins(self, seed: int = SEED) -> TrainingData:
        """Return a copy with the training and early-stopping sets binned, reusing existing binned data."""
        binned = self.binned or BinnedRows.of(self.train, seed=seed)
        binned_stopping = (
            None
            if self.stopping is None
            else self.binned_stopping or binned.alike(self.stopping)
        )
        return self._replace(binned=binned, binned_stopping=binned_stopping)

    def release(self) -> None:
        """Release the binned data cached on the executors."""
        for blocks in filter(
            None, (self.binned and self.binned.blocks, self.binned_stopping)
        ):
            blocks.release()


class BoostedModel(NamedTuple):
    """A model truncated at its lowest validation loss, and the total number of trees trained."""

    model: GBTClassificationModel
    trees_grown: int


def prepare_training_data(
    holdout: Holdout, split: TemporalSplit, seed: int = SEED
) -> TrainingData:
    """Bin and cache the data that training reads repeatedly.

    The early-stopping set is also undersampled to the policy's `negatives_per_positive`; otherwise its loss would
    mostly reward trees for undoing the undersampling. It is omitted if the validation weeks contain no purchases.
    """
    positives, negatives = split.val_classes
    target_negatives = min(negatives, split.policy.negatives_per_positive * positives)
    is_sampled = (col("label") == 1) | (
        uniform_draw("stopping", *CELL_KEY, seed=seed) * negatives < target_negatives
    )
    binned = build_binned_examples(holdout.train, split.train_rows, seed)
    if not positives:
        return TrainingData(holdout.train, None, binned)
    stopping_df = holdout.val.filter(is_sampled)
    return TrainingData(
        holdout.train,
        stopping_df,
        binned,
        binned.alike(stopping_df, positives + target_negatives),
    )


def fit_boosted_trees(
    rows: TrainingData, settings: BoostingSettings, seed: int = SEED
) -> BoostedModel:
    """Train a boosted ensemble with early stopping. Without an early-stopping set, all `max_trees` are kept.

    Plateaus shorter than the patience do not stop training. The tree count doubles while the model is improving.
    """
    if not settings.is_usable:
        raise ValueError(f"no trees can be grown with {settings}")
    rows = rows.in_bins(seed)
    trees, num_trained = (rows.grown or {}).get(
        (settings, seed)
    ) or _boost_with_early_stopping(rows, [settings], seed)[settings]
    weights = [_tree_weight(tree_index, settings) for tree_index in range(len(trees))]
    model = boosted_model(
        rows.train.sparkSession,
        trees,
        weights,
        rows.binned.edges,
        _to_spark_params(settings, seed),
    )
    return BoostedModel(model, num_trained)


def with_jointly_trained_trees(
    rows: TrainingData, candidates: Sequence[BoostingSettings], seed: int = SEED
) -> TrainingData:
    """Train all valid candidate settings jointly and return the training data with the results cached.

    Results match separate training but take fewer passes. Fits of similar depth are batched together.
    Single-partition data needs no Spark job per tree level, so in that case each fit runs as its own task.
    """
    rows = rows.in_bins(seed)
    valid_settings = sorted(
        (settings for settings in dict.fromkeys(candidates) if settings.is_usable),
        key=lambda settings: settings.max_depth,
    )
    group_size = (
        MAX_PARALLEL_FITS if rows.binned.blocks.rdd.getNumPartitions() > 1 else 1
    )
    tasks = (
        partial(
            _boost_with_early_stopping,
            rows,
            valid_settings[start : start + group_size],
            seed,
        )
        for start in range(0, len(valid_settings), group_size)
    )
    group_results = run_in_parallel(
        rows.train.sparkSession, *tasks, workers=MAX_PARALLEL_FITS // group_size
    )
    return rows._replace(
        grown={
            (settings, seed): result
            for group in group_results
            for settings, result in group.items()
        }
    )


def _boost_with_early_stopping(
    rows: TrainingData, group: Sequence[BoostingSettings], seed: int
) -> dict[BoostingSettings, BoostingResult]:
    """Train one ensemble per entry in `group` until it stops. Active fits share each pass over the data."""
    active: dict[BoostingSettings, list[Node]] = {settings: [] for settings in group}
    results = {}
    stopping_blocks = rows.binned_stopping

    def get_target_tree_count(settings: BoostingSettings, doublings: int) -> int:
        initial_count = (
            settings.max_trees
            if stopping_blocks is None
            else INITIAL_PATIENCE_MULTIPLIER * max(settings.patience, 1)
        )
        return min(initial_count * 2**doublings, settings.max_trees)

    def get_leaves(settings: BoostingSettings, dtype: type) -> list[Leaves]:
        return [
            leaves_of(tree, _tree_weight(tree_index, settings), dtype)
            for tree_index, tree in enumerate(active[settings])
        ]

    for doublings in count():
        fits = [
            _FitState(
                settings,
                _build_tree_rules(settings, rows.binned),
                get_leaves(settings, np.float32),
                get_target_tree_count(settings, doublings),
            )
            for settings in active
        ]
        for trees, new_trees in zip(
            active.values(),
            rows.binned.learn(partial(_run_boosting_rounds, fits, seed)),
            strict=True,
        ):
            trees += new_trees
        if stopping_blocks is None:
            return {
                settings: BoostingResult(trees, len(trees))
                for settings, trees in active.items()
            }
        staged_losses = iter(
            stopping_blocks.total(
                partial(
                    _compute_staged_losses,
                    [get_leaves(settings, np.float64) for settings in active],
                )
            )
        )
        for settings, trees in list(active.items()):
            losses = [next(staged_losses) for _ in trees]
            num_trained = len(trees)
            best_loss = min(losses)
            earlier_losses = losses[: num_trained - settings.patience]
            if num_trained == settings.max_trees or best_loss >= (
                1 - settings.tolerance
            ) * min(earlier_losses):
                results[settings] = BoostingResult(
                    active.pop(settings)[: losses.index(best_loss) + 1], num_trained
                )
        if not active:
            return results


def _tree_weight(tree_index: int, settings: BoostingSettings) -> float:
    return float(settings.learning_rate) if tree_index else 1.0


def _build_tree_rules(settings: BoostingSettings, rows: BinnedRows) -> TreeRules:
    return TreeRules(
        features=len(rows.edges),
        max_depth=settings.max_depth,
        feature_share=settings.feature_share,
        min_leaf_rows=max(1, settings.min_leaf_share * rows.size),
        min_gain=settings.min_gain,
        subsample=settings.subsample,
    )


def _to_spark_params(settings: BoostingSettings, seed: int) -> dict[str, Any]:
    """Map the settings to their Spark ML parameter names."""
    return {
        "stepSize": float(settings.learning_rate),
        "maxDepth": settings.max_depth,
        "subsamplingRate": float(settings.subsample),
        "featureSubsetStrategy": str(float(settings.feature_share)),
        "maxIter": settings.max_trees,
        "minWeightFractionPerNode": float(settings.min_leaf_share),
        "minInfoGain": float(settings.min_gain),
        "seed": seed,
    }


class _FitState(NamedTuple):
    """An in-progress fit: its existing trees (`earlier`) and its target tree count (`length`)."""

    settings: BoostingSettings
    rules: TreeRules
    earlier: list[Leaves]
    length: int


def _run_boosting_rounds(
    fits: Sequence[_FitState], seed: int, blocks: Blocks
) -> list[list[Node]]:
    """Train and return the additional trees for each fit. Only the row scores are re-cached after each round."""
    models = [list(fit.earlier) for fit in fits]
    new_trees = [[] for _ in fits]
    scores = None
    for step in range(max(fit.length - len(fit.earlier) for fit in fits)):
        next_tree_indices = {
            fit_index: len(model)
            for fit_index, model in enumerate(models)
            if len(model) < fits[fit_index].length
        }
        previous_scores = scores
        if step % RESCORE_INTERVAL_TREES:
            scores = blocks.beside(previous_scores).map(
                partial(
                    _update_scores,
                    {
                        fit_index: models[fit_index][-1:]
                        for fit_index in next_tree_indices
                    },
                )
            )
        else:
            scores = blocks.map(
                partial(
                    _scores,
                    {
                        fit_index: list(models[fit_index])
                        for fit_index in next_tree_indices
                    },
                )
            )
        rules = [fits[fit_index].rules for fit_index in next_tree_indices]
        seeds = [(seed, tree_index) for tree_index in next_tree_indices.values()]
        trees = grow_trees(
            blocks.beside(scores),
            partial(_compute_pseudo_residuals, list(next_tree_indices.items())),
            rules,
            seeds,
        )
        for (fit_index, tree_index), tree in zip(
            next_tree_indices.items(), trees, strict=True
        ):
            new_trees[fit_index].append(tree)
            models[fit_index].append(
                leaves_of(tree, _tree_weight(tree_index, fits[fit_index].settings))
            )
        if previous_scores:
            previous_scores.release()
    scores.release()
    return new_trees


def _scores(
    models: Mapping[int, Sequence[Leaves]], block: Block
) -> dict[int, np.ndarray]:
    return _update_scores(
        models, (block, dict.fromkeys(models, np.zeros(len(block.records), np.float32)))
    )


def _update_scores(
    models: Mapping[int, Sequence[Leaves]], scored: tuple[Block, dict]
) -> dict[int, np.ndarray]:
    finder = scored[0].finder()
    scores = {fit_index: scored[1][fit_index].copy() for fit_index in models}
    for fit_index, trees in models.items():
        for leaves in trees:
            finder.add_tree(scores[fit_index], leaves)
    return scores


def _compute_pseudo_residuals(
    numbers: Sequence[tuple[int, int]], scored: tuple[Block, dict]
) -> tuple[Block, Callable]:
    """Return the block and a function that computes each tree's regression targets.

    The first tree fits the signed labels; later trees fit the negative gradient of 2 log(1 + exp(-2 * sign * score)).
    """
    block, scores = scored

    def compute_targets(tree: int, rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
        fit_index, tree_index = numbers[tree]
        return (
            2 * (signs - np.tanh(scores[fit_index].take(rows))) if tree_index else signs
        )

    return block, compute_targets


def _compute_staged_losses(
    models: Sequence[Sequence[Leaves]], block: Block
) -> np.ndarray:
    """Return half the block's loss after each tree of each model, as arbitrary-precision fixed-point integers."""
    finder = block.finder()
    label_factors = -2 * signs_of(block.records).astype(float)
    staged_losses = []
    for trees in models:
        scores = np.zeros(finder.size)
        for leaves in trees:
            finder.add_tree(scores, leaves)
            negative_margins = label_factors * scores
            losses = np.maximum(negative_margins, 0) + np.log1p(
                np.exp(-np.abs(negative_margins))
            )
            staged_losses.append(
                int(np.rint(losses * LOSS_FIXED_POINT_SCALE).astype(np.int64).sum())
            )
    return np.array(staged_losses, object)


def _add_probability(model: Model, examples: DataFrame, name: str) -> DataFrame:
    output_params = {
        model.predictionCol: "",
        model.rawPredictionCol: "",
        model.probabilityCol: name,
    }
    return model.transform(examples, output_params).withColumn(
        name, vector_to_array(name)[1]
    )


def with_probability(model: Model, examples: DataFrame) -> DataFrame:
    """Replace `features` with the predicted purchase `probability`."""
    return _add_probability(model, examples, "probability").drop("features")


def scores_by_model(models: Mapping[str, Model], examples: DataFrame) -> DataFrame:
    """Score all examples with each named classifier in one pass, returning `label`, `model` and `probability`."""
    probability_columns = [f"probability_{index}" for index in range(len(models))]
    for column, model in zip(probability_columns, models.values(), strict=True):
        examples = _add_probability(model, examples, column)
    aliased_columns = [
        col(column).alias(name)
        for column, name in zip(probability_columns, models, strict=True)
    ]
    return examples.unpivot("label", aliased_columns, "model", "probability")
