"""Configuration for the feature engineering and scoring stages."""

from __future__ import annotations

from dataclasses import dataclass, replace

SEED = 42
WINDOW_DAYS = 60
AMOUNT_QUANTILE = 0.995
CAP_QUANTILES = (0.005, 0.995)
FLAG_RATE = 0.067


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for cohort selection and feature engineering.

    Attributes:
        window_days: Length of the feature lookback window before an account's anchor day.
        wider_window_days: Fallback lookback used when no account has a row within ``window_days``.
        neg_pos_ratio: Number of unlabelled training accounts per alerted account.
        amount_quantile: Quantile of the absolute amounts at which every amount is clipped.
        cap_quantiles: Lower and upper quantiles at which count and monetary features are capped.
    """

    window_days: int = WINDOW_DAYS
    wider_window_days: int = 90
    neg_pos_ratio: float = 20.0
    amount_quantile: float = AMOUNT_QUANTILE
    cap_quantiles: tuple[float | None, float | None] = CAP_QUANTILES

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters and execution settings for a gradient-boosted tree classifier.

    Attributes:
        max_trees: Maximum number of trees per model.
        learning_rate: Shrinkage factor applied to each tree.
        max_depth: Maximum tree depth; a depth of six gives at most 64 leaves.
        min_rows_per_leaf: Minimum number of training accounts per leaf.
        feature_fraction: Fraction of features sampled for each tree.
        max_bins: Maximum number of candidate split thresholds per feature.
        patience: Consecutive trees without a validation AUC improvement before early stopping.
        shard_rows: Maximum number of accounts a task holds at a time. Does not affect the model.
        staggered_above: Account count above which training is pipelined: a tree's splits are chosen while the
            previous ``max_depth`` trees are still growing. This takes one Spark job per tree instead of one per level.
        fits_at_once: Number of concurrent fits sharing the cluster's cores. Does not affect the model.
    """

    max_trees: int = 2000
    learning_rate: float = 0.03
    max_depth: int = 6
    min_rows_per_leaf: int = 40
    feature_fraction: float = 0.8
    max_bins: int = 32
    patience: int = 100
    shard_rows: int = 100_000
    staggered_above: int = 100_000
    fits_at_once: int = 1

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience, self.shard_rows, self.fits_at_once) < 1:
            raise ValueError(
                "max_trees, patience, shard_rows and fits_at_once must be at least 1"
            )


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for ensemble training and account flagging.

    Attributes:
        boosting: Boosting settings shared by all ensemble members.
        folds: Number of cross-validation folds, with one first-stage model per fold.
        seed: Random seed for fold assignment; the model that holds out fold ``f`` uses ``seed + f``.
        unlabeled_weight: Sample weight of an account without an alert. It is below 1 because
            some of those accounts are misused but were never reported.
        band_quantiles: Out-of-fold score quantiles that bound the second-stage training set.
        band_seeds: One second-stage model is trained per seed.
        blend_weight: Weight of the calibrated first-stage score in the final score.
        flag_rate: Fraction of scored accounts to flag.
        rate_shift: Adjustment added to ``flag_rate``.
    """

    boosting: BoostingSettings = BoostingSettings()
    folds: int = 5
    seed: int = SEED
    unlabeled_weight: float = 0.3
    band_quantiles: tuple[float, float] = (0.03, 0.15)
    band_seeds: tuple[int, ...] = (42, 73, 101, 137)
    blend_weight: float = 0.65
    flag_rate: float = FLAG_RATE
    rate_shift: float = 0.0

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("folds must be at least 2")
        if not self.band_seeds:
            raise ValueError("band_seeds must name at least one seed")

    def shared_by(self, num_runs: int) -> ScoringSettings:
        """Return per-run settings for ``num_runs`` concurrent training runs."""
        return replace(
            self,
            boosting=replace(
                self.boosting, fits_at_once=self.boosting.fits_at_once * num_runs
            ),
        )
