"""Scale heavy-tailed count and amount features: cap (winsorise) them, then apply a log transform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskledger.functions.numeric import clamp, log_scale, signed_log_scale
from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.quantiles import exact_quantiles
from riskledger.settings import CAP_QUANTILES

# Features that are capped and then log-scaled, in feature table order.
LOG_FEATURES = (
    "tx_cnt",
    "in_cnt",
    "out_cnt",
    "amt_in_sum",
    "amt_out_sum",
    "amt_abs_mean",
    "amt_abs_std",
    "amt_max",
    "active_days",
    "uniq_ctp",
)
SIGNED_LOG_FEATURES = ("net_flow",)
# Category counts are capped but not log-scaled; category shares are left unchanged.
CATEGORY_PREFIXES = ("chan_", "ccy_")
SHARE_MARKER = "pct_"

Caps = Mapping[str, tuple[float | None, float | None]]


def select_capped_features(features: Sequence[str]) -> list[str]:
    """Select the features to cap."""

    def is_category_count(feature: str) -> bool:
        return feature.startswith(CATEGORY_PREFIXES) and SHARE_MARKER not in feature

    return [
        name
        for name in features
        if name in LOG_FEATURES + SIGNED_LOG_FEATURES or is_category_count(name)
    ]


def fit_caps(
    table: FeatureTable, quantiles: tuple[float | None, float | None] = CAP_QUANTILES
) -> Caps:
    """Compute the exact lower and upper quantile of each capped feature that has a finite value.

    A quantile of None leaves that side unbounded.
    """
    features = select_capped_features(table.features)
    columns = table.columns
    levels = [level for level in quantiles if level is not None]
    feature_quantiles = exact_quantiles(
        table.frame, [columns[feature] for feature in features], levels
    )
    return {
        feature: tuple(
            None if level is None else values[levels.index(level)]
            for level in quantiles
        )
        for feature, values in zip(features, feature_quantiles)
        if values is not None
    }


def caps_from_table(saved_caps: DataFrame, features: Sequence[str]) -> Caps:
    """Read the caps of ``features`` from a table with one row per feature."""
    selected_caps = saved_caps.where(col("feature").isin(*features)).select(
        "feature", "low_cap", "high_cap"
    )
    rows = selected_caps.take(len(features) + 1)
    caps = {feature: (low, high) for feature, low, high in rows}
    if len(caps) < len(rows):
        raise ValueError("the saved caps name a feature more than once")
    return caps


@dataclass(frozen=True)
class FeatureScaler:
    """A fitted scaler that can be applied to any feature table. The default instance is a no-op."""

    caps: Caps = field(default_factory=dict)
    log_features: tuple[str, ...] = ()
    signed_log_features: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train: FeatureTable,
        quantiles: tuple[float | None, float | None] = CAP_QUANTILES,
    ) -> FeatureScaler:
        """Fit on the training table only, so that scoring data never leaks into training values."""
        return cls.from_caps(train.features, fit_caps(train, quantiles))

    @classmethod
    def from_caps(cls, features: Sequence[str], caps: Caps) -> FeatureScaler:
        """Build a scaler from existing caps and the default log transforms."""
        return cls(
            caps,
            tuple(name for name in features if name in LOG_FEATURES),
            tuple(name for name in features if name in SIGNED_LOG_FEATURES),
        )

    def scaling_of(self, feature: str) -> str:
        """Return the transform applied to a feature after capping: ``log``, ``signed_log`` or ``none``."""
        if feature in self.log_features:
            return "log"
        return "signed_log" if feature in self.signed_log_features else "none"

    def apply(self, table: FeatureTable) -> FeatureTable:
        """Cap and then log-scale. Features missing from the table are ignored, and nulls are preserved."""
        log_transforms = {"log": log_scale, "signed_log": signed_log_scale}
        cap_exprs, log_exprs = {}, {}
        for feature, column in table.columns.items():
            if feature in self.caps:
                cap_exprs[column] = clamp(col(column), *self.caps[feature])
            if log_transform := log_transforms.get(self.scaling_of(feature)):
                log_exprs[column] = log_transform(col(column))
        return table.transform(
            lambda df: df.withColumns(cap_exprs).withColumns(log_exprs)
        )
