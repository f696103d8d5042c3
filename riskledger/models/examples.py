"""Build per-account training examples: model inputs, sample weights and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.ordering import add_row_numbers, seeded_random_order
from riskledger.settings import ScoringSettings


def assemble_model_inputs(table: FeatureTable) -> DataFrame:
    """Return the id columns and ``inputs``, an array of the features with nulls and NaNs replaced by 0.

    Casting to single precision prevents rounding noise in distributed sums from affecting tree splits.
    """
    feature_exprs = ", ".join(
        f"float(coalesce(nanvl(`{column}`, 0), 0))" for column in table.columns.values()
    )
    return table.frame.selectExpr(
        *table.id_columns, f"array({feature_exprs}) AS inputs"
    )


def with_weights(train: DataFrame, unlabeled_weight: float) -> DataFrame:
    """Add a sample ``weight``: 1 for alerted accounts, ``unlabeled_weight`` for unlabeled ones."""
    return train.withColumn(
        "weight", when(col("label") == 1, 1.0).otherwise(float(unlabeled_weight))
    )


def with_folds(train: DataFrame, fold_count: int, seed: int) -> DataFrame:
    """Add a stratified, 1-based ``fold`` by assigning each label's shuffled accounts round-robin.

    Within a label, fold sizes differ by at most 1. The assignment depends only on ids, labels and seed.
    """
    numbered = add_row_numbers(
        train, ["label", *seeded_random_order(seed, "folds")], "fold"
    ).rows
    return numbered.withColumn("fold", ((col("fold") - 1) % fold_count + 1).cast("int"))


def with_systematic_holdout(train: DataFrame, step: int) -> DataFrame:
    """Flag every ``step``-th account per label, in id order, as ``held_out``; any system can reproduce this split."""
    numbered = add_row_numbers(train, ["label", "acct"], "seat").rows
    unlabeled_count = train.where("label = 0").count()
    return numbered.withColumn(
        "held_out", (col("seat") - col("label") * unlabeled_count) % step == 0
    ).drop("seat")


def build_cv_examples(train: FeatureTable, settings: ScoringSettings) -> DataFrame:
    """Return ``acct``, ``label``, ``inputs``, ``fold`` and ``weight``, ready for cross-validation."""
    examples = assemble_model_inputs(train).select("acct", "label", "inputs")
    examples_with_folds = with_folds(examples, settings.folds, settings.seed)
    return with_weights(examples_with_folds, settings.unlabeled_weight)
