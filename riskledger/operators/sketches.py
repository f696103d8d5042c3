"""Single-pass approximations with known error bounds, for when the exact operators are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from riskledger.functions.days import days_between
from riskledger.functions.numeric import finite
from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.metrics import with_pooled_fold
from riskledger.operators.scaling import select_capped_features
from riskledger.operators.skew import get_shuffle_partitions
from riskledger.settings import AMOUNT_QUANTILE, CAP_QUANTILES, FLAG_RATE, WINDOW_DAYS

# A counterparty sketch keeps about 2 ** 14 hashes: exact below that, within about 0.8% above.
SKETCH_BITS = 14
# More sketches take longer to merge; with fewer, a retried task has to re-read more of the table.
SKETCHES_PER_CORE = 8


def estimate_amount_cap(
    transfers: DataFrame, quantile: float = AMOUNT_QUANTILE, rank_error: float = 1e-4
) -> DataFrame:
    """Return one row with the exact ``amount_cnt`` and the estimated ``cap``."""
    abs_amount = F.abs(finite(col("txn_amt")))
    cap = _approx_quantiles(abs_amount, quantile, rank_error)
    return _limit_partitions(transfers).agg(
        count(abs_amount).alias("amount_cnt"), cap.alias("cap")
    )


def estimate_feature_caps(
    train: FeatureTable,
    quantiles: tuple[float, float] = CAP_QUANTILES,
    rank_error: float = 5e-4,
) -> DataFrame:
    """Estimate ``low_cap`` and ``high_cap`` of every capped feature that has a non-null value."""
    feature_values = (
        train.conform(select_capped_features(train.features))
        .cells()
        .where("value IS NOT NULL")
    )
    estimates = (
        _limit_partitions(feature_values)
        .groupBy("feature")
        .agg(
            count("*").alias("value_cnt"),
            _approx_quantiles(col("value"), list(quantiles), rank_error).alias("caps"),
        )
    )
    return estimates.selectExpr(
        "feature", "value_cnt", "caps[0] AS low_cap", "caps[1] AS high_cap"
    )


def estimate_flag_threshold(
    scores: DataFrame, score_col: str, rate: float = FLAG_RATE, rank_error: float = 1e-3
) -> float:
    """Estimate the score threshold that flags the top ``rate`` fraction of accounts; 1 if there are no scores."""
    threshold = (
        _limit_partitions(scores)
        .agg(_approx_quantiles(col(score_col), 1 - rate, rank_error))
        .first()[0]
    )
    return 1.0 if threshold is None else threshold


def flag_by_threshold(scores: DataFrame, score_col: str, threshold: float) -> DataFrame:
    """Add ``threshold`` and ``predict`` without sorting. Tied scores get the same prediction."""
    return scores.withColumns(
        {
            "threshold": lit(threshold),
            "predict": (col(score_col) >= threshold).cast("int"),
        }
    )


def estimate_fold_auc(
    scores: DataFrame, score_col: str, max_error: float = 0.002
) -> DataFrame:
    """Estimate the AUC of every fold, and the pooled AUC of all accounts as fold 0.

    Each label's scores are replaced by evenly spaced quantiles. That shifts each cumulative
    distribution by at most half of ``max_error``, so the AUC error is at most ``max_error`` however
    tightly the scores cluster.
    """
    num_points = math.ceil(2 / max_error)
    levels = expr(
        f"array({', '.join(f'{(i + 0.5) / num_points}D' for i in range(num_points))})"
    )
    quantile_points = (
        with_pooled_fold(_limit_partitions(scores))
        .groupBy("fold", "label")
        .agg(
            count(score_col).alias("accounts"),
            _approx_quantiles(col(score_col), levels, max_error / 4).alias("points"),
        )
        .select("fold", "label", "accounts", explode_outer("points").alias("point"))
    )

    # Each fold now has a fixed number of rows, so the window partitions are bounded.
    is_positive = col("label") == 1
    cumulative = Window.partitionBy("fold").orderBy("point")
    ties = cumulative.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = (
        count_if(~is_positive).over(cumulative) - count_if(~is_positive).over(ties) / 2
    )
    positives, negatives = (
        F.max(when(cond, col("accounts")).otherwise(0))
        for cond in (is_positive, ~is_positive)
    )
    auc = when(
        least(positives, negatives) > 0,
        avg(when(is_positive, col("beaten"))) / num_points,
    )
    by_fold = quantile_points.withColumn("beaten", negatives_below).groupBy("fold")
    return by_fold.agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def estimate_hubs(ledger: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every account with at least ``share`` of the ledger rows, and none with under half that.

    A frequent-items sketch tracks a fixed number of accounts with an error below a quarter of
    ``share``, so a cutoff at three quarters of ``share`` satisfies both guarantees.
    """
    cutoff = 0.75 * share
    top_k = call_function(
        "approx_top_k",
        col("acct"),
        lit(math.ceil(2 / share)),
        lit(math.ceil(20 / share)),
    )
    summary = _limit_partitions(ledger).agg(
        top_k.alias("frequent"), count("*").alias("ledger_rows")
    )
    candidates = summary.select(
        inline("frequent").alias("acct", "est_rows"), "ledger_rows"
    )
    return candidates.where(col("est_rows") >= cutoff * col("ledger_rows"))


def build_daily_counterparty_sketches(ledger: DataFrame) -> DataFrame:
    """Summarise each account and day as ``tx_cnt`` and a mergeable ``sketch`` of its counterparties."""
    return ledger.groupBy("acct", "txn_day").agg(
        count("*").alias("tx_cnt"),
        theta_sketch_agg("counterparty", SKETCH_BITS).alias("sketch"),
    )


def estimate_counterparties(
    daily_sketches: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate each account's distinct counterparties, all-time and in its latest window, from daily sketches."""

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))

    is_recent = days_between("txn_day", "last_txn_day") < window_days
    return (
        daily_sketches.withColumn(
            "last_txn_day", F.max("txn_day").over(Window.partitionBy("acct"))
        )
        .groupBy("acct")
        .agg(
            F.sum("tx_cnt").alias("tx_cnt"),
            estimate_distinct(col("sketch")).alias("uniq_ctp_all"),
            estimate_distinct(when(is_recent, col("sketch"))).alias(
                f"uniq_ctp_{window_days}"
            ),
        )
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, so the number of sketches to merge doesn't grow with the table."""
    spark = df.sparkSession
    # Before executors have been allocated, the shuffle partition count is the better estimate of cluster size.
    return df.coalesce(
        SKETCHES_PER_CORE
        * max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def _approx_quantiles(
    value: Column, levels: Column | float | list[float], rank_error: float
) -> Column:
    """Return a quantile aggregate accurate to half of ``rank_error``, leaving margin for merging many sketches."""
    return percentile_approx(value, levels, math.ceil(2 / rank_error))
