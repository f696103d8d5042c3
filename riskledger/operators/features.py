"""Account features over lookback windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from riskledger.functions.numeric import safe_divide
from riskledger.operators.feature_table import FeatureTable, column_names
from riskledger.operators.ledger import CATEGORY_COLUMNS, Vocabulary
from riskledger.operators.lookback import filter_latest_window, filter_lookback_window
from riskledger.operators.measures import (
    Measure,
    entropy_from_counts,
    build_feature_measures,
    get_measures_by_name,
    summarise,
    left_join_fill_zeros,
)
from riskledger.operators.skew import KeyedRows, broadcast_if_small
from riskledger.settings import WINDOW_DAYS

MONEY_FLOW = (
    "tx_cnt",
    "in_cnt",
    "out_cnt",
    "in_out_ratio",
    "amt_in_sum",
    "amt_out_sum",
    "net_flow",
    "amt_abs_mean",
    "amt_abs_std",
    "amt_max",
)
BEHAVIOUR = (
    "active_days",
    "uniq_ctp",
    "self_ratio",
    "ourbank_ratio",
    "night_ratio",
    "peak_ratio",
)
COUNTERPARTY_CONCENTRATION = ("ctp_entropy", "ctp_herfindahl")
TIME_BIN_PROFILE = ("bin5_cnt", "bin5_top1_ratio", "bin5_entropy")
CATEGORY_PROFILE = (
    "channel_type_entropy",
    "channel_type_top1",
    "currency_bucket_entropy",
    "currency_bucket_top1",
)
WINDOW_COMPARISON = (
    "tx_cnt",
    "amt_in_sum",
    "amt_out_sum",
    "amt_abs_std",
    "active_days",
    "uniq_ctp",
    "night_ratio",
    "ctp_entropy",
)


def compute_window_features(
    window: KeyedRows, group_by: Sequence[str], vocabulary: Vocabulary, window_days: int
) -> FeatureTable:
    """Compute all unscaled model features for each group of window rows."""
    measures = build_feature_measures(vocabulary, window_days)
    measures_by_column = {
        column: measures[feature] for feature, column in column_names(measures).items()
    }
    # Redistribute hot-key rows: a hub account has nearly as many counterparties as rows, each counted separately.
    aggregated = window.with_hot_rows_dealt().aggregate(
        lambda df: summarise(df, group_by, measures_by_column)
    )
    return FeatureTable.from_columns(aggregated, tuple(measures))


def compute_latest_features(
    ledger: KeyedRows,
    accounts: DataFrame,
    vocabulary: Vocabulary,
    window_days: int = WINDOW_DAYS,
) -> FeatureTable:
    """Compute all model features over the latest window of distinct ``accounts``; those without rows get zeros."""
    table = compute_window_features(
        filter_latest_window(ledger, window_days, accounts),
        ["acct"],
        vocabulary,
        window_days,
    )
    return table.transform(lambda df: left_join_fill_zeros(accounts, df))


def compute_latest_metrics(
    ledger: KeyedRows, measure_names: Sequence[str], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the named measures for each account over the window ending on its last active day."""
    measures = get_measures_by_name(measure_names, window_days)
    return filter_latest_window(ledger, window_days).aggregate(
        lambda df: summarise(df, ["acct"], measures)
    )


def count_by_category(window: KeyedRows, categories: DataFrame) -> DataFrame:
    """Return ``cnt`` and ``share`` for every account and category, including zero counts.

    ``categories`` is the materialised output of `get_distinct_categories`. Only observed categories
    are aggregated, so the per-row cost doesn't depend on the total number of categories.
    """

    def count_by_prefix(df: DataFrame) -> DataFrame:
        entries = explode(
            map_from_arrays(lit([*CATEGORY_COLUMNS]), array(*CATEGORY_COLUMNS.values()))
        )
        value_counts = (
            df.select("acct", entries.alias("prefix", "value"))
            .groupBy("acct", "prefix", "value")
            .count()
        )
        count_map = map_from_entries(collect_list(struct("value", "count")))
        return value_counts.groupBy("acct", "prefix").agg(
            count_map.alias("used"), F.sum("count").alias("tx_cnt")
        )

    dense = window.aggregate(count_by_prefix).join(
        broadcast_if_small(categories, categories.count()), "prefix"
    )
    counts = dense.withColumn("cnt", zeroifnull(try_element_at("used", "category")))
    return counts.selectExpr(
        "acct", "prefix", "category", "cnt", "cnt / tx_cnt AS share"
    )


def compute_daily_flow_profile(window: KeyedRows) -> DataFrame:
    """Compute each account's daily activity concentration and same-day pass-through metrics.

    Pass-through accounts tend to transact in short bursts and hold no balance overnight.
    ``pass_through_ratio`` is the share of inflow matched by outflow on the same day.
    Inflow and outflow include only positive amounts and exclude self-transfers.
    """
    amount_template = "CASE WHEN txn_amt > 0 AND NOT counterparty <=> acct THEN {} END"
    daily_measures = {
        "tx_cnt": Measure("count(*)"),
        "received": Measure(f"sum({amount_template.format('amt_in')})"),
        "paid": Measure(f"sum({amount_template.format('amt_out')})"),
    }
    pass_through_amount = least("received", "paid")
    account_aggs = [
        entropy_from_counts("tx_cnt").alias("day_entropy"),
        (F.max("tx_cnt") / F.sum("tx_cnt")).alias("busiest_day_share"),
        count_if(pass_through_amount > 0).alias("pass_through_days"),
        safe_divide(F.sum(pass_through_amount), F.sum("received")).alias(
            "pass_through_ratio"
        ),
    ]

    def build_profile(df: DataFrame) -> DataFrame:
        return (
            summarise(df, ["acct", "txn_day"], daily_measures)
            .groupBy("acct")
            .agg(*account_aggs)
        )

    return window.aggregate(build_profile)


def compute_anchor_profile(
    ledger: KeyedRows, keys: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Summarise each key's money flow and behaviour before its anchor day, for manual review.

    ``quiet_days`` is the number of days from the window's last transfer to the anchor, or null for an empty window.
    """
    anchors = keys.select("acct", "event_day")
    measures = {"quiet_days": Measure("min(delta_days)")} | get_measures_by_name(
        MONEY_FLOW + BEHAVIOUR, window_days
    )
    summary = filter_lookback_window(ledger, anchors, window_days).aggregate(
        lambda df: summarise(df, ["acct"], measures)
    )
    return left_join_fill_zeros(anchors, summary).withColumn(
        "quiet_days", when(col("tx_cnt") > 0, col("quiet_days"))
    )


def compare_windows(
    ledger: KeyedRows,
    keys: DataFrame,
    lengths: Sequence[int],
    measure_names: Sequence[str] = WINDOW_COMPARISON,
) -> DataFrame:
    """Compute the named measures for each key and lookback length (``window_days``).

    The longest window is shuffled once; its rows are then exploded into the shorter windows.
    """
    exploded_lengths = explode(lit(sorted(set(lengths))))
    group_by = ["acct", "window_days"]
    measures = get_measures_by_name(measure_names, max(lengths))

    def summarise_windows(df: DataFrame) -> DataFrame:
        return summarise(
            df.withColumn("window_days", exploded_lengths).where(
                "delta_days <= window_days"
            ),
            group_by,
            measures,
        )

    summary = filter_lookback_window(
        ledger, keys.select("acct", "event_day"), max(lengths)
    ).aggregate(summarise_windows)
    return left_join_fill_zeros(
        keys.select("acct", exploded_lengths.alias("window_days"), "label"),
        summary,
        group_by,
    )
