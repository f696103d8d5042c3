"""Select the training and scoring accounts and assign each an anchor day.

Features are computed over the days before the anchor day, ``event_day``. Alerted accounts are anchored
on their alert day; all other accounts on the day after their last transfer.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    min_by,
    when,
)

from riskledger.functions.days import day_after
from riskledger.functions.text import clean_id
from riskledger.operators.ledger import payer_and_payee
from riskledger.operators.measures import (
    ENTROPY,
    Measure,
    get_measures_by_name,
    spread,
    summarise,
)
from riskledger.operators.ordering import (
    take_first_rows,
    add_row_numbers,
    seeded_random_order,
)
from riskledger.operators.skew import KeyedRows
from riskledger.settings import SEED
from riskledger.workspace import checkpoint

KEY_COLUMNS = ("acct", "event_day", "label", "is_unlabeled")
ACTIVITY_COLUMNS = ("tx_cnt", "uniq_ctp", "bin5_entropy", "amt_abs_std")
# Accounts are bucketed into log-scale volume tiers about 1% wide, giving at most a few thousand tiers.
TIERS_PER_DOUBLING = 64


def filter_valid_alerts(alerts: DataFrame) -> DataFrame:
    """Filter batch or streaming alerts to those with a non-null account and day.

    ``line_no`` is the alert's position in the source. It falls back to the event date if the column is missing.
    """
    order_column = "line_no" if "line_no" in alerts.columns else "event_date"
    return alerts.select(
        col(order_column).alias("line_no"),
        clean_id(col("acct")).alias("acct"),
        col("event_date").alias("event_day"),
    ).where("acct IS NOT NULL AND event_day IS NOT NULL")


def get_first_alerts(alerts: DataFrame) -> DataFrame:
    """Return each account's first valid alert in source order, along with its valid alert count."""
    return (
        filter_valid_alerts(alerts)
        .groupBy("acct")
        .agg(
            min_by("event_day", "line_no").alias("event_day"),
            F.min("line_no").alias("first_line_no"),
            count("*").alias("alert_cnt"),
        )
    )


def positive_keys(alerts: DataFrame) -> DataFrame:
    """Return one key with label 1 per alerted account, anchored at its first valid alert."""
    return _with_label(get_first_alerts(alerts), 1).select(*KEY_COLUMNS)


def get_listed_accounts(predict_list: DataFrame) -> DataFrame:
    """Return the distinct cleaned account ids in the prediction list."""
    return predict_list.select(clean_id(col("acct")).alias("acct")).dropna().distinct()


def get_last_transaction_days(transfers: DataFrame) -> DataFrame:
    """Return ``last_txn_day`` for every payer and payee, or null if none of its transfers has a date."""
    account_days = transfers.select(
        explode(array(*payer_and_payee())).alias("acct"), "txn_date"
    )
    return (
        account_days.where("acct IS NOT NULL")
        .groupBy("acct")
        .agg(F.max("txn_date").alias("last_txn_day"))
    )


def compute_account_activity(ledger: KeyedRows) -> DataFrame:
    """Compute activity measures and ``last_txn_day`` over each account's full history."""
    measures = get_measures_by_name(ACTIVITY_COLUMNS) | {
        "bin5_entropy": spread(ENTROPY, "min5_bin"),
        "last_txn_day": Measure("max(txn_day)"),
    }
    return ledger.aggregate(lambda df: summarise(df, ["acct"], measures))


def get_unlabeled_candidates(activity: DataFrame, positives: DataFrame) -> DataFrame:
    """Return the active accounts without a valid alert, each with its anchor day and label 0."""
    return _as_unlabeled(activity.join(positives, "acct", "left_anti"))


def select_hard_negatives(
    ledger: KeyedRows, roster: DataFrame, neg_pos_ratio: float
) -> DataFrame:
    """Select the most active candidates as negatives: ``neg_pos_ratio`` per positive, and at least one.

    Highly active accounts most resemble misused ones, so they are more informative than a random
    sample. ``pick_no`` is the activity rank. Only accounts at or above the cutoff tier are
    aggregated and sorted. ``roster`` is read several times and should be checkpointed.
    """
    cutoff = _find_tier_cutoff(roster, neg_pos_ratio)
    eligible = roster.where(_volume_tier() >= cutoff.tier).select("acct")
    activity = checkpoint(
        _as_unlabeled(
            compute_account_activity(
                ledger.restrict(eligible, cutoff.above + cutoff.contenders)
            )
        )
    )
    ranked = add_row_numbers(activity, _order_by_activity_desc(), "pick_no").rows
    return ranked.where(col("pick_no") <= cutoff.above + cutoff.open_places).select(
        *KEY_COLUMNS, "pick_no"
    )


def build_candidate_keys(volumes: DataFrame, positives: DataFrame) -> DataFrame:
    """Build a candidate training key for every account in `aggregate_account_volumes` or ``positives``."""
    accounts = volumes.join(positives, "acct", "full").fillna(
        {"label": 0, "is_unlabeled": 1}
    )
    return accounts.withColumn(
        "event_day", coalesce("event_day", day_after(col("last_txn_day")))
    )


def training_keys(
    ledger: KeyedRows, roster: DataFrame, neg_pos_ratio: float
) -> DataFrame:
    """Return all positives and their hard negatives, each with the account's ``last_txn_day``.

    Volume alone selects or rejects nearly every candidate. The expensive tie-breakers are computed
    only for the cutoff tier, which avoids shuffling the rest of the ledger.
    ``roster`` is read several times and should be checkpointed.
    """
    columns = [*KEY_COLUMNS, "last_txn_day"]
    cutoff = _find_tier_cutoff(roster, neg_pos_ratio)
    preselected = roster.where(
        (col("label") == 1) | (_volume_tier() > cutoff.tier)
    ).select(*columns)
    if not cutoff.open_places:
        return preselected
    tier_activity = compute_account_activity(
        ledger.restrict(
            roster.where(_volume_tier() == cutoff.tier).select("acct"),
            cutoff.contenders,
        )
    )
    tier_negatives = _as_unlabeled(
        take_first_rows(
            tier_activity,
            _order_by_activity_desc(),
            cutoff.open_places,
            cutoff.contenders,
        )
    )
    return preselected.union(tier_negatives.select(*columns))


def predict_anchors(
    predict_list: DataFrame, last_days: DataFrame, table_last_day: int | None
) -> DataFrame:
    """Anchor each listed account on the day after its ``last_txn_day``, or after ``table_last_day`` if null."""
    listed = get_listed_accounts(predict_list).join(
        last_days.select("acct", "last_txn_day"), "acct", "left"
    )
    return listed.withColumns(
        {
            "event_day": _anchor_day(table_last_day),
            "seen": col("last_txn_day").isNotNull(),
        }
    )


def sample_accounts(
    last_days: DataFrame, size: int, table_last_day: int | None, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``size`` accounts, or all if there are fewer, as ``picked``.

    Sampling is uniform and deterministic given the ids and the seed.
    """
    numbered = add_row_numbers(
        last_days, seeded_random_order(seed, "sample"), "draw_no"
    )
    sample_size = lit(min(size, numbered.size)).cast("long")
    return numbered.rows.select(
        "acct",
        _anchor_day(table_last_day).alias("event_day"),
        sample_size.alias("sample_size"),
        (col("draw_no") <= sample_size).alias("picked"),
    )


class _TierCutoff(NamedTuple):
    """The cutoff volume tier, the candidate counts above and within it, and the number left to select."""

    tier: int
    above: int
    contenders: int
    open_places: int


def _find_tier_cutoff(roster: DataFrame, neg_pos_ratio: float) -> _TierCutoff:
    tier_sizes = dict(roster.groupBy(_volume_tier()).count().collect())
    target_count = _target_negative_count(tier_sizes.pop(None, 0), neg_pos_ratio)
    count_above = 0
    for tier, size in sorted(tier_sizes.items(), reverse=True):
        if count_above + size > target_count:
            return _TierCutoff(tier, count_above, size, target_count - count_above)
        count_above += size
    return _TierCutoff(-1, count_above, 0, 0)


def _volume_tier() -> Column:
    return when(col("label") == 0, floor(log2("tx_cnt") * TIERS_PER_DOUBLING))


def _target_negative_count(num_positives: int, neg_pos_ratio: float) -> int:
    return max(1, int(num_positives * Fraction(str(neg_pos_ratio))))


def _order_by_activity_desc() -> list[Column]:
    """Order by descending activity. Doubles are rounded so floating-point summation order can't break ties."""
    return [
        desc("tx_cnt"),
        desc("uniq_ctp"),
        F.round("bin5_entropy", 9).desc(),
        F.round("amt_abs_std", 6).desc(),
        asc("acct"),
    ]


def _as_unlabeled(accounts: DataFrame) -> DataFrame:
    return _with_label(accounts, 0).withColumn(
        "event_day", day_after(col("last_txn_day"))
    )


def _anchor_day(table_last_day: int | None) -> Column:
    return day_after(coalesce("last_txn_day", lit(table_last_day)))


def _with_label(keys: DataFrame, label: int) -> DataFrame:
    return keys.withColumns({"label": lit(label), "is_unlabeled": lit(1 - label)})
