"""Test keys, windows and features on small inputs against hand-computed values."""

import pytest

from riskledger.operators import keys
from riskledger.operators.ledger import (
    build_account_ledger,
    fit_vocabulary,
    build_ledger_with_profile,
)
from riskledger.operators.measures import entropy_from_counts
from riskledger.plans.feature_job import Cohort
from riskledger.queries.accounts import fallback_account_sample
from riskledger.settings import FeatureSettings
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.tables import ALERT_SCHEMA, TRANSFER_SCHEMA
from tests.awkward_tables import make_transfer
from tests.comparison import rows

TRANSFERS = [
    ("A", "01", "B", "02", "N", 100.0, 10, "09:02:00", "TWD", "01", 10),
    ("A", "01", "B", "02", "N", 300.0, 10, "09:07:00", "TWD", "02", 10),
    ("C", "02", "A", "01", "UNK", 50.0, 40, "23:30:00", "JPY", None, 40),
    ("A", "01", "A", "01", "Y", 20.0, 69, "12:00:00", "TWD", "01", 69),
    ("A", "01", "C", "02", "N", 300.0, 70, "05:59:00", "TWD", "01", 70),
    ("B", "02", "A", "01", "N", 10.0, 9, "06:00:00", "USD", "03", 9),
]
# Account A's lookback window covers days 10 to 69; its self-transfer is counted twice.
EXPECTED_FEATURES_A = {
    "tx_cnt": 5,
    "in_cnt": 2,
    "out_cnt": 3,
    "amt_in_sum": 70,
    "amt_out_sum": 420,
    "amt_abs_mean": 98,
    "amt_abs_std": 105.147515,
    "amt_max": 300,
    "active_days": 3,
    "uniq_ctp": 3,
    "self_ratio": 0.4,
    "ourbank_ratio": 1,
    "night_ratio": 0.2,
    "peak_ratio": 0.4,
    "net_flow": -350,
    "in_out_ratio": 2 / 3,
    "chan_01": 3,
    "chan_02": 1,
    "chan_03": 0,
    "chan_UNK": 1,
    "chan_pct_chan_01": 0.6,
    "chan_pct_chan_02": 0.2,
    "chan_pct_chan_03": 0,
    "chan_pct_chan_UNK": 0.2,
    "ccy_OTHER": 1,
    "ccy_TWD": 4,
    "ccy_USD": 0,
    "ccy_pct_ccy_OTHER": 0.2,
    "ccy_pct_ccy_TWD": 0.8,
    "ccy_pct_ccy_USD": 0,
    "ctp_entropy": 1.054920,
    "ctp_herfindahl": 0.36,
    "bin5_cnt": 4,
    "bin5_top1_ratio": 0.4,
    "bin5_entropy": 1.332179,
    "channel_type_entropy": 0.950271,
    "channel_type_top1": 0.6,
    "currency_bucket_entropy": 0.500402,
    "currency_bucket_top1": 0.8,
}


def build_cohort(spark, transfers, alerts, **settings):
    ledger = build_account_ledger(
        create_small_dataframe(spark, transfers, TRANSFER_SCHEMA)
    )
    return Cohort.choose(
        ledger,
        create_small_dataframe(spark, alerts, ALERT_SCHEMA),
        settings=FeatureSettings(**settings),
    )


def test_all_features_match_hand_computed_values(spark):
    ledger, profile = build_ledger_with_profile(
        create_small_dataframe(spark, TRANSFERS, TRANSFER_SCHEMA)
    )
    alerts_df = create_small_dataframe(spark, [(1, "A", 70)], ALERT_SCHEMA)
    predict_list_df = create_small_dataframe(spark, zip("BZB"), "acct string")
    table = Cohort.choose(ledger, alerts_df, predict_list_df).features(
        profile.vocabulary
    )
    values = {
        (row.side, row.acct): [row[name] for name in table.features]
        for row in table.wide().collect()
    }

    assert profile.amount_cap == 300
    assert table.features == tuple(EXPECTED_FEATURES_A)
    assert set(values) == {
        ("train", "A"),
        ("train", "B"),
        ("train", "C"),
        ("predict", "B"),
        ("predict", "Z"),
    }
    assert values["train", "A"] == pytest.approx(
        list(EXPECTED_FEATURES_A.values()), abs=1e-6
    )
    assert values["predict", "B"] == values["train", "B"]
    assert set(values["predict", "Z"]) == {0}


@pytest.mark.parametrize(
    ("alerts", "ratio", "expected"),
    [
        ([(1, "A", 70)], 20, [("A", 70, 1), ("B", 11, 0), ("C", 71, 0)]),
        ([(1, "A", 70)], 1, [("A", 70, 1), ("B", 11, 0)]),
        ([(1, "A", None)], 20, [("A", 71, 0)]),
        (
            [(1, "A", 70), (2, "B", 1), (3, "C", 2)],
            20,
            [("A", 70, 1), ("B", 1, 1), ("C", 2, 1)],
        ),
    ],
    ids=["all candidates", "busiest candidate", "no positives", "no candidates"],
)
def test_training_keys(spark, alerts, ratio, expected):
    assert (
        rows(
            build_cohort(spark, TRANSFERS, alerts, neg_pos_ratio=ratio).keys,
            "acct",
            "event_day",
            "label",
        )
        == expected
    )


@pytest.mark.parametrize("scale", [None, "as_at_scale"])
def test_volume_ties_break_by_counterparty_count_then_id(spark, request, scale):
    if scale:
        request.getfixturevalue(scale)
    tied_transfers = [
        make_transfer(f"alike-{i:02d}", None, 5) for i in range(60) for _ in range(200)
    ]
    other_transfers = [make_transfer("busiest", None, 5)] * 201 + [
        make_transfer("sociable", "sociable", 5)
    ] * 100
    keys_df = build_cohort(
        spark, tied_transfers + other_transfers, [(1, "alike-00", 9)], neg_pos_ratio=4
    ).keys
    assert rows(keys_df.where("label = 0"), "acct") == list(
        zip(["alike-01", "alike-02", "busiest", "sociable"])
    )


@pytest.mark.parametrize(
    ("deltas", "kept", "warning"),
    [
        ([0, 1, 60, 61], [1, 60], None),
        ([-1, 75, 100], [75], "90 days"),
        ([0, 100, 164], [100, 164], "all history"),
    ],
)
def test_lookback_window_widens_only_when_empty(spark, caplog, deltas, kept, warning):
    transfers = [make_transfer("A", None, 200 - delta) for delta in deltas]
    cohort = build_cohort(spark, transfers, [(1, "A", 200)])
    vocabulary = fit_vocabulary(
        create_small_dataframe(spark, transfers, TRANSFER_SCHEMA)
    )

    assert rows(cohort.window().rows(), "delta_days") == list(zip(kept))
    assert cohort.features(vocabulary).frame.first().active_days == len(kept)
    assert (
        (f"looking back over {warning}" in caplog.text)
        if warning
        else ("looking back" not in caplog.text)
    )


def test_positive_keys_use_file_order_or_fall_back_to_earliest_alert(spark):
    alerts_df = create_small_dataframe(
        spark, [(1, "A", 50), (2, "A", 20)], ALERT_SCHEMA
    )
    assert keys.positive_keys(alerts_df).first().event_day == 50
    assert keys.positive_keys(alerts_df.drop("line_no")).first().event_day == 20


def test_missing_optional_columns_use_defaults(spark):
    minimal_df = create_small_dataframe(
        spark,
        [("A", "B", 3, 7.0)],
        "from_acct string, to_acct string, txn_date int, txn_amt double",
    )
    ledger_df = build_account_ledger(minimal_df).rows()
    assert rows(
        ledger_df,
        "acct",
        "is_self_txn_num",
        "is_our_bank",
        "channel_type",
        "currency_bucket",
        "min5_bin",
    ) == [
        ("A", -1, 0, "UNK", "OTHER", None),
        ("B", -1, 0, "UNK", "OTHER", None),
    ]


def test_rejects_high_cardinality_channel_column(spark):
    with pytest.raises(ValueError, match="too many"):
        fit_vocabulary(spark.range(6000).selectExpr("string(id) AS channel_type"))


def test_entropy_from_counts(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 2), ("a", 1), ("a", 1), ("a", 0), ("b", 0)], "acct string, n int"
    )
    entropy_df = counts_df.groupBy("acct").agg(
        entropy_from_counts("n").alias("entropy")
    )
    assert rows(entropy_df) == [("a", pytest.approx(1.039721)), ("b", 0)]


@pytest.mark.usefixtures("as_at_scale")
def test_sample_has_exact_size_and_is_uniform_and_order_independent(spark):
    accounts_df = spark.range(1000).selectExpr(
        "format_string('%04d', id) AS acct", "int(id) AS last_txn_day"
    )
    sampled = rows(keys.sample_accounts(accounts_df, 200, 999).where("picked"), "acct")
    reordered_df = accounts_df.orderBy("acct", ascending=False).repartition(3)

    assert len(sampled) == 200
    assert 80 <= sum(acct < "0500" for (acct,) in sampled) <= 120
    assert (
        rows(keys.sample_accounts(reordered_df, 200, 999).where("picked"), "acct")
        == sampled
    )
    assert keys.sample_accounts(accounts_df, 5000, 999).first().sample_size == 1000


def test_fallback_sample_selects_one_account_per_positive(spark, awkward_tables):
    sample = fallback_account_sample(spark, awkward_tables).toPandas().set_index("acct")
    assert sample.picked.sum() == 5
    assert set(sample.sample_size) == {5}
    assert (sample.event_day["alone"], sample.event_day["undated"]) == (6, 131)
