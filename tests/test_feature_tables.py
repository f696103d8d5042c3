"""Conforming, scaling and handing over feature tables, checked against pandas."""

import json

import numpy as np
import pandas as pd
import pytest

from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.scaling import fit_caps
from riskledger.queries import files, scaling
from tests.comparison import rows


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_feature_tables(data_dir):
    train = pd.read_parquet(f"{data_dir}/train_features.parquet")
    predict = pd.read_parquet(f"{data_dir}/predict_features.parquet")
    return train, predict.reindex(
        columns=train.columns.drop(["label", "is_unlabeled"]), fill_value=0.0
    )


def concat_train_predict(train, predict):
    return pd.concat({"train": train, "predict": predict}, names=["side"]).reset_index(
        level="side"
    )


def assert_equal(df, expected, exact=True):
    sort_keys = [name for name in ("side", "acct") if name in expected]
    actual, expected = (
        table.sort_values(sort_keys, ignore_index=True)
        for table in (df.toPandas(), expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_exact=exact
    )


def test_align_feature_schema(spark, folder):
    assert_equal(
        scaling.align_feature_schema(spark, folder), read_feature_tables(folder)[1]
    )


def test_round_trip_is_lossless(spark, folder):
    assert_equal(
        files.feature_table_round_trip(spark, folder),
        concat_train_predict(*read_feature_tables(folder)),
    )


def test_apply_saved_caps(spark, folder):
    expected = pd.read_parquet(f"{folder}/predict_features.parquet")
    for feature, low, high in pd.read_parquet(
        f"{folder}/saved_caps.parquet"
    ).itertuples(index=False):
        if feature in expected.columns[1:]:
            expected[feature] = expected[feature].clip(low, high)
    assert_equal(scaling.apply_saved_caps(spark, folder), expected)


def test_scale_features(spark, folder):
    train, predict = read_feature_tables(folder)
    expected = concat_train_predict(train, predict)
    log_scaled_cols = train.filter(
        regex="^(tx_cnt|in_cnt|out_cnt|active_days|uniq_ctp|amt_.*)$"
    ).columns
    for feature in [
        *log_scaled_cols,
        "net_flow",
        *train.filter(regex="^(chan|ccy)_(?!pct_)").columns,
    ]:
        expected[feature] = expected[feature].clip(
            *train[feature].quantile([0.005, 0.995])
        )
    expected[log_scaled_cols] = np.log1p(expected[log_scaled_cols].clip(lower=0))
    expected["net_flow"] = np.sign(expected.net_flow) * np.log1p(
        expected.net_flow.abs()
    )
    assert_equal(scaling.scale_features(spark, folder), expected, exact=False)


def test_fit_caps_supports_one_sided_bounds(spark):
    table = FeatureTable.from_frame(
        spark.range(11).selectExpr("string(id) AS acct", "id AS tx_cnt")
    )
    assert fit_caps(table, (None, 0.9)) == {"tx_cnt": (None, 9)}


@pytest.fixture
def oddly_named(spark):
    column_names = [
        "acct",
        "label",
        "is_unlabeled",
        "chan_unk",
        "chan_UNK",
        'chan_a.`b`,"c"',
    ]
    return FeatureTable.from_frame(
        spark.sql("VALUES ('007', 1, 0, 1.0, 2.0, NULL)").toDF(*column_names)
    )


def test_feature_names_are_case_sensitive_by_default(oddly_named):
    conformed = oddly_named.conform(["chan_unk", "chan_Unk"])
    assert rows(conformed.cells(), "feature", "value") == [
        ("chan_Unk", 0),
        ("chan_unk", 1),
    ]
    assert rows(
        oddly_named.conform(["chan_unk"], ignore_case=True).cells(), "value"
    ) == [(2,)]
