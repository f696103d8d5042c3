"""Queries that align, scale and compare stored feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import metrics
from riskledger.operators.feature_table import union_train_and_predict
from riskledger.operators.neighbours import find_nearest_accounts, standardise_features
from riskledger.operators.scaling import FeatureScaler, caps_from_table, fit_caps
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.feature_files import FeatureMetadata
from riskledger.sources.tables import read_feature_table, read_table
from riskledger.workspace import new_folder

SIMILAR_ACCOUNTS = 5


def fit_feature_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Fit exact lower and upper quantile caps for the count and amount features on the training table."""
    caps = fit_caps(read_feature_table(spark, folder, "train_features"))
    rows = [(feature, low, high) for feature, (low, high) in caps.items()]
    return create_small_dataframe(
        spark, rows, "feature string, low_cap double, high_cap double"
    )


def apply_saved_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Clip the predict table's features to previously saved caps."""
    predict = read_feature_table(spark, folder, "predict_features")
    caps = caps_from_table(read_table(spark, folder, "saved_caps"), predict.features)
    return FeatureScaler(caps).apply(predict).wide()


def align_feature_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Align the predict table to the training feature schema, even when their categories differ."""
    features = read_feature_table(spark, folder, "train_features").features
    return (
        read_feature_table(spark, folder, "predict_features").conform(features).wide()
    )


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on the training table, save it for reuse and apply it to the train and predict tables."""
    train = read_feature_table(spark, folder, "train_features")
    predict = read_feature_table(spark, folder, "predict_features").conform(
        train.features
    )
    scaler = FeatureScaler.fit(train)
    FeatureMetadata(train.features, scaler=scaler).save(
        spark, new_folder(spark, "scaling")
    )
    return union_train_and_predict(
        scaler.apply(train).wide(), scaler.apply(predict).wide()
    )


def similar_alerted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each predict account's five nearest neighbours among the alerted accounts."""
    train = read_feature_table(spark, folder, "train_features")
    predict = read_feature_table(spark, folder, "predict_features").conform(
        train.features
    )
    scaler = FeatureScaler.fit(train)
    train, predict = scaler.apply(train), scaler.apply(predict)
    vectors = standardise_features(
        train.transform(lambda df: union_train_and_predict(df, predict.frame)),
        like=train,
    )
    neighbours = find_nearest_accounts(
        vectors.where("side = 'predict'"), vectors.where("label = 1"), SIMILAR_ACCOUNTS
    )
    return neighbours.withColumnRenamed("other", "alerted_acct")


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features by distribution drift between the train and predict tables."""
    train = read_feature_table(spark, folder, "train_features")
    return metrics.feature_drift(
        train, read_feature_table(spark, folder, "predict_features")
    )


def feature_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's class means and univariate AUC to detect weak features or target leakage."""
    return metrics.feature_separation(
        read_feature_table(spark, folder, "train_features")
    )
