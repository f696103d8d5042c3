"""Queries that parse input files and pass tables between stages via files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskledger.operators.feature_table import union_train_and_predict
from riskledger.operators.scaling import FeatureScaler
from riskledger.settings import FeatureSettings
from riskledger.sources import deliveries
from riskledger.sources.csv_texts import CsvTexts
from riskledger.sources.feature_files import FeatureMetadata, FeatureSet
from riskledger.sources.tables import read_feature_table, read_table
from riskledger.workspace import new_folder


def read_transfer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transfer files with differing headers into one table of string columns."""
    return deliveries.transfer_records(_read_csv_texts(spark, folder, "transfers"))


def read_alert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse alert files, keeping record positions so each account's first alert can be identified."""
    return deliveries.alert_records(_read_csv_texts(spark, folder, "alerts"))


def read_predict_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the predict list files into one deduplicated list of accounts."""
    return deliveries.predict_listings(_read_csv_texts(spark, folder, "predict"))


def feature_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write both feature tables as CSV and load them as the scoring stage does."""
    output_dir = new_folder(spark, "features")
    train = read_feature_table(spark, folder, "train_features")
    predict = read_feature_table(spark, folder, "predict_features")
    FeatureSet(train, predict, FeatureMetadata(features=())).save(output_dir)
    feature_set = FeatureSet.load(spark, output_dir)
    return union_train_and_predict(feature_set.train.wide(), feature_set.predict.wide())


def feature_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the scaler, save it as JSON and return per-feature metadata from the saved file."""
    output_dir = new_folder(spark, "metadata")
    settings = FeatureSettings()
    train = read_feature_table(spark, folder, "train_features")
    scaler = FeatureScaler.fit(train, settings.cap_quantiles)
    FeatureMetadata(
        train.features, settings.window_days, settings.neg_pos_ratio, scaler
    ).save(spark, output_dir)
    return FeatureMetadata.load(spark, output_dir).describe(spark)


def _read_csv_texts(spark: SparkSession, folder: str, kind: str) -> CsvTexts:
    return CsvTexts(read_table(spark, folder, "csv_files").where(col("kind") == kind))
