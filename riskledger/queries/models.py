"""Queries that train and inspect models.

They use the same settings as the jobs in ``plans``. For faster runs, set ``spark.riskledger.maxTrees``
on the session to lower the default limit of 2,000 trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from riskledger.models import inspection
from riskledger.models.boosting import (
    fit_boosted,
    fit_classifier,
    fit_early_stopped,
    mean_probability,
)
from riskledger.models.ensemble import (
    cross_fit,
    fit_band_models,
    fit_fold,
    train_ensemble,
)
from riskledger.models.examples import (
    build_cv_examples,
    assemble_model_inputs,
    with_systematic_holdout,
    with_folds,
    with_weights,
)
from riskledger.operators.decisions import with_quantile_band
from riskledger.operators.feature_table import FeatureTable, union_train_and_predict
from riskledger.plans.backtest import run_backtest
from riskledger.plans.full_job import run_full_job
from riskledger.plans.scoring_job import decide, flag_with_saved_model, train_and_flag
from riskledger.settings import BoostingSettings, ScoringSettings
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.deliveries import Inputs
from riskledger.sources.feature_files import FeatureMetadata, FeatureSet
from riskledger.sources.tables import read_feature_table, read_table
from riskledger.workspace import new_folder

TREE_LIMIT_SETTING = "spark.riskledger.maxTrees"
HELD_OUT_FOLD = 1
WEIGHT_PERCENTAGES = (10, 30, 100)


def query_settings(spark: SparkSession) -> ScoringSettings:
    """Return the default scoring settings, using the session's tree limit if set."""
    max_trees = int(spark.conf.get(TREE_LIMIT_SETTING, str(BoostingSettings.max_trees)))
    return ScoringSettings(boosting=BoostingSettings(max_trees=max_trees))


def weighted_stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training account a sample weight and one of five stratified folds."""
    settings = query_settings(spark)
    accounts = read_table(spark, folder, "train_features").select("acct", "label")
    return with_folds(
        with_weights(accounts, settings.unlabeled_weight), settings.folds, settings.seed
    )


def boosted_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one weighted boosted-tree classifier and score both feature tables."""
    train, predict = _read_train_and_predict_features(spark, folder)
    accounts = union_train_and_predict(
        assemble_model_inputs(train), assemble_model_inputs(predict)
    )
    model = fit_classifier(train, query_settings(spark))
    return model.score(accounts, "score").select("side", "acct", "label", "score")


def early_stopped_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit with early stopping on a holdout fold, save the best model and return the validation AUC curve."""
    settings = query_settings(spark)
    fit = fit_fold(
        build_cv_examples(_read_train_features(spark, folder), settings),
        HELD_OUT_FOLD,
        settings,
    )
    fit.model.save(spark, new_folder(spark, "classifier"), "trees")
    max_trees = settings.boosting.max_trees
    rows = [
        (n_trees, auc, n_trees == fit.best_size, max_trees)
        for n_trees, auc in enumerate(fit.curve, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "round_no int, valid_auc double, is_best boolean, round_limit int"
    )


def export_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit with exact boosting steps and early stopping on holdout AUC, and export the best model as a node table.

    The result also includes the trees grown after the best iteration. The session's tree limit doesn't apply.
    """
    settings = ScoringSettings()
    train = _read_train_features(spark, folder)
    examples = with_weights(
        with_systematic_holdout(assemble_model_inputs(train), settings.folds),
        settings.unlabeled_weight,
    )
    is_holdout = col("held_out")
    fit = fit_early_stopped(
        examples.where(~is_holdout),
        examples.where(is_holdout),
        settings.boosting,
        settings.seed,
    )

    baseline_auc = None if fit.curve[0] is None else 0.5
    auc_curve = create_small_dataframe(
        spark, enumerate([baseline_auc, *fit.curve]), "tree_no int, valid_auc double"
    )
    nodes = fit.grown.nodes(spark).join(broadcast(auc_curve), "tree_no")
    named_nodes = nodes.withColumn(
        "feature_no", get(lit(list(train.features)), col("feature_no") - 1)
    )
    exported = named_nodes.withColumnRenamed("feature_no", "feature").withColumn(
        "kept", col("tree_no") <= fit.best_size
    )
    exported.where("kept").drop("kept").write.parquet(
        new_folder(spark, "exported-trees")
    )
    return exported


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an out-of-fold score for every training account and save the fold models."""
    settings = query_settings(spark)
    cv_result = cross_fit(
        build_cv_examples(_read_train_features(spark, folder), settings), settings
    )
    cv_result.save_models(new_folder(spark, "fold-models"))
    return cv_result.scored.select("acct", "label", "fold", "oof_score")


def band_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the second-stage ranker on a quantile band of the out-of-fold scores and score every predict account."""
    settings = query_settings(spark)
    train, predict = _read_train_and_predict_features(spark, folder)
    oof_scores = cross_fit(build_cv_examples(train, settings), settings).scored
    banded = with_quantile_band(oof_scores, "oof_score", settings.band_quantiles)
    ranked = mean_probability(
        fit_band_models(banded, settings), assemble_model_inputs(predict), "rank_score"
    )
    return union_train_and_predict(
        banded.select("acct", "label", "oof_score", "in_band"),
        ranked.select("acct", "rank_score"),
    )


def train_and_flag_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ensemble on the stored feature tables, then score, flag and write the predict accounts."""
    train, predict = _read_train_and_predict_features(spark, folder)
    feature_set = FeatureSet(train, predict, FeatureMetadata(train.features))
    return train_and_flag(
        feature_set, new_folder(spark, "scores"), query_settings(spark)
    )


def flag_accounts_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on raw transfers, alerts and the predict list, and write scores and decisions."""
    output_dir = new_folder(spark, "run")
    return run_full_job(
        spark,
        Inputs.from_tables(folder),
        output_dir,
        scoring_settings=query_settings(spark),
    )


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the ensemble, flag accounts with the reloaded model and include the original scores for comparison."""
    settings = query_settings(spark)
    output_dir = new_folder(spark, "scores")
    train, predict = _read_train_and_predict_features(spark, folder)
    ensemble = train_ensemble(train, settings).ensemble
    ensemble.save(spark, f"{output_dir}/model")
    original_scores = ensemble.score(predict).select(
        "acct", col("final_score").alias("trained_score")
    )
    reloaded_scores = flag_with_saved_model(
        predict, f"{output_dir}/model", output_dir, settings
    )
    return original_scores.join(reloaded_scores.drop("rank_score"), "acct")


def unlabeled_weight_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sample weights for the unlabelled accounts by cross-validated AUC."""
    settings = query_settings(spark)
    examples = build_cv_examples(_read_train_features(spark, folder), settings)
    return inspection.search_unlabeled_weight(examples, WEIGHT_PERCENTAGES, settings)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features by permutation importance, measured as the drop in holdout AUC."""
    settings = query_settings(spark)
    train = _read_train_features(spark, folder)
    examples = build_cv_examples(train, settings)
    is_holdout = col("fold") == HELD_OUT_FOLD
    model = fit_boosted(examples.where(~is_holdout), settings.boosting, settings.seed)
    return inspection.permutation_importance(
        model, train.features, examples.where(is_holdout), settings.seed
    )


def feature_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each feature with its most correlated feature to find near-duplicates that mask each other's importance."""
    return inspection.closest_features(_read_train_features(spark, folder))


def explain_flagged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five features that increased each flagged account's final score the most."""
    settings = query_settings(spark)
    train, predict = _read_train_and_predict_features(spark, folder)
    ensemble = train_ensemble(train, settings).ensemble
    flagged = decide(ensemble, predict, settings).where("predict = 1")
    flagged_features = predict.transform(
        lambda df: df.join(flagged, "acct", "left_semi")
    )
    return inspection.explain_scores(
        ensemble, flagged_features, inspection.typical_inputs(train)
    )


def temporal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all but the last two weeks and evaluate the scores against alerts from those two weeks."""
    transfers = read_table(spark, folder, "transfers")
    alerts = read_table(spark, folder, "alerts")
    backtest_scores = run_backtest(
        transfers, alerts, scoring_settings=query_settings(spark)
    ).accounts
    return backtest_scores.select(
        "acct", "later_alerted", "meta_cal", "final_score", "predict"
    )


def _read_train_features(spark: SparkSession, folder: str) -> FeatureTable:
    return read_feature_table(spark, folder, "train_features")


def _read_train_and_predict_features(
    spark: SparkSession, folder: str
) -> tuple[FeatureTable, FeatureTable]:
    train = _read_train_features(spark, folder)
    return train, read_feature_table(spark, folder, "predict_features").conform(
        train.features
    )
