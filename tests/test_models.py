"""Tests for model training, persistence and explainability. Few trees keep them fast; quality uses holdout data."""

import inspect
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.functions.feature_formulas import (
    LEAK_FREE_INPUTS,
    LEAKING_INPUTS,
    MODEL_INPUTS,
)
from holdfast.models import forecast, linear
from holdfast.models.boosting import BoostingSettings, with_feature_vector
from holdfast.models.churn_models import ChurnModels
from holdfast.operators.splits import filter_by_split
from holdfast.plans import reports, training
from holdfast.queries import modelling
from holdfast.queries.catalog import table
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    column,
    create_dataframe,
    pairwise_auc,
    player,
    records,
    make_request,
    read_arrow_table,
    write_tables,
)

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=2, max_depth=3)


def compute_auc(rows: list[dict], **filters) -> float:
    matching_rows = [row for row in rows if filters.items() <= row.items()]
    return pairwise_auc(
        [row["churned"] for row in matching_rows],
        [row["score"] for row in matching_rows],
    )


@pytest.fixture(scope="module")
def leak_free_scores(spark, medium_data, few_trees) -> list[dict]:
    return records(modelling.train_without_leakage(spark, medium_data, few_trees))


def test_default_boosting_settings():
    settings = BoostingSettings()
    assert (
        settings.trees,
        settings.max_depth,
        settings.learning_rate,
        settings.seed,
    ) == (200, 6, 0.1, 42)
    assert (settings.row_sampling, settings.feature_sampling) == (0.8, 0.8)


def test_default_models_use_expected_hyperparameters_and_meet_auc_thresholds(
    spark, medium_data
):
    aucs = {
        row["horizon"]: row["roc_auc"]
        for row in records(modelling.train_churn_models(spark, medium_data))
    }
    assert aucs["7day"] >= 0.95 and aucs["30day"] >= 0.85
    for model in ChurnModels.load(
        spark, modelling.get_or_train_models(spark, medium_data)
    ).classifiers.values():
        assert (
            model.getNumTrees,
            model.getMaxDepth(),
            model.getStepSize(),
            model.getSeed(),
        ) == (200, 6, 0.1, 42)
        assert (model.getSubsamplingRate(), model.getFeatureSubsetStrategy()) == (
            0.8,
            "0.8",
        )
        assert model.getLossType() == "logistic"


def test_class_weights_offset_class_imbalance(spark):
    players = create_dataframe(
        spark,
        [player(n, churned_7day=int(n % 10 == 0)) for n in range(2_000)],
        schema.PLAYERS,
    )
    (score,) = set(
        column(
            ChurnModels.fit(
                players, horizons=["7day"], settings=SMALL_BOOSTING_SETTINGS
            ).holdout_scores(players),
            "score",
        )
    )
    assert score == pytest.approx(0.5, abs=0.06)


def test_scores_are_independent_of_core_count(spark, small_data, monkeypatch):
    players = table(spark, small_data, "players")
    settings = BoostingSettings(2, 3, rows_per_partition=60)

    def fit_and_score(cores: int, settings: BoostingSettings) -> list[float]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        models = ChurnModels.fit(players, LEAK_FREE_INPUTS, ["7day"], settings)
        return column(models.holdout_scores(players), "score", "player_id")

    assert (
        fit_and_score(2, settings)
        == fit_and_score(64, settings)
        != fit_and_score(2, SMALL_BOOSTING_SETTINGS)
    )


def test_deep_tree_scores_match_mllib(spark, medium_data):
    players = table(spark, medium_data, "players")
    deep_settings = BoostingSettings(
        trees=2, max_depth=18, min_leaf_rows=1, min_split_gain=0, max_bins=16
    )
    models = ChurnModels.fit(players, LEAK_FREE_INPUTS, ["7day"], deep_settings)
    classifier = models.classifiers["7day"]
    assert classifier.trees[0].depth == 18
    vectors = with_feature_vector(
        models.statistics.model_inputs(players, ["player_id"]), LEAK_FREE_INPUTS
    )
    churn_probability = vector_to_array("probability")[1].alias("churn_prob_7day")
    expected = classifier.transform(vectors).select("player_id", churn_probability)
    assert_same_rows(
        models.probabilities(players, ["player_id"]), expected, tolerance=1e-12
    )


def test_training_summary_matches_labels_and_holdout_scores(spark, awkward_data):
    players = read_arrow_table(awkward_data, "players").to_pandas()
    summary = records(
        modelling.train_churn_models(spark, awkward_data, SMALL_BOOSTING_SETTINGS)
    )
    scores = records(
        modelling.predict_holdout(spark, awkward_data, SMALL_BOOSTING_SETTINGS)
    )
    assert len(summary) == 2
    for row in summary:
        labels = players.groupby("source_file")[schema.LABELS[row["horizon"]]]
        train = labels.get_group("train")
        test = labels.get_group("test")
        matrix = Counter(
            (pred["churned"], pred["predicted"])
            for pred in scores
            if pred["horizon"] == row["horizon"]
        )
        assert (row["train_rows"], row["test_rows"], row["test_churned"]) == (
            len(train),
            len(test),
            test.sum(),
        )
        assert row["positive_weight"] == pytest.approx((1 - train).sum() / train.sum())
        assert [row["tn"], row["fp"], row["fn"], row["tp"]] == [
            matrix[0, 0],
            matrix[0, 1],
            matrix[1, 0],
            matrix[1, 1],
        ]
        assert row["roc_auc"] == pytest.approx(
            compute_auc(scores, horizon=row["horizon"])
        )
        assert row["net_value"] == 10 * row["tp"] - 5 * row["fp"]


def test_training_with_empty_test_set_reports_null_auc(spark, tmp_path):
    players = [
        player(
            n, churned_7day=n % 2, churned_30day=n % 2, days_since_last_login=n % 2 * 40
        )
        for n in range(80)
    ]
    summary = records(
        modelling.train_churn_models(
            spark, write_tables(tmp_path, players=players), SMALL_BOOSTING_SETTINGS
        )
    )
    assert [
        (row["train_rows"], row["test_rows"], row["roc_auc"]) for row in summary
    ] == [(80, 0, None)] * 2


def test_saved_models_are_reused_until_input_files_change(spark, tmp_path):
    def train_on_new_players(num_players: int) -> str:
        players = [
            player(n, churned_7day=n % 2, churned_30day=n % 2)
            for n in range(num_players)
        ]
        return modelling.get_or_train_models(
            spark, write_tables(tmp_path, players=players), SMALL_BOOSTING_SETTINGS
        )

    first_model_path = train_on_new_players(20)
    assert (
        modelling.get_or_train_models(spark, str(tmp_path), SMALL_BOOSTING_SETTINGS)
        == first_model_path
    )
    assert train_on_new_players(30) != first_model_path


def test_loaded_models_reproduce_scores_and_meet_auc_thresholds(
    spark, medium_data, few_trees, model_folder
):
    loaded_scores = modelling.predict_holdout(spark, medium_data, few_trees)
    original_scores = training.read_holdout_scores(spark, model_folder).drop("run_id")
    assert_same_rows(
        loaded_scores.select(*original_scores.columns), original_scores, tolerance=0
    )
    rows = records(loaded_scores)
    assert all(row["predicted"] == (row["score"] > 0.5) for row in rows)
    assert compute_auc(rows, horizon="7day") >= 0.95
    assert compute_auc(rows, horizon="30day") >= 0.85


def test_batch_inference_matches_mllib(
    spark, model_folder, medium_data, awkward_data, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "333"})
    models = ChurnModels.load(spark, model_folder)
    edge_cases = table(spark, awkward_data, "players").withColumn(
        "player_id", F.expr("concat('odd', player_id)")
    )
    players = table(spark, medium_data, "players").union(edge_cases)
    actual = models.probabilities(players, ["player_id"]).toArrow()
    vectors = with_feature_vector(
        models.statistics.model_inputs(players, ["player_id"]), MODEL_INPUTS
    )
    for horizon, classifier in models.classifiers.items():
        prob_col = f"churn_prob_{horizon}"
        expected = classifier.transform(vectors).select(
            "player_id", vector_to_array("probability")[1].alias(prob_col)
        )
        assert_same_rows(
            actual.select(["player_id", prob_col]), expected, tolerance=1e-12
        )


def test_model_without_splits_returns_constant_score(spark):
    players = create_dataframe(
        spark, [player(n, churned_7day=n % 2) for n in range(40)], schema.PLAYERS
    )
    (score,) = set(
        column(
            ChurnModels.fit(
                players, horizons=["7day"], settings=SMALL_BOOSTING_SETTINGS
            ).holdout_scores(players),
            "score",
        )
    )
    assert 0.2 < score < 0.8


def test_reports_are_saved_with_models(spark, medium_data, few_trees, model_folder):
    ranked = modelling.model_feature_importance(spark, medium_data, few_trees)
    published = reports.read_importances(spark, f"{model_folder}/{reports.IMPORTANCES}")
    assert_same_rows(published.select(*ranked.columns), ranked)
    for horizon in schema.HORIZONS:
        importances = {
            row["feature"]: row["importance"]
            for row in records(ranked, "place")
            if row["horizon"] == horizon
        }
        assert list(importances) == sorted(
            MODEL_INPUTS, key=lambda name: (-importances[name], name)
        )
        assert sum(importances.values()) == pytest.approx(1)
        assert sum(importances[name] for name in LEAKING_INPUTS) > 0.5
    roc_endpoints = spark.read.parquet(f"{model_folder}/{training.ROC_POINTS}").where(
        "fpr = tpr AND fpr IN (0, 1)"
    )
    assert roc_endpoints.count() == 4
    assert column(
        training.top_model_features(spark, model_folder, "30day"), "place"
    ) == list(range(1, 31))
    with pytest.raises(ValueError, match="unknown horizon"):
        training.top_model_features(spark, model_folder, "14day")


@pytest.mark.parametrize(
    "lost", ["model_7day", "model_30day", "statistics", "manifest.json"]
)
def test_load_raises_on_missing_artifact(spark, model_folder, tmp_path, lost):
    shutil.copytree(
        model_folder.removeprefix("file:"),
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(lost),
    )
    with pytest.raises(
        FileNotFoundError,
        match="model_7day, model_30day" if lost == "manifest.json" else lost,
    ):
        ChurnModels.load(spark, str(tmp_path / "copy"))


def test_training_rejects_single_class_labels(spark):
    players = create_dataframe(
        spark, [player(n, churned_7day=n % 2) for n in range(6)], schema.PLAYERS
    )
    with pytest.raises(ValueError, match="30day model on one class"):
        ChurnModels.fit(players, settings=SMALL_BOOSTING_SETTINGS)
    with pytest.raises(ValueError, match="one class"):
        linear.logistic_coefficients(players, horizon="30day")


def test_leak_free_auc_is_within_expected_range(leak_free_scores):
    for horizon in schema.HORIZONS:
        assert 0.65 <= compute_auc(leak_free_scores, horizon=horizon) < 0.95


def test_leak_free_scores_are_independent_of_login_recency_and_row_order(
    spark, small_data
):
    players = table(spark, small_data, "players")
    altered = (
        players.withColumn("days_since_last_login", F.expr("3L"))
        .orderBy(F.desc("player_id"))
        .repartition(5)
    )
    original_scores, altered_scores = (
        ChurnModels.fit(
            filter_by_split(df, "train"),
            LEAK_FREE_INPUTS,
            ["7day"],
            SMALL_BOOSTING_SETTINGS,
        ).holdout_scores(df)
        for df in (players, altered)
    )
    assert_same_rows(original_scores, altered_scores)


def test_loss_curve_ends_at_full_model_loss(
    spark, medium_data, few_trees, leak_free_scores
):
    curve = records(
        modelling.boosting_loss_curve(spark, medium_data, few_trees), "tree_count"
    )
    labels = (
        read_arrow_table(medium_data, "players")
        .to_pandas()
        .query("source_file == 'train'")["churned_7day"]
    )
    test_rows = [row for row in leak_free_scores if row["horizon"] == "7day"]
    losses = [
        -np.log(row["score"] if row["churned"] else 1 - row["score"])
        for row in test_rows
    ]
    weights = [
        (1 - labels).sum() / labels.sum() if row["churned"] else 1 for row in test_rows
    ]
    assert [row["tree_count"] for row in curve] == list(range(1, few_trees.trees + 1))
    assert {(row["train_rows"], row["test_rows"]) for row in curve} == {
        (len(labels), len(test_rows))
    }
    assert curve[-1]["test_loss"] == pytest.approx(np.average(losses, weights=weights))
    assert curve[-1]["train_loss"] < curve[0]["train_loss"]
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda row: row["test_loss"])
    ]


def test_permutation_importance_is_nonzero_only_for_used_features(
    spark, medium_data, few_trees, leak_free_scores
):
    rows = records(modelling.permutation_importance(spark, medium_data, few_trees))
    models = ChurnModels.load(
        spark,
        modelling.get_or_train_models(spark, medium_data, few_trees, LEAKING_INPUTS),
        ["7day"],
    )
    unused_features = column(models.importances().where("importance = 0"), "feature")
    auc_drops = {row["feature"]: row["auc_drop"] for row in rows}
    assert sorted(auc_drops) == sorted(LEAK_FREE_INPUTS)
    assert {row["test_rows"] for row in rows} == {len(leak_free_scores) // 2}
    assert [row["baseline_auc"] for row in rows] == pytest.approx(
        [compute_auc(leak_free_scores, horizon="7day")] * 39
    )
    assert {auc_drops[name] for name in unused_features} == {0}
    assert max(auc_drops.values()) > 0.01


def test_feature_effect_equals_score_drop_from_median_substitution(
    spark, medium_data, few_trees, leak_free_scores
):
    rows = (
        modelling.explain_player_risk(spark, medium_data, few_trees)
        .toArrow()
        .to_pandas()
    )
    scores = {
        row["player_id"]: row["score"]
        for row in leak_free_scores
        if row["horizon"] == "7day"
    }
    ranked = rows.sort_values(
        ["player_id", "effect", "column_name"], ascending=[True, False, True]
    )
    assert ranked["place"].tolist() == list(range(1, 11)) * len(scores)
    assert (rows["score"] == rows["player_id"].map(scores)).all()
    assert set(rows.query("player_value == typical_value")["effect"]) == {0}

    players = read_arrow_table(medium_data, "players").to_pandas()
    friend_rows = rows.query("column_name == 'friend_count'")
    (median,) = set(friend_rows["typical_value"])
    assert median == players.query("source_file == 'train'")["friend_count"].median()
    models = ChurnModels.load(
        spark,
        modelling.get_or_train_models(spark, medium_data, few_trees, LEAKING_INPUTS),
        ["7day"],
    )
    altered = filter_by_split(table(spark, medium_data, "players"), "test").withColumn(
        "friend_count", F.lit(float(median))
    )
    rescored = records(models.holdout_scores(altered))
    expected_effects = {
        row["player_id"]: scores[row["player_id"]] - row["score"] for row in rescored
    }
    assert (
        dict(zip(friend_rows["player_id"], friend_rows["effect"], strict=True))
        == expected_effects
    )
    active_effect, churned_effect = (
        rows.merge(players, on="player_id").groupby("churned_7day")["effect"].mean()
    )
    assert churned_effect > active_effect


def test_forecast_uses_latest_valid_request_before_cutoff(spark):
    requests = [
        make_request(1, player_id="P0001", received_at=at(2, 20)),
        make_request(2, player_id="P0001", received_at=at(2, 20), friend_count=77),
        make_request(3, player_id="P0001", received_at=at(2, 21), level_reached=0),
        make_request(4, player_id="P0001", received_at=at(2, 22)),
        make_request(5, player_id="P0002", received_at=at(2, 22)),
        make_request(6, player_id="stranger"),
    ]
    players = create_dataframe(
        spark, [player(1, churned_7day=1), player(2)], schema.PLAYERS
    )
    (row,) = records(
        forecast.players_as_of(
            players,
            create_dataframe(spark, requests, schema.SCORE_REQUESTS),
            at(2, 22).date(),
        )
    )
    assert (row["request_id"], row["friend_count"], row["churned_7day"]) == (2, 77, 1)


def test_forecast_meets_holdout_auc_threshold(spark, medium_data, few_trees):
    assert (
        compute_auc(records(modelling.forecast_churn(spark, medium_data, few_trees)))
        >= 0.68
    )


def test_logistic_regression_converges_to_optimum(spark, medium_data):
    train = filter_by_split(table(spark, medium_data, "players"), "train").withColumn(
        "avg_session_duration_min", F.lit(0.1)
    )
    terms = {
        row["term"]: row["coefficient"]
        for row in records(linear.logistic_coefficients(train))
    }
    assert terms.pop("avg_session_duration_min") == 0
    intercept = terms.pop("intercept")
    coefficients = np.array(list(terms.values()))
    train_pdf = train.toArrow().to_pandas()
    features = (
        train_pdf[list(terms)].astype(float).replace([np.inf, -np.inf], NAN).fillna(0)
    )
    standardized = ((features - features.mean()) / features.std()).to_numpy()
    errors = (
        1 / (1 + np.exp(-(standardized @ coefficients + intercept)))
        - train_pdf["churned_7day"].to_numpy()
    )
    gradient = [
        errors.mean(),
        *(standardized.T @ errors / len(errors) + 0.01 * coefficients),
    ]
    assert np.abs(gradient).max() < 1e-7
