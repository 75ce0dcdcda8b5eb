"""Model training and evaluation avoid redundant work and limit concurrent fits based on available memory."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions.feature_formulas import LEAK_FREE_INPUTS, LEAKING_INPUTS
from holdfast.models import boosting
from holdfast.models.boosting import FEATURES, BoostingSettings, TrainingSet
from holdfast.models.churn_models import ChurnModels
from holdfast.models.inference import churn_probability
from holdfast.operators.splits import filter_by_split
from holdfast.queries import modelling
from holdfast.queries.catalog import table
from holdfast.session import cache_capacity
from holdfast.sources.workspace import checkpoint
from tests.support import assert_same_rows, player, records, write_tables

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=2, max_depth=2)


@pytest.fixture
def data(tmp_path) -> str:
    """Write a synthetic players table in which players with few friends or a low level churn."""
    players = [
        player(
            n,
            friend_count=n % 11,
            level_reached=1 + n % 7,
            churned_7day=int(n % 11 < 3 or n % 7 == 0),
            churned_30day=int(n % 11 < 2),
            source_file="train" if n % 5 else "test",
        )
        for n in range(400)
    ]
    return write_tables(tmp_path / "data", players=players)


@pytest.fixture
def fitted_horizons(monkeypatch) -> list[str]:
    horizons, original_fit = [], TrainingSet.fit

    def fit_and_record_horizon(self, horizon, settings):
        horizons.append(horizon)
        return original_fit(self, horizon, settings)

    monkeypatch.setattr(TrainingSet, "fit", fit_and_record_horizon)
    return horizons


@pytest.fixture
def running_fits(monkeypatch) -> list[int]:
    """Record the number of concurrent fits as each fit starts, including that fit."""
    concurrency_counts = []
    active_fits = []
    original_fit = TrainingSet.fit

    def fit_and_record_concurrency(self, horizon, settings):
        active_fits.append(horizon)
        concurrency_counts.append(len(active_fits))
        try:
            return original_fit(self, horizon, settings)
        finally:
            active_fits.pop()

    monkeypatch.setattr(TrainingSet, "fit", fit_and_record_concurrency)
    return concurrency_counts


def test_loss_curve_trains_only_required_horizon(spark, data, fitted_horizons):
    standalone_curve = modelling.boosting_loss_curve(
        spark, data, SMALL_BOOSTING_SETTINGS
    ).toArrow()
    assert fitted_horizons == ["7day"]
    assert all(
        ChurnModels.health(
            spark,
            modelling.get_or_train_models(
                spark, data, SMALL_BOOSTING_SETTINGS, LEAKING_INPUTS
            ),
        ).values()
    )
    assert_same_rows(
        standalone_curve,
        modelling.boosting_loss_curve(spark, data, SMALL_BOOSTING_SETTINGS),
        tolerance=1e-12,
    )
    assert sorted(fitted_horizons) == ["30day", "7day", "7day"]


def test_explanations_train_only_required_horizon(spark, data, fitted_horizons):
    explained_scores_df = (
        modelling.explain_player_risk(spark, data, SMALL_BOOSTING_SETTINGS)
        .select("player_id", "score")
        .distinct()
    )
    modelling.boosting_loss_curve(spark, data, SMALL_BOOSTING_SETTINGS)
    assert fitted_horizons == ["7day"]
    scores_df = modelling.train_without_leakage(
        spark, data, SMALL_BOOSTING_SETTINGS
    ).filter("horizon = '7day'")
    assert_same_rows(
        explained_scores_df, scores_df.select("player_id", "score"), tolerance=1e-12
    )


def test_small_arrow_batches_are_concatenated_for_inference(spark, with_settings):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    # Stub model whose predicted odds equal the input batch size.
    stub_model = SimpleNamespace(
        log_odds_by_tree=lambda batch: [np.full(len(batch), np.log(len(batch)))]
    )
    input_df = spark.range(70_500, numPartitions=1).selectExpr(
        "array(double(id)) AS inputs"
    )
    scores_df = input_df.select(churn_probability(stub_model, "inputs").alias("score"))
    batch_sizes_df = scores_df.groupBy(
        F.expr("int(round(score / (1 - score)))")
    ).count()
    assert dict(batch_sizes_df.collect()) == {30_000: 60_000, 10_500: 10_500}


def test_batch_concatenation_preserves_per_row_scores(spark, data, with_settings):
    players_df = table(spark, data, "players")
    models = ChurnModels.fit(
        filter_by_split(players_df, "train"),
        LEAK_FREE_INPUTS,
        settings=SMALL_BOOSTING_SETTINGS,
    )
    expected_scores = models.probabilities(players_df, ["player_id"]).toArrow()
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
    repeated_df = players_df.coalesce(1).selectExpr("*", "explode(sequence(1, 80))")
    score_counts_df = (
        models.probabilities(repeated_df, ["player_id"])
        .groupBy(*expected_scores.column_names)
        .count()
    )
    assert_same_rows(
        expected_scores, score_counts_df.filter("count = 80").drop("count"), tolerance=0
    )


def test_max_concurrent_fits_decreases_as_row_count_grows(spark):
    assert 0 < cache_capacity(spark) < spark._jvm.Runtime.getRuntime().maxMemory()
    row_counts = [
        cache_capacity(spark) // bytes_per_row
        for bytes_per_row in (2_200, 1_000, 500, 10)
    ]
    assert [
        boosting.max_concurrent_fits(spark, row_count, LEAK_FREE_INPUTS)
        for row_count in row_counts
    ] == [5, 2, 1, 1]


def test_horizons_train_sequentially_when_memory_is_limited(
    spark, data, running_fits, monkeypatch
):
    concurrent_scores_df = modelling.train_without_leakage(
        spark, data, SMALL_BOOSTING_SETTINGS
    )
    monkeypatch.setattr(boosting, "cache_capacity", lambda _: 200_000)
    assert_same_rows(
        modelling.train_without_leakage(spark, data, SMALL_BOOSTING_SETTINGS),
        concurrent_scores_df,
        tolerance=1e-12,
    )
    assert max(running_fits[:2]) == 2
    assert running_fits[2:] == [1, 1]
