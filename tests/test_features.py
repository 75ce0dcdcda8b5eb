"""Tests for hand-computed feature values, threshold boundaries, and model input preparation."""

import math

import pytest

from holdfast import schema
from holdfast.functions.feature_formulas import LEAK_FREE_INPUTS, MODEL_INPUTS
from holdfast.operators import features, importance, lookups, preparation
from holdfast.operators.statistics import FeatureStatistics
from holdfast.plans.feature_tables import ENGINEERED_SCHEMA
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    create_dataframe,
    player,
    records,
    make_request,
)


def players(spark, *rows: dict):
    return create_dataframe(
        spark, [player(index, **row) for index, row in enumerate(rows)], schema.PLAYERS
    )


def test_all_features_for_typical_player(spark):
    engineered_df = features.engineer_features(players(spark, {}))
    expected = {
        "engagement_score": 34.875,
        "play_intensity": 49 / 71,
        "session_consistency": 0.7,
        "achievement_velocity": 1.2,
        "recency_score": math.exp(-2 / 7),
        "spending_per_hour": 0.48,
        "spending_per_session": 0.48,
        "purchase_frequency": 2 / 11,
        "avg_transaction_value": 8,
        "is_spender": 1,
        "spending_tier": "Dolphin",
        "social_score": 50 * math.log(410),
        "chat_per_friend": 4,
        "social_ratio": 0.18,
        "is_social": 1,
        "leveling_speed": 0.38,
        "achievement_completion_rate": 0.4,
        "progression_score": 27.4,
        "lifecycle_stage": "Established",
        "inactivity_risk": 1 - math.exp(-2 / 7),
        "activity_decay": 2 / 71,
        "last_login_bucket": "Recent",
        "expected_next_login": 1.4,
        "overdue_for_login": 1,
        "engagement_spending_ratio": 1.395,
        "activity_consistency": 49 / 40.2,
        "progression_balance": 3,
    }
    actual = records(engineered_df.drop(*schema.PLAYERS.names))[0]
    assert len(actual) == 39
    assert actual == pytest.approx(dict.fromkeys(actual, 0) | expected)
    assert engineered_df.schema.toNullable() == ENGINEERED_SCHEMA


@pytest.mark.parametrize(
    ("measure", "feature", "expected"),
    [
        (
            "total_spending_usd",
            "spending_tier",
            {-0.01: None, 0: "Non-Spender", 10: "Minnow", 10.01: "Dolphin"},
        ),
        (
            "total_spending_usd",
            "spending_tier",
            {100: "Whale", 1000: "Mega-Whale", 1000.01: None, NAN: None},
        ),
        (
            "days_since_registration",
            "lifecycle_stage",
            {0: None, 7: "New", 8: "Early", 365: "Loyal", 366: None},
        ),
        (
            "days_since_last_login",
            "last_login_bucket",
            {-1: None, 0: "Today/Yesterday", 30: "Month", 366: None},
        ),
        ("days_since_last_login", "risk_inactive", {7: 0, 8: 1, None: 0}),
        (
            "days_since_last_login",
            "recency_score",
            {0: 1.0, -(2**63): None, 2**63 - 1: 0.0},
        ),
        ("total_spending_usd", "is_spender", {0: 0, 0.01: 1, NAN: 0, INF: 0}),
        ("avg_session_duration_min", "risk_short_sessions", {14.9: 1, 15: 0, -INF: 0}),
        (
            "total_playtime_hours",
            "engagement_score",
            {9000: 100.0, -9000: 0.0, None: None, INF: None},
        ),
        ("total_playtime_hours", "leveling_speed", {-1: None, 0: 19.0}),
        ("level_reached", "progression_balance", {-1: None, 2**63 - 1: 60 / 2**63}),
    ],
)
def test_feature_boundary_values(spark, measure, feature, expected):
    features_df = features.row_features(
        players(spark, *({measure: value} for value in expected))
    )
    assert column(
        features_df.select("player_id", feature), feature, "player_id"
    ) == list(expected.values())


def test_identical_players_are_not_above_segment_average(spark):
    rows = [
        {"segment": str(hours), "total_playtime_hours": hours / 10}
        for hours in range(1, 30)
        for _ in range(7)
    ]
    assert set(
        column(features.segment_features(players(spark, *rows)), "above_segment_avg")
    ) == {0}


def test_feature_engineering_is_idempotent(spark):
    engineered_df = features.engineer_features(
        players(spark, {}, {"level_reached": 90}, {"segment": None})
    )
    assert_same_rows(features.engineer_features(engineered_df), engineered_df)


def test_model_inputs_are_numeric_columns_excluding_targets(spark):
    engineered_df = features.engineer_features(
        players(spark, {}).selectExpr("*", "0.5D AS churn_probability")
    )
    assert preparation.model_feature_names(engineered_df) == list(MODEL_INPUTS)
    assert (len(MODEL_INPUTS), len(LEAK_FREE_INPUTS)) == (47, 39)
    extended_df = engineered_df.selectExpr("*", "1 AS extra")
    selected_df = preparation.select_model_features(
        extended_df, "churned_7day", exclude=MODEL_INPUTS[1:]
    )
    assert selected_df.columns == ["days_since_registration", "extra", "churned_7day"]


def test_feature_group_sizes(spark):
    groups_df = importance.feature_groups(
        create_dataframe(
            spark, [{"feature": name} for name in MODEL_INPUTS], "feature string"
        )
    )
    sizes = {row["group_name"]: row["group_size"] for row in records(groups_df)}
    assert sizes == {
        "Engagement": 9,
        "Spending": 9,
        "Social": 7,
        "Progression": 7,
        "Risk": 9,
        "Time": 6,
    }


def test_saved_statistics_have_no_training_serving_skew(spark, tmp_path):
    train_df = players(
        spark,
        {},
        {"total_spending_usd": 4.0},
        {"segment": "Casual", "level_reached": 1},
    )
    fitted = FeatureStatistics.fit(train_df)
    fitted.save(str(tmp_path))
    loaded = FeatureStatistics.load(spark, str(tmp_path)).for_valid_requests()
    requests_df = create_dataframe(
        spark,
        [make_request(1), make_request(2, segment="Whale")],
        schema.SCORE_REQUESTS,
    )
    known, unseen = records(
        loaded.model_inputs(requests_df, ["request_id"]), "request_id"
    )
    assert (
        known
        == {"request_id": 1}
        | records(fitted.model_inputs(train_df.filter("player_id = 'P0000'")))[0]
    )
    assert (known["segment_encoded"], known["spending_vs_segment"]) == (1, 10)
    assert (
        unseen["segment_encoded"],
        unseen["above_segment_avg"],
        unseen["spending_vs_segment"],
    ) == (-1, 0, 0)


def test_high_cardinality_segment_statistics_are_local_only_for_serving(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "SMALL_ROWS", len(schema.SEGMENTS))
    FeatureStatistics.fit(
        players(spark, {}, *({"segment": f"Note {n}"} for n in range(30)))
    ).save(str(tmp_path))
    loaded = FeatureStatistics.load(spark, str(tmp_path))
    serving = loaded.for_valid_requests()
    assert (loaded.segments.isLocal(), serving.segments.isLocal()) == (False, True)
    for statistics in (loaded, serving):
        assert column(
            statistics.model_inputs(players(spark, {})), "segment_encoded"
        ) == [30]


def test_statistics_fitted_on_empty_data_produce_finite_inputs(spark):
    (row,) = records(
        FeatureStatistics.fit(players(spark)).model_inputs(
            players(spark, {"total_playtime_hours": NAN})
        )
    )
    assert all(math.isfinite(value) for value in row.values())
    assert (
        row["fast_progressor"],
        row["segment_encoded"],
        row["total_playtime_hours"],
    ) == (0, -1, 0)


def test_median_and_zero_imputation(spark):
    df = create_dataframe(
        spark,
        [{"id": i, "v": v} for i, v in enumerate([1, 3, None, INF, NAN])],
        "id int, v double, w long",
    )
    median_imputed_df = preparation.impute_median(df, ["v", "w"])
    assert column(median_imputed_df, "v", "id") == [1, 3, 2, 2, 2]
    assert column(median_imputed_df, "w") == [None] * 5
    assert column(preparation.impute_zero(df, ["v"]), "v", "id") == [1, 3, 0, 0, 0]


def test_class_weights_with_one_class(spark):
    weights_df = preparation.class_weights(
        players(spark, {"churned_7day": 1}, {"churned_7day": 1})
    )
    assert {(row["horizon"], row["weight"]) for row in records(weights_df)} == {
        ("7day", 0.0),
        ("30day", 1.0),
    }
