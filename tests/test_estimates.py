"""Tests that approximate results stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from holdfast import schema
from holdfast.functions.feature_formulas import MODEL_INPUTS
from holdfast.operators import monitoring
from holdfast.operators.evaluation import approximate_roc_auc
from holdfast.operators.profiling import QUARTILES_AND_TAILS
from holdfast.plans import feature_tables
from holdfast.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    features,
    features_sql,
    requests,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    pairwise_auc,
    records,
    run_sql,
    read_arrow_table,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def finite_values(column) -> np.ndarray:
    values = np.asarray(column, dtype=float)
    return values[np.isfinite(values)]


def assert_near_rank(estimate: float, values: np.ndarray, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_quantiles(spark, folder):
    players = read_arrow_table(folder, "players")
    summary = records(exploration.describe_players_approx(spark, folder))
    assert len(summary) == 13
    for row in summary:
        values = finite_values(players[row["column_name"]].to_pandas())
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in QUARTILES_AND_TAILS.items():
            assert_near_rank(row[name], values, quantile)


def test_approx_speed_cutoff(spark, folder):
    approx = features.fast_progressor_approx(spark, folder).toArrow()
    exact = run_sql(features_sql.PROGRESSION_FEATURES, folder)
    assert_same_rows(
        *(table.select(["player_id", "leveling_speed"]) for table in (approx, exact))
    )
    approx_pdf = approx.to_pandas()
    (cutoff,) = approx_pdf["speed_cutoff"].unique()
    assert_near_rank(cutoff, finite_values(approx_pdf["leveling_speed"]), 0.75)
    assert (
        approx_pdf["fast_progressor"] == (approx_pdf["leveling_speed"] > cutoff)
    ).all()


def test_approx_medians_impute_all_missing_values(spark, folder, tmp_path):
    medians = records(
        feature_tables.build_filled_inputs(
            spark, f"{folder}/players.parquet", str(tmp_path)
        )
    )
    raw_pdf = (
        run_sql(features_sql.BUILD_FEATURE_TABLES, folder)
        .to_pandas()
        .set_index("player_id")
    )
    imputed_df = spark.read.parquet(str(tmp_path / feature_tables.FILLED_INPUTS))
    imputed_pdf = imputed_df.toArrow().to_pandas().set_index("player_id")
    assert (len(medians), len(imputed_pdf)) == (2 * len(MODEL_INPUTS), len(raw_pdf))
    for row in medians:
        before = raw_pdf.loc[
            raw_pdf["source_file"] == row["source_file"], row["column_name"]
        ].astype(float)
        assert (row["value_count"], row["filled_count"]) == (
            before.count(),
            before.isna().sum(),
        )
        after = imputed_pdf.loc[before.index, row["column_name"]]
        np.testing.assert_allclose(after, before.fillna(row["fill_value"]), atol=1e-9)
        assert_near_rank(row["fill_value"], after[before.notna()].to_numpy(), 0.5)


def test_approx_roc_auc(spark, folder):
    estimates_df = evaluation.roc_auc_approx(spark, folder).withColumnRenamed(
        "auc_estimate", "roc_auc"
    )
    assert_same_rows(
        estimates_df, run_sql(evaluation_sql.ROC_AUC, folder), tolerance=0.0025
    )


def test_approx_roc_auc_with_tightly_clustered_scores(spark):
    rng = np.random.default_rng(4)
    uniform = rng.random(600)
    labels = (rng.random(600) < uniform).astype(int)
    runs = [
        uniform * 1e-200,
        1 - uniform * 1e-12,
        0.5 + uniform * 1e-9,
        np.rint(uniform),
        uniform * 1e-310,
    ]
    rows = [
        {"run_id": run_id, "horizon": "7day", "churned": int(label), "score": score}
        for run_id, values in enumerate(runs)
        for label, score in zip(labels, values, strict=True)
    ]
    estimates = records(
        approximate_roc_auc(create_dataframe(spark, rows, schema.HOLDOUT_SCORES)),
        "run_id",
    )
    expected = [pairwise_auc(labels, values) for values in runs]
    assert [row["auc_estimate"] for row in estimates] == pytest.approx(
        expected, abs=0.005
    )


def test_approx_distinct_players_per_day(spark, folder):
    requests_pdf = read_arrow_table(folder, "score_requests").to_pandas()
    days = requests_pdf["received_at"].dt.date
    estimates = records(requests.scored_players_approx(spark, folder))
    assert {
        row["request_day"]: row["row_count"] for row in estimates
    } == days.value_counts().to_dict()
    for row in estimates:
        for window_days in monitoring.REACH_WINDOWS:
            in_window = (days > row["request_day"] - timedelta(window_days)) & (
                days <= row["request_day"]
            )
            exact_count = len(
                set(requests_pdf.loc[in_window, "player_id"]) - {None, ""}
            )
            assert row[f"players_{window_days}day"] == pytest.approx(
                exact_count, rel=0.05, abs=3
            )


def test_high_cardinality_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    requests_df = spark.range(240_000).selectExpr(
        "concat('P', id % 150000) AS player_id",
        "timestamp_seconds(1767225600 + (id div 80000) * 86400) AS received_at",
    )
    estimates = records(
        monitoring.player_reach(requests_df.coalesce(1)).drop("row_count"),
        "request_day",
    )
    assert [row["players_7day"] for row in estimates] == pytest.approx(
        [80_000, 150_000, 150_000], rel=0.05
    )
    reach_with_duplicates_df = monitoring.player_reach(
        requests_df.union(requests_df).repartition(5)
    )
    assert (
        records(reach_with_duplicates_df.drop("row_count"), "request_day") == estimates
    )
