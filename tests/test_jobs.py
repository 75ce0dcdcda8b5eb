"""Tests for batch job outputs, idempotency, and recovery after an interruption."""

import json
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pytest

from holdfast import schema
from holdfast.functions.feature_formulas import MODEL_INPUTS
from holdfast.models.boosting import BoostingSettings
from holdfast.models.churn_models import ChurnModels
from holdfast.plans import dataset, end_to_end, feature_tables, reports
from holdfast.queries import (
    datasets_sql,
    evaluation_sql,
    exploration_sql,
    importances_sql,
    modelling,
    requests_sql,
)
from holdfast.queries.catalog import SNAPSHOT_DATE
from holdfast.sources.tables import read_table
from tests.support import (
    assert_exactly_stratified,
    assert_same_rows,
    column,
    player,
    records,
    make_request,
    run_sql,
    read_arrow_table,
    write_tables,
)


def read_json_records(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_build_dataset_is_complete_and_idempotent(spark, awkward_data, tmp_path):
    activity_path = f"{awkward_data}/player_activity.parquet"
    output_dir = str(tmp_path)
    dataset.build_dataset(spark, activity_path, output_dir, SNAPSHOT_DATE)
    first_run = dataset.read_split_sets(spark, output_dir).toArrow()
    counts = dataset.build_dataset(spark, activity_path, output_dir, SNAPSHOT_DATE)

    assert counts == {"dataset.csv": 300, "train.csv": 240, "test.csv": 60}
    assert_same_rows(dataset.read_split_sets(spark, output_dir), first_run, tolerance=0)
    assert_exactly_stratified(first_run.to_pylist())
    expected = run_sql(datasets_sql.LABELLED_DATASET, awkward_data)
    assert_same_rows(first_run.drop_columns("data_split"), expected)
    assert_same_rows(
        read_table(spark, f"{output_dir}/dataset.csv", schema.DATASET), expected
    )
    (data_dictionary,) = read_json_records(tmp_path / dataset.DATA_DICTIONARY_FILE)
    assert data_dictionary["dataset_info"]["rows"] == 300
    assert [
        entry["name"] for entry in data_dictionary["columns"]
    ] == schema.DATASET.names
    assert tuple(data_dictionary["segment_definitions"]) == schema.SEGMENTS


def test_build_feature_tables_writes_metadata_and_returns_churn_rates(
    spark, small_data, tmp_path
):
    churn_rates = feature_tables.build_feature_tables(
        spark, f"{small_data}/players.parquet", str(tmp_path)
    )
    assert_same_rows(churn_rates, run_sql(exploration_sql.CHURN_RATES, small_data))
    (metadata,) = read_json_records(tmp_path / feature_tables.METADATA_FILE)
    assert metadata["total_features"] == len(metadata["feature_names"]) == 47
    assert metadata["feature_groups"]["Social"][:2] == [
        "friend_count",
        "chat_messages_sent",
    ]


@pytest.mark.parametrize("source_file", [None, "validation"])
def test_build_feature_tables_rejects_invalid_source_file(spark, tmp_path, source_file):
    folder = write_tables(
        tmp_path, players=[player(1), player(2, source_file=source_file)]
    )
    with pytest.raises(ValueError, match="must be train or test"):
        feature_tables.build_feature_tables(
            spark, f"{folder}/players.parquet", str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_build_feature_tables_rejects_missing_columns(spark, small_data, tmp_path):
    players = (
        read_arrow_table(small_data, "players").drop_columns("source_file").to_pandas()
    )
    players_path = str(tmp_path / "whole.parquet")
    incomplete_path = str(tmp_path / "partial.csv")
    players.head(0).to_parquet(players_path)
    players.drop(columns="friend_count").to_csv(incomplete_path, index=False)
    with pytest.raises(ValueError, match="lacks the column source_file"):
        feature_tables.build_feature_tables(spark, players_path, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns friend_count"):
        feature_tables.build_feature_tables(
            spark, players_path, str(tmp_path), test_path=incomplete_path
        )


def test_scores_all_entries_in_accepted_batches(spark, medium_data, few_trees):
    expected_sql = f"""
        SELECT batch_id, entry_no, entry_count AS batch_size, player_id
        FROM ({requests_sql.PARSE_REQUEST_BATCHES}) JOIN ({requests_sql.VALIDATE_REQUEST_BATCHES}) USING (batch_id)
        WHERE status = 'accepted'"""
    scored = modelling.score_request_batches(spark, medium_data, few_trees)
    assert_same_rows(
        scored.select(*scored.columns[:4]), run_sql(expected_sql, medium_data)
    )


def test_explore_players_writes_all_profiles(spark, small_data, tmp_path):
    reports.explore_players(spark, f"{small_data}/players.parquet", str(tmp_path))
    expected_sql = {
        "preview": exploration_sql.PREVIEW_PLAYERS,
        "description": exploration_sql.DESCRIBE_PLAYERS,
        "churn_rates": exploration_sql.CHURN_RATES,
        "segments": f"SELECT * EXCLUDE (player_share, size_place) FROM ({exploration_sql.SEGMENT_CHURN_OVERVIEW})",
        "correlations": exploration_sql.CORRELATION_MATRIX,
        "top_correlations": exploration_sql.TOP_CHURN_CORRELATIONS,
        "histograms": exploration_sql.FEATURE_HISTOGRAMS,
    }
    for name, sql in expected_sql.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(sql, small_data)
        )


def test_evaluation_writes_nested_json_readable_by_compare_models(
    spark, awkward_data, tmp_path
):
    metrics = records(
        reports.evaluate_runs(
            spark, f"{awkward_data}/holdout_scores.parquet", str(tmp_path)
        )
    )
    documents = {
        document["run_id"]: document["horizons"]
        for document in read_json_records(tmp_path / reports.EVALUATION)
    }
    assert len(documents) == len({row["run_id"] for row in metrics})
    for row in metrics:
        report = documents[row["run_id"]][row["horizon"]]
        assert report["confusion_matrix"] == [
            [row["tn"], row["fp"]],
            [row["fn"], row["tp"]],
        ]
        assert (report["roc_auc"], report["business_metrics"]["net_value"]) == (
            row["roc_auc"],
            row["net_value"],
        )

    reports.compare_models(spark, str(tmp_path / reports.EVALUATION), str(tmp_path))
    matrices = spark.read.parquet(str(tmp_path / "confusion_matrices"))
    expected_sql = f"SELECT * FROM ({evaluation_sql.CONFUSION_MATRIX}) WHERE horizon IN ('7day', '30day')"
    assert_same_rows(matrices, run_sql(expected_sql, awkward_data))
    campaigns = spark.read.parquet(str(tmp_path / "campaigns"))
    assert (
        campaigns.count()
        == len([row for row in metrics if row["horizon"] != "14day"])
        < len(metrics)
    )


def test_reads_single_run_reports_from_multiline_json(spark, tmp_path):
    report = {
        "roc_auc": 1.0,
        "confusion_matrix": [[1995, 0], [0, 5]],
        "business_metrics": {"net_value": 50},
    }
    importances = [
        {"feature": "recency_score", "importance": 0.75},
        {"feature": "friend_count", "importance": 0.25},
    ]
    (tmp_path / "quality.json").write_text(json.dumps({"30day": report}, indent=2))
    (tmp_path / "shares.json").write_text(
        json.dumps({"7day": importances, "30day": importances[:1]}, indent=2)
    )

    (row,) = records(reports.read_evaluation(spark, str(tmp_path / "quality.json")))
    assert (row["run_id"], row["horizon"], row["tn"], row["tp"], row["net_value"]) == (
        1,
        "30day",
        1995,
        5,
        50,
    )
    top_features = records(
        reports.analyze_features(spark, str(tmp_path / "shares.json"), str(tmp_path)),
        "place",
    )
    assert [
        (row["importance_7day"], row["importance_30day"]) for row in top_features
    ] == [(0.75, 0.75), (0.25, None)]


def test_analyze_features_writes_theme_importance(spark, awkward_data, tmp_path):
    reports.analyze_features(
        spark, f"{awkward_data}/feature_importances.parquet", str(tmp_path)
    )
    totals = spark.read.parquet(str(tmp_path / "theme_importance"))
    assert_same_rows(totals, run_sql(importances_sql.GROUP_IMPORTANCE, awkward_data))


def test_resumed_run_skips_completed_stages(spark, small_data, tmp_path, monkeypatch):
    def run_pipeline(requests: list[dict]):
        folder = write_tables(
            tmp_path / f"requests-{len(requests)}", score_requests=requests
        )
        input_paths = (
            f"{small_data}/player_activity.parquet",
            f"{folder}/score_requests.parquet",
        )
        settings = BoostingSettings(trees=2)
        return end_to_end.run_all_stages(
            spark, *input_paths, str(tmp_path), SNAPSHOT_DATE, settings=settings
        )

    def read_build_ids() -> list[str | None]:
        markers = [
            tmp_path / stage / end_to_end.COMPLETION_MARKER
            for stage in end_to_end.STAGES
        ]
        return [
            json.loads(marker.read_text()).get("build") if marker.exists() else None
            for marker in markers
        ]

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "publish_evaluation", interrupt)
        run_pipeline([make_request(1)])
    interrupted_ids = read_build_ids()
    assert [build_id is not None for build_id in interrupted_ids] == [
        True,
        True,
        False,
        False,
    ]
    assert (tmp_path / "models" / "model_7day").exists()

    predictions = run_pipeline(
        [make_request(1), make_request(2, days_since_last_login=12)]
    )
    resumed_ids = read_build_ids()
    assert resumed_ids[:2] == interrupted_ids[:2] and all(resumed_ids)
    assert column(predictions, "risk_level", "request_id") == ["Low", "Critical"]
    assert (
        "churn_probability"
        not in ChurnModels.load(spark, str(tmp_path / "models")).statistics.inputs
    )

    assert (
        run_pipeline([make_request(1), make_request(2), make_request(3)]).count() == 3
    )
    assert read_build_ids()[:3] == resumed_ids[:3]
