"""Tests for the command-line interface."""

import json

import pytest

from holdfast import cli
from holdfast.functions.feature_formulas import LEAK_FREE_INPUTS


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"holdfast {command}" in capsys.readouterr().out


def test_pipeline_stages_run_individually(spark, small_data, tmp_path, capsys):
    activity_path = f"{small_data}/player_activity.parquet"
    commands = [
        f"build-dataset --activity {activity_path} --output {tmp_path}/d --snapshot-date 2026-03-01",
        f"build-features --players {tmp_path}/d --output {tmp_path}/f",
        f"train --players {tmp_path}/f --models {tmp_path}/m --leak-free --trees 2 --max-depth 2",
        f"analyze-features --importances {tmp_path}/m/importances.json --output {tmp_path}/a",
        f"score --requests {small_data}/score_requests.parquet --models {tmp_path}/m --output {tmp_path}/s",
    ]
    assert [cli.main(command.split()) for command in commands] == [0] * len(commands)
    assert "churn_prob_7day" in capsys.readouterr().out

    assert cli.main(["check-models", "--models", f"{tmp_path}/m"]) == 0
    health = json.loads(capsys.readouterr().out)
    assert (health["status"], health["inputs"], health["settings"]["trees"]) == (
        "healthy",
        len(LEAK_FREE_INPUTS),
        2,
    )


def test_missing_models_print_error_and_exit_nonzero(spark, tmp_path, capsys):
    assert cli.main(["check-models", "--models", str(tmp_path)]) == 1
    assert "model_7day, model_30day, statistics" in capsys.readouterr().err


def test_query_writes_csv_output(spark, small_data, tmp_path):
    assert (
        cli.main(
            f"query --name churn_rates --data {small_data} --output {tmp_path} --format csv".split()
        )
        == 0
    )
    assert spark.read.csv(str(tmp_path / "churn_rates.csv"), header=True).count() == 6
