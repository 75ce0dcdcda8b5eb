"""Streaming results match batch results regardless of arrival order, micro-batch boundaries, and restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from holdfast.queries import streams_sql
from holdfast.streaming import predictions
from holdfast.streaming.runner import CHECKPOINT_FOLDER, TriggerConfig
from tests.support import assert_same_rows, run_sql, read_arrow_table

ONE_FILE_PER_BATCH = TriggerConfig(bytes_per_core=1)


def delete_latest_checkpoint_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to force a replay, simulating a crash between batch write and commit."""
    for commits_dir in output_dir.glob(f"{CHECKPOINT_FOLDER}/*/commits"):
        latest_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for filename in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def run_with_simulated_crash(
    spark, job, data_dir: str, table_name: str, tmp_path: Path, **job_kwargs
):
    """Stream a shuffled table through the job as three files: two before a simulated crash and one after."""
    rows = read_arrow_table(data_dir, table_name)
    row_indices_by_file = np.array_split(
        np.random.default_rng(9).permutation(len(rows)), 3
    )
    source_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    source_dir.mkdir()

    def write_files_and_run(*file_indices: int):
        for file_index in file_indices:
            pq.write_table(
                rows.take(row_indices_by_file[file_index]),
                source_dir / f"{file_index}.parquet",
            )
        return job(
            spark,
            source=str(source_dir),
            output_folder=str(output_dir),
            pace=ONE_FILE_PER_BATCH,
            **job_kwargs,
        )

    write_files_and_run(0, 1)
    delete_latest_checkpoint_commits(output_dir)
    return write_files_and_run(2)


def test_outbox_matches_batch_result_after_crash_recovery(
    spark, awkward_data, tmp_path
):
    job = predictions.queue_actions
    players_path = f"{awkward_data}/players.parquet"
    outbox_df = run_with_simulated_crash(
        spark, job, awkward_data, "prediction_log", tmp_path, players_path=players_path
    )
    assert_same_rows(outbox_df, run_sql(streams_sql.STREAM_ACTION_OUTBOX, awkward_data))


def test_single_row_batch_does_not_write_new_snapshot(spark, small_data, tmp_path):
    prediction_log = read_arrow_table(small_data, "prediction_log")
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for filename, rows in {
        "all.parquet": prediction_log,
        "one.parquet": prediction_log.slice(0, 1),
    }.items():
        pq.write_table(rows, source_dir / filename)
        latest_risk_df = predictions.track_latest_risk(
            spark, str(source_dir), str(tmp_path)
        )
    assert len(list(tmp_path.glob(f"{predictions.LATEST_RISK}/*-snapshot"))) == 1
    assert_same_rows(
        latest_risk_df, run_sql(streams_sql.STREAM_LATEST_RISK, small_data)
    )


def test_empty_source_returns_empty_tables_and_preserves_session_config(
    spark, small_data, tmp_path
):
    (tmp_path / "inbox").mkdir()
    source_dir = str(tmp_path / "inbox")
    players_path = f"{small_data}/players.parquet"
    assert predictions.track_hourly_risk(spark, source_dir, str(tmp_path)).isEmpty()
    assert predictions.queue_actions(
        spark, source_dir, players_path, str(tmp_path)
    ).isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
