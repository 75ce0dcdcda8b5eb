"""Tests that physical plans prune scans, avoid unnecessary shuffles, and handle skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from holdfast.operators import (
    curves,
    evaluation,
    features,
    lookups,
    preparation,
    score_slices,
    sketches,
    splits,
)
from holdfast.operators.statistics import FeatureStatistics
from holdfast.queries.catalog import table
from holdfast.queries.registry import all_queries
from holdfast.schema import MEASURES
from holdfast.sources.tables import spread
from holdfast.sources.workspace import reused
from holdfast.streaming.predictions import build_action_flags
from tests.support import column, get_physical_plan, get_shuffle_row_counts

SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)Exchange ")

ENRICHMENTS = {
    "features": features.engineer_features,
    "features by file": lambda players: features.engineer_features(
        players, ["source_file"]
    ),
    "model inputs": lambda players: FeatureStatistics.fit(players).model_inputs(
        players
    ),
    "medians": lambda players: preparation.impute_median(
        players, MEASURES, ["source_file"]
    ),
    "class weights": preparation.class_weights,
    "stratified split": lambda players: splits.stratified_split(players, "player_id"),
}


@pytest.mark.parametrize("name", ENRICHMENTS)
def test_enrichment_avoids_shuffles_and_expensive_operators(spark, small_data, name):
    plan = get_physical_plan(ENRICHMENTS[name](table(spark, small_data, "players")))
    assert not SHUFFLE_PATTERN.search(plan)
    assert not re.search("NestedLoop|Cartesian|Python|Window", plan)


def test_spread_skips_repartition_with_enough_partitions(spark):
    partitioned_df = spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert spread(partitioned_df) is partitioned_df


def test_sketches_are_built_per_input_partition_and_merged_in_two_levels(spark):
    estimates = sketches.approximate_quantiles(
        spark.range(400_000, numPartitions=40), ["id"], {"median": 0.5}
    )
    merge_shuffle_rows, scan_shuffle_rows = get_shuffle_row_counts(estimates)
    assert scan_shuffle_rows == 40 and merge_shuffle_rows <= 3
    assert estimates.first().median == pytest.approx(200_000, abs=400)


@pytest.mark.parametrize(
    "measure", [evaluation.roc_auc, curves.roc_curve, curves.best_campaign_threshold]
)
def test_exact_curves_shuffle_scores_twice(spark, monkeypatch, measure):
    monkeypatch.setattr(score_slices, "SLICE_SCORES", 1_000)
    scores = spark.range(20_000, numPartitions=4).selectExpr(
        "1 + id % 2 AS model", "id % 3 % 2 AS churned", "id / 2e4"
    )
    metrics = measure(scores.toDF("model", "churned", "score"), ["model"])
    assert (
        len(
            [
                row_count
                for row_count in get_shuffle_row_counts(metrics)
                if row_count > 2_000
            ]
        )
        == 2
    )


def test_deduplicate_by_key_shuffles_only_rows_with_duplicate_keys(spark):
    deduplicated = lookups.deduplicate_by_key(
        spark.range(1_010, numPartitions=2).selectExpr("id % 1000 AS id", "'wide'"),
        "id",
    )
    assert get_shuffle_row_counts(deduplicated) == [20]
    assert column(deduplicated, "id", "id") == list(range(1_000))


def test_join_does_not_reshuffle_cached_action_flags(spark, small_data, with_settings):
    with reused(build_action_flags(table(spark, small_data, "players"))) as flags:
        flags.count()
        with_settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false",
            }
        )
        assert get_shuffle_row_counts(
            spark.range(7)
            .selectExpr("string(id) AS player_id")
            .join(flags, "player_id")
        ) == [7]


def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(all_queries()["classification_metrics"](spark, small_data))
    assert (
        "ReadSchema: struct<run_id:bigint,horizon:string,churned:int,score:double>"
        in plan
    )
    assert "LessThanOrEqual(score,1.0)" in plan
    assert len(SHUFFLE_PATTERN.findall(plan)) == 1


def test_skewed_join_key_is_distributed_across_partitions(spark, with_settings):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    players = spark.range(60_000).selectExpr(
        "string(id) AS player_id", "'Whale' AS segment"
    )
    scores = spark.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS player_id"
    )
    row_counts = (
        evaluation.with_player_segment(scores, players)
        .groupBy(F.spark_partition_id(), "segment")
        .count()
    )
    partition_sizes = column(row_counts.filter("segment = 'Whale'"), "count")
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 8
