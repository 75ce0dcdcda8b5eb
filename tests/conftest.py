import os
from pathlib import Path

import pytest

from holdfast.models.boosting import BoostingSettings
from holdfast.operators import lookups, ordering, quantiles, score_slices
from holdfast.queries import modelling
from holdfast.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A fractional-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def few_trees() -> BoostingSettings:
    return BoostingSettings(trees=8)


@pytest.fixture(scope="session")
def model_folder(spark, medium_data, few_trees) -> str:
    return modelling.get_or_train_models(spark, medium_data, few_trees)


@pytest.fixture
def with_settings(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, with_settings):
    """Lower all size thresholds so that small inputs exercise the code paths for very large tables."""
    monkeypatch.setattr(lookups, "SMALL_ROWS", 3)
    monkeypatch.setattr(lookups, "HOT_KEYS", 2)
    monkeypatch.setattr(lookups, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(lookups, "HOT_SAMPLED_ROWS", 1)
    monkeypatch.setattr(score_slices, "SLICE_SCORES", 4)
    monkeypatch.setattr(ordering, "SLICE_ROWS", 4)
    monkeypatch.setattr(quantiles, "LISTABLE_ROWS", 2)
    monkeypatch.setattr(quantiles, "EVEN_CELLS", 16)
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
