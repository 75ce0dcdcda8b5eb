import pytest

from holdfast.llm import components, joins, repeated_passages, suffix_sampling, tiles
from tests.support import read_arrow_table


@pytest.fixture
def tiny_limits(monkeypatch, with_settings):
    """Lower all size thresholds so that small inputs are salted, split and tiled like a very large corpus."""
    monkeypatch.setattr(components, "CHUNK_LINKS", 16)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "BROADCAST_IDS", 1)
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 8)
    monkeypatch.setattr(repeated_passages, "GROUP_STRETCHES", 2)
    monkeypatch.setattr(suffix_sampling, "PIECE_BYTES", 257)
    monkeypatch.setattr(suffix_sampling, "REMEMBERED_PREFIXES", 31)
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request):
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def sample_texts(medium_data) -> dict[int, str]:
    table = read_arrow_table(medium_data, "documents")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
