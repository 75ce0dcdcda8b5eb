"""Tests for file I/O: lossless CSV round trips, JSON metadata files, scratch space and upserts."""

import itertools
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from holdfast import schema
from holdfast.sources import files, players, workspace
from holdfast.sources.tables import publish, read_table, write_table
from tests.support import INF, NAN, column, create_dataframe, player, records

# Synthetic CSV edge cases: every pair of these tokens, both standalone and embedded in a word.
SPECIAL_TOKENS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "'",
    "\x00",
    "\ufeff",
    "\u2028",
    "🦈",
    "",
    "null",
    "\\N",
]
EDGE_CASE_STRINGS = [None, "x" * 70_000, '"' * 3, '"' * 4, '","', '"",""', '"\n"'] + [
    template.format(a + b)
    for a, b in itertools.product(SPECIAL_TOKENS, repeat=2)
    for template in ("{}", "a{}b")
]
VERSIONED_SCHEMA = (
    StructType().add("id", "string").add("version", "long").add("value", "string")
)


@pytest.mark.parametrize("name", ["table.csv", "table.json", "table"])
def test_strings_round_trip_in_all_formats(spark, tmp_path, name):
    rows = [
        {"first": text, "id": i, "last": text}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    written = publish(
        create_dataframe(spark, rows, "first string, id long, last string"),
        str(tmp_path / name),
    )
    assert records(written, "id") == rows


def test_csv_preserves_precision_and_overwrites_previous_export(spark, tmp_path):
    finite = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1 / 3]
    df = create_dataframe(
        spark,
        [{"id": i, "v": v} for i, v in enumerate([*finite, NAN, INF, -INF])],
        "id int, v double",
    )
    write_table(df, str(tmp_path / "numbers.csv"))
    assert column(publish(df, str(tmp_path / "numbers.csv")), "v", "id") == [
        *finite,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("name", "target"),
    [("notes.csv", ""), ("notes.csv", "notes.csv"), ("_spark_metadata", "")],
)
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, name, target):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / name).read_text() == "keep me"


def test_read_table_infers_schema_for_external_csv(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b"id,hours,name\r\n1,2.5,a\r\n2,,\r\n")
    df = read_table(spark, str(tmp_path / "plain.csv"))
    assert df.dtypes == [("id", "int"), ("hours", "double"), ("name", "string")]
    assert records(df, "id") == [
        {"id": 1, "hours": 2.5, "name": "a"},
        {"id": 2, "hours": None, "name": None},
    ]


@pytest.mark.parametrize("content", ["hours,id\n1,2\n", "id,hours\n1,lots\n"])
def test_read_table_raises_on_csv_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_table(spark, str(tmp_path / "wrong.csv"), "id int, hours double").collect()


def test_csv_is_splittable_unless_multiline(spark, tmp_path, with_settings):
    with_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    for name, note, is_splittable in [
        ("plain.csv", '"a,""b"', True),
        ("broken_lines.csv", '"a\nb"', False),
    ]:
        (tmp_path / name).write_text(
            "id,note\n" + "".join(f"{i},{note}\n" for i in range(1_000))
        )
        df = read_table(spark, str(tmp_path / name), "id int, note string")
        assert (df.rdd.getNumPartitions() > 1) == is_splittable
        assert column(df, "id", "id") == list(range(1_000))


@pytest.mark.parametrize("name", ["table.csv", "table"])
def test_read_table_rejects_missing_columns(spark, tmp_path, name):
    write_table(spark.range(3), str(tmp_path / name))
    with pytest.raises(ValueError, match="lacks the columns hours"):
        read_table(spark, str(tmp_path / name), "id long, hours double")


def test_missing_or_truncated_json_file_reads_as_empty(spark, tmp_path):
    json_path = tmp_path / "note.json"
    assert files.read_json_file(spark, str(json_path)) == {}
    files.write_json_file(spark, str(json_path), {"done": "é"})
    assert files.read_json_file(spark, str(json_path)) == {"done": "é"}
    json_path.write_text('{"done": ')
    assert files.read_json_file(spark, str(json_path)) == {}


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(
        spark, "trial"
    )
    assert workspace.get_shared_folder(spark) == workspace.get_shared_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def create_changes_df(spark, *rows: tuple):
    return create_dataframe(
        spark,
        [dict(zip(VERSIONED_SCHEMA.names, row, strict=True)) for row in rows],
        VERSIONED_SCHEMA,
    )


def test_type_inference_short_circuits_on_string_column(spark, monkeypatch):
    monkeypatch.setattr(players, "publish", lambda df, _: df)
    notes = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 10000 < 9, 'a' || id, raise_error('too far')) AS note"
    )
    assert players._materialize_as_parquet(notes).dtypes == [("note", "string")]


def test_type_inference_for_extra_columns_includes_last_row(spark, tmp_path):
    common_values = {
        "whole": "1",
        "fraction": "1",
        "free.text": "1.5",
        "blank": "1",
        "unfilled": None,
    }
    last_values = {
        "whole": None,
        "fraction": "1.5",
        "free.text": "n/a",
        "blank": "",
        "unfilled": None,
    }
    rows = [player(n) | (common_values if n < 299 else last_values) for n in range(300)]
    schema_ddl = ", ".join(
        [schema.SNAPSHOT.toDDL(), *(f"`{name}` string" for name in common_values)]
    )
    write_table(
        create_dataframe(spark, rows, schema_ddl), str(tmp_path / "players.csv")
    )
    dtypes = dict(players.read_labelled(spark, str(tmp_path / "players.csv")).dtypes)
    assert [dtypes[name] for name in common_values] == [
        "bigint",
        "double",
        "string",
        "string",
        "bigint",
    ]
