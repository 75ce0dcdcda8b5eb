"""Read and write tables. Paths ending in ``.csv`` or ``.json`` use CSV or JSON Lines; all others use Parquet."""

import uuid
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.literals import identifier
from holdfast.functions.numbers import finite_or_null
from holdfast.session import configure
from holdfast.sources.files import is_safe_to_overwrite, is_file

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    # Multiline CSV is not splittable, so keep each file small enough for one task.
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": 1_000_000},
    "json": {
        "ignoreNullFields": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "parquet": {},
}

_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Null is written as an empty field and an empty string as "". Spark only distinguishes them when nullValue
        # is non-empty, so use a sentinel that never appears in the data.
        "nullValue": uuid.uuid4().hex,
        # The default is NUL, which makes the parser drop NUL characters from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def _infer_format(path: str) -> str:
    suffix = str(path).rstrip("/").rpartition(".")[2].lower()
    return suffix if suffix in _READ_OPTIONS else "parquet"


def _load(
    spark: SparkSession, path: str, schema: StructType | str | None, **csv_options: bool
) -> DataFrame:
    fmt = _infer_format(path)
    reader = (
        configure(spark)
        .read.format(fmt)
        .options(**_READ_OPTIONS[fmt], **(csv_options if fmt == "csv" else {}))
    )
    return (reader if schema is None else reader.schema(schema)).load(str(path))


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline CSV records by looking for a line with an odd number of quotes."""
    return (
        not spark.read.text(str(path))
        .where("""regexp_count(value, '"') % 2 = 1""")
        .isEmpty()
    )


def is_csv(path: str) -> bool:
    """Return whether the path refers to a CSV table."""
    return _infer_format(path) == "csv"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    keep_others: bool = False,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a file or folder. If no schema is given it is inferred, which takes an extra scan for CSV and JSON.

    Raises ``ValueError`` if a Parquet or CSV table is missing a declared column. Malformed records fail the read
    instead of becoming null rows. With ``keep_others``, columns may be in any order and undeclared columns are kept
    (as strings, for CSV).

    Multiline CSV is read with one task per file, while other CSV is splittable. Set ``multi_line`` explicitly to
    skip the scan that detects multiline records.
    """
    if schema is not None and (keep_others or _infer_format(path) != "json"):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        file_schema = _load(spark, path, None).schema
        if missing_cols := [
            name for name in schema.names if name not in file_schema.names
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
        if keep_others:
            schema = StructType(
                [
                    schema[field.name] if field.name in schema.names else field
                    for field in file_schema
                ]
            )
    if multi_line is None:
        multi_line = is_csv(path) and _has_quoted_line_breaks(spark, path)
    return _load(spark, path, schema, multiLine=multi_line, inferSchema=schema is None)


def read_trusted_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table that this library wrote with the given schema. Its files need no validation or splitting."""
    return _load(spark, path, schema, multiLine=True)


def read_document(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON files that each contain a single, possibly multiline, document."""
    return (
        configure(spark)
        .read.options(**_READ_OPTIONS["json"], multiLine=True)
        .schema(schema)
        .json(str(path))
    )


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    """Stream a table's files as they arrive, in micro-batches of about ``batch_bytes`` and at least one file."""
    fmt = _infer_format(path)
    reader = (
        configure(spark)
        .readStream.format(fmt)
        .options(**_READ_OPTIONS[fmt], maxBytesPerTrigger=batch_bytes)
    )
    # Future files cannot be scanned for multiline records, so always read CSV in multiline mode.
    reader = reader.option("multiLine", is_csv(path))
    if is_file(spark, path):
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        folder, separator, file_name = str(path).rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    # By default, files over a week older than the newest one are skipped, which would drop late-arriving data.
    return reader.option("maxFileAge", "36500d").schema(schema).load(str(path))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores before expensive work, if it has too few partitions.

    Large tables already have enough input splits and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def write_table(rows: DataFrame, path: str) -> None:
    """Write a table, overwriting any previous output. For CSV, NaN and infinities are written as null.

    To protect unrelated data, raises ``FileExistsError`` without writing if the path contains anything else.
    """
    if not is_safe_to_overwrite(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds something other than an earlier copy of this table"
        )
    fmt = _infer_format(path)
    output_df = non_finite_to_null(rows) if fmt == "csv" else rows
    output_df.write.format(fmt).options(**_WRITE_OPTIONS[fmt]).mode("overwrite").save(
        str(path)
    )


def write_with_metrics(rows: DataFrame, path: str, **aggregates: str) -> dict[str, Any]:
    """Write a table and return SQL aggregates of its rows, observed during the write to avoid a second scan."""
    observation = Observation()
    write_table(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in aggregates.items()),
        ),
        path,
    )
    return observation.get


def write_counted(rows: DataFrame, path: str) -> int:
    """Write a table and return its row count."""
    return write_with_metrics(rows, path, row_count="count(*)")["row_count"]


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that downstream steps use the materialized data."""
    write_table(rows, path)
    return read_trusted_table(rows.sparkSession, path, rows.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has known size statistics and is scanned without Python."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def non_finite_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    columns = [(identifier(name), dtype) for name, dtype in rows.dtypes]
    return rows.selectExpr(
        *(
            (
                f"{dtype}({finite_or_null(name)}) AS {name}"
                if dtype in ("double", "float")
                else name
            )
            for name, dtype in columns
        )
    )
