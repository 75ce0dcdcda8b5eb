"""Small-file utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession

_STREAM_METADATA_FOLDER = "_spark_metadata"


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def contains(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether the path is a folder containing an entry called ``name``."""
    return not is_file(spark, path) and exists(spark, join_path(path, name))


def is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    """Return whether the path does not exist or is a folder containing only the output files of a batch write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    if is_file(spark, path) or contains(spark, path, _STREAM_METADATA_FOLDER):
        return False
    _, output_glob = _get_filesystem_and_path(
        spark, join_path(path, "{part-*,_*,.*.crc}")
    )
    return len(fs.globStatus(output_glob)) == len(fs.listStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str, *parameters: Any) -> str:
    """Return a hash that changes when the parameters change or a table file is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    summary = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(
        repr((str(path), *summary, *parameters)).encode()
    ).hexdigest()[:16]


def write_json_file(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file, such as a manifest or a completion marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by ``write_json_file``. Return an empty dict if it is missing or was truncated by a crash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    # Skip checksum verification for local files: a crash can leave a file and its checksum sidecar out of sync.
    stream = (fs.getRawFileSystem() if fs.getScheme() == "file" else fs).open(
        hadoop_path
    )
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


class OwnedFolder:
    """A folder created by this process. The library only deletes folders that it owns."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} was created by another writer")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._location, True)
