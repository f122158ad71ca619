"""File utilities that work on any file system shared by the cluster."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote, unquote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import aggregate, create_small_df


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files without reading their contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    listing_df = reader.load(escape_glob(folder)).select("path", "length")
    # The scan skips empty files, so recover them from inputFiles().
    placeholder_rows = [
        (unquote(uri).replace(":///", ":/", 1), 0) for uri in listing_df.inputFiles()
    ]
    all_files_df = listing_df.unionByName(
        create_small_df(spark, placeholder_rows, "path string, length bigint")
    )
    return aggregate(all_files_df, ["path"], length="max(length)")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per file scan partition."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _hadoop_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    _, target_path = _hadoop_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has already published {folder}/{name}")


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the Spark application exits."""
    fs, hadoop_path = _hadoop_path(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on uniquely named folders that the caller created during this run."""
    fs, hadoop_path = _hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def resolve_task_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path, since Python tasks cannot access the JVM."""
    scheme, authority, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups()
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme}://{authority or ''}{quote(fs_path)}"
    )
