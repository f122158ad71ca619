"""Table storage for job outputs, with atomic commits.

Each write goes to a new folder and becomes visible only once its commit file is written. As a result,
an interrupted write leaves the table unchanged, a merge can read the table it overwrites,
and data from earlier runs is never deleted.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from tickloom.functions.frames import union_all
from tickloom.sources import files
from tickloom.sources.formats import check_format, read_folder, write_folder

PartitionValue = int | str

# Session config key for the number of partitions (e.g. years) that one job builds and commits.
PARTITIONS_PER_COMMIT = "spark.tickloom.store.partsPerCommit"

_build_locks: dict[str, Lock] = {}
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def materialize(
    df: DataFrame, compression: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, so it can be reused without recomputation.

    Unlike a cache, this survives executor loss, and later scans get column pruning and accurate size statistics.
    The files are kept until they are released, their :func:`scratch_scope` exits, or the application ends.
    """
    spark = df.sparkSession
    folder = files.create_session_folder(spark, get_checkpoint_dir(spark))
    df.write.partitionBy(*partition_by).parquet(
        f"{folder}/rows", compression=compression
    )
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _scratch_folders[materialized_df] = folder
    if scope := _current_scratch_scope.get():
        scope.callback(release, materialized_df)
    return materialized_df


def release(*stored: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in stored:
        if folder := _scratch_folders.pop(df, None):
            files.remove_temp_folder(df.sparkSession, folder)


def scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast variable that is destroyed when the current :func:`scratch_scope`, if any, exits."""
    broadcast = spark.sparkContext.broadcast(value)
    if scope := _current_scratch_scope.get():
        scope.callback(broadcast.destroy)
    return broadcast


def scoped_cache(df: DataFrame) -> None:
    """Eagerly cache a DataFrame until the current :func:`scratch_scope` exits. Lost partitions are recomputed.

    Unlike :func:`materialize`, this preserves partitioning and sort order, avoiding downstream shuffles and sorts.
    """
    if scope := _current_scratch_scope.get():
        scope.callback(df.unpersist)
    df.persist().count()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release data materialized, cached or broadcast in this scope on exit. Save or collect results before exiting."""
    with ExitStack() as scope:
        scope.callback(_current_scratch_scope.reset, _current_scratch_scope.set(scope))
        yield


def split_into_commit_groups(
    spark: SparkSession,
    partitions: Iterable[PartitionValue],
    group_size: int | None = None,
) -> list[list[PartitionValue]]:
    """Sort partition values and split them into one group per commit. ``group_size`` defaults to the session config."""
    sorted_partitions, group_size = sorted(partitions), group_size or int(
        spark.conf.get(PARTITIONS_PER_COMMIT, "10")
    )
    return [
        sorted_partitions[start : start + group_size]
        for start in range(0, len(sorted_partitions), group_size)
    ]


class Table:
    """A file-backed table that supports one writer at a time.

    It is written either in full or by partition, where a partition ("part") is a value of the first
    ``partition_by`` column, such as a year. ``compression`` overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        check_format(file_format)
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self.compression = compression
        self._own_folders: set[str] = set()
        self._retired_folders: set[str] = set()

    def exists(self) -> bool:
        return bool(self._commit_names())

    def parts(self) -> set[PartitionValue]:
        """Return the committed partition values, including those of empty partitions."""
        return {
            partition
            for partitions in self._folders().values()
            for partition in partitions or ()
        }

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally filtered to the given partitions."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"there is no finished table at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        requested = None if partitions is None else list(partitions)
        scans = []
        for folder, available in commit["folders"].items():
            selected = (
                available
                if requested is None
                else [
                    value
                    for value in requested
                    if available is None or value in available
                ]
            )
            if selected != []:
                scan = read_folder(
                    self.spark, f"{self.path}/{folder}", commit["format"], schema
                )
                scans.append(
                    scan
                    if selected is None
                    else scan.where(col(commit["partition_by"][0]).isin(selected))
                )
        if not scans:
            return self.spark.createDataFrame([], schema).limit(0)
        # Partition paths encode empty strings and nulls identically. Keys are never null, so restore empty strings.
        string_partition_columns = [
            name
            for name in commit["partition_by"]
            if schema[name].dataType == StringType()
        ]
        return (
            union_all(scans).fillna("", string_partition_columns)
            if string_partition_columns
            else union_all(scans)
        )

    def write(self, df: DataFrame) -> Table:
        """Overwrite the entire table."""
        return self._commit(df, None, {})

    def write_parts(self, df: DataFrame, partitions: Iterable[PartitionValue]) -> Table:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        partitions = sorted(set(partitions))
        folders = self._folders()
        if None in folders.values():
            raise ValueError(
                f"{self.path} was written whole and cannot be replaced in parts"
            )
        retained_partitions = {
            folder: sorted(set(values) - set(partitions))
            for folder, values in folders.items()
        }
        return self._commit(
            df,
            partitions,
            {
                folder: values
                for folder, values in retained_partitions.items()
                if values
            },
        )

    @scratch_scope()
    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first if it has no commit. Other threads block until the build completes."""
        with _build_locks.setdefault(self.path, Lock()):
            return (self if self.exists() else self.write(build())).read()

    def build_parts(
        self,
        partitions: Iterable[PartitionValue],
        build: Callable[[list[PartitionValue]], DataFrame],
        rebuild: bool = False,
        parts_per_commit: int | None = None,
    ) -> Table:
        """Build the requested partitions that are not yet committed, or all of them if ``rebuild`` is set.

        ``parts_per_commit`` defaults to the session config. Larger values mean fewer passes over the
        input but more lost work if the job is interrupted.
        """
        pending = set(partitions) if rebuild else set(partitions) - self.parts()
        for group in split_into_commit_groups(self.spark, pending, parts_per_commit):
            with scratch_scope():
                self.write_parts(build(group), group)
        return self if self.exists() else self.write_parts(build([]), [])

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, for a retention job to delete."""
        active_folders = self._folders()
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and name not in active_folders
        ]

    def drop_own_superseded(self) -> None:
        """Delete superseded folders written by this instance, to limit storage growth in long-running streams.

        A folder is deleted only on the second call after it is superseded, giving in-flight reads time to finish.
        """
        for folder in self._retired_folders:
            files.remove_temp_folder(self.spark, f"{self.path}/{folder}")
        self._retired_folders = self._own_folders - self._folders().keys()
        self._own_folders -= self._retired_folders

    def _commit_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.path}/_commits")
            if name.endswith(".json")
        ]

    def _last_commit(self) -> dict | None:
        commit_names = self._commit_names()
        return (
            json.loads(
                files.read_text(self.spark, f"{self.path}/_commits/{commit_names[-1]}")
            )
            if commit_names
            else None
        )

    def _folders(self) -> dict[str, list[PartitionValue] | None]:
        commit = self._last_commit()
        return commit["folders"] if commit else {}

    def _commit(
        self,
        df: DataFrame,
        partitions: list[PartitionValue] | None,
        retained_folders: dict[str, list[PartitionValue]],
    ) -> Table:
        commit_names = self._commit_names()
        version = int(commit_names[-1].removesuffix(".json")) + 1 if commit_names else 1
        folder = f"data-{version:08d}-{uuid.uuid4().hex[:8]}"
        write_folder(
            df,
            f"{self.path}/{folder}",
            self.file_format,
            self.partition_by,
            self.compression,
        )
        self._own_folders.add(folder)
        new_folders = (
            {folder: partitions}
            if files.exists(self.spark, f"{self.path}/{folder}")
            else {}
        )
        commit = {
            "format": self.file_format,
            "partition_by": self.partition_by,
            "folders": retained_folders | new_folders,
            "schema": df.schema.toNullable().jsonValue(),
        }
        files.write_text_atomically(
            self.spark,
            f"{self.path}/_commits",
            f"{version:08d}.json",
            json.dumps(commit),
        )
        return self


class Workspace:
    """A folder of named tables. ``root`` defaults to a checkpoint subfolder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or files.create_session_folder(spark, get_checkpoint_dir(spark))
        )

    def folder(self, name: str) -> Workspace:
        return Workspace(self.spark, f"{self.root}/{name}")

    def table(
        self,
        name: str,
        *partition_by: str,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}.{file_format}",
            file_format,
            partition_by,
            compression,
        )

    def save(
        self, name: str, df: DataFrame, *partition_by: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a DataFrame to the named table and read it back to avoid recomputation."""
        return self.table(name, *partition_by, file_format=file_format).write(df).read()

    def load(self, name: str, file_format: str = "parquet") -> DataFrame:
        return self.table(name, file_format=file_format).read()
