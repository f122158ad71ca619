"""Parallel, lossless readers and writers for Parquet, CSV, TSV and Feather folders."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.frames import repartition_for_compute
from tickloom.sources.files import (
    exists,
    list_files,
    qualify_path,
    resolve_task_file_system,
)

FORMATS = ("parquet", "csv", "tsv", "feather")

# An empty field is null and a quoted empty field is an empty string; an unused nullValue preserves the distinction.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the row count to limit how much a single task must read.
CSV_ROWS_PER_FILE = 1_000_000

_SEPARATORS = {"csv": ",", "tsv": "\t"}
_FEATHER_SPLIT_BYTES = 128 << 20


def check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {', '.join(FORMATS)}"
        )


def write_folder(
    df: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write a DataFrame to a folder that must not exist yet. ``compression`` overrides the session's Parquet codec."""
    check_format(file_format)
    if file_format == "feather":
        if partition_by:
            raise ValueError("Feather folders cannot be partitioned")
        write_feather(df, folder)
    elif file_format == "parquet":
        df.write.partitionBy(*partition_by).parquet(folder, compression=compression)
    else:
        writer = df.write.partitionBy(*partition_by).options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
        )
        writer.csv(folder, sep=_SEPARATORS[file_format])


def read_folder(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read a folder written by :func:`write_folder`, returning columns in schema order."""
    check_format(file_format)
    if file_format == "feather":
        return read_feather(spark, folder, schema)
    reader = spark.read.schema(schema)
    if file_format == "parquet":
        df = reader.parquet(folder)
    else:
        df = reader.options(**CSV_READ_OPTIONS).csv(
            folder, sep=_SEPARATORS[file_format]
        )
    return df if df.columns == schema.names else df.select(*schema.names)


def write_feather(df: DataFrame, folder: str) -> None:
    """Write one Feather file per non-empty partition.

    Each task writes a hidden temporary file and then renames it using its partition ID, so
    retried or speculative tasks cannot produce duplicate rows or partial output files.
    """
    if exists(df.sparkSession, folder):
        raise FileExistsError(folder)
    folder = qualify_path(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fs, folder_path = resolve_task_file_system(folder)
        fs.create_dir(folder_path)
        temp_path = f"{folder_path}/.draft-{uuid.uuid4().hex}"
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, first_batch.schema, options=options
        ) as writer:
            for batch in itertools.chain([first_batch], batches):
                writer.write_batch(batch)
        file_name = f"part-{TaskContext.get().partitionId():06d}.feather"
        fs.move(temp_path, f"{folder_path}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_feather(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Feather file or folder, resolving columns by name. Large files are split across tasks."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    if not exists(spark, path):
        raise FileNotFoundError(path)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            fs, file_path = resolve_task_file_system(split["path"])
            with fs.open_input_file(file_path) as source:
                reader = pa.ipc.open_file(source)
                for batch_index in range(
                    split["split"], reader.num_record_batches, split["splits"]
                ):
                    yield reader.get_batch(batch_index).select(arrow_schema.names).cast(
                        arrow_schema
                    )

    files_df = list_files(spark, path, "*.feather").selectExpr(
        "path", f"length div {_FEATHER_SPLIT_BYTES} + 1 AS splits"
    )
    splits_df = files_df.selectExpr(
        "path", "splits", "explode(sequence(0, splits - 1)) AS split"
    )
    return repartition_for_compute(splits_df, "path", "split").mapInArrow(
        read_splits, spark_schema
    )
