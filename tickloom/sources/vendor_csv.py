"""Read folders of vendor CSV files that vary in layout and compression and may be corrupt.

Each file's header is inspected on the executors, then files are grouped by header and scanned with Spark's CSV reader.
"""

from __future__ import annotations

import csv
import gzip
import io
import logging
import shutil
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    over,
    select_columns,
    create_small_df,
    repartition_for_compute,
    union_all,
)
from tickloom.functions.parsing import parse_compact_date
from tickloom.sources import files
from tickloom.sources.formats import CSV_READ_OPTIONS
from tickloom.sources.store import materialize, get_checkpoint_dir

log = logging.getLogger(__name__)

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 1 << 16
_BUFFER_BYTES = 1 << 20
_COPY_SUFFIX = ".copy.txt"

# Approximate ratio of uncompressed to compressed size for vendor files.
_GZIP_RATIO = 4

_INSPECTION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "header": pa.list_(pa.string()),
        "problem": pa.string(),
        "is_large": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Layout:
    """Schema and column mapping for a vendor table.

    Header names are matched case-insensitively, directly or through ``synonyms``. A header name listed in
    ``implied`` supplies constant values for other columns.

    A file missing any ``required`` column is unreadable. Other missing columns are filled with their
    ``defaults`` expression, or null; an ``optional`` column is omitted if no file has it. When absent,
    ``shard`` defaults to the file name and ``line_no`` to the row number. Rows are numbered per file if the
    layout has a ``shard`` column, otherwise across the folder in file name order.
    """

    schema: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    synonyms: Mapping[str, str] = field(default_factory=dict)
    implied: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def sources(self, header: Sequence[str]) -> dict[str, str]:
        """Map each column this header provides to a SQL expression. Raw fields are named c0, c1 and so on."""
        constants = {
            column: value
            for name in header
            for column, value in self.implied.get(name, {}).items()
        }
        return constants | {
            self.synonyms.get(name, name): f"c{header.index(name)}" for name in header
        }


@dataclass(frozen=True)
class CsvFolder:
    rows: DataFrame
    skipped: DataFrame


def read_csv_folder(
    spark: SparkSession, folder: str, layout: Layout, skip_unreadable: bool = False
) -> CsvFolder:
    """Read all CSV files under a folder, matching columns by name and casting them to the layout's schema.

    An unreadable file, such as an empty one, raises an error unless ``skip_unreadable`` is set, in which case it is
    logged and listed in ``skipped``. Large files are split across tasks unless they contain multiline records; those
    are parsed by one task per file and the rows are repartitioned afterwards.
    """
    staging_dir = files.create_session_folder(spark, get_checkpoint_dir(spark))
    max_partition_bytes = files.get_max_partition_bytes(spark)

    def inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _inspect_file(
                    path, layout, staging_dir, max_partition_bytes, skip_unreadable
                )
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)

    files_df = repartition_for_compute(
        files.list_files(spark, folder, "*.{csv,CSV,gz}"), "path"
    )
    inspection_df = files_df.mapInArrow(
        inspect_files, from_arrow_schema(_INSPECTION_SCHEMA)
    )
    # Collect one row per file group. Spark needs the same list of paths on the driver to plan a scan anyway.
    file_groups = aggregate(
        inspection_df,
        ["header", "problem", "is_large"],
        paths="sort_array(collect_list(path))",
    ).collect()
    skipped = sorted(
        (path, group.problem)
        for group in file_groups
        if group.problem
        for path in group.paths
    )
    readable_groups = [group for group in file_groups if not group.problem]
    for path, problem in skipped:
        if not skip_unreadable:
            raise ValueError(f"cannot read {path}: {problem}")
        log.warning("skipping %s: %s", path, problem)
    if not readable_groups:
        raise ValueError(f"no readable CSV file in {folder}")

    available_columns = {
        name for group in readable_groups for name in layout.sources(group.header)
    }
    column_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(layout.schema)
        if column.name in available_columns or column.name not in layout.optional
    }
    scans = [
        (group, not group.is_large or _has_multiline_records(spark, group.paths))
        for group in readable_groups
    ]
    df = union_all(
        _scan_csv_files(
            spark, group.paths, group.header, column_types, layout, multi_line
        )
        for group, multi_line in scans
    )
    if "line_no" in column_types and any(
        "line_no" not in group.header for group in readable_groups
    ):
        df = _with_line_numbers(df, per_file="shard" in column_types)
    if any(group.is_large and multi_line for group, multi_line in scans):
        df = repartition_for_compute(df)
    return CsvFolder(
        df.select(*column_types),
        create_small_df(spark, skipped, "path string, problem string"),
    )


def _inspect_file(
    path: str,
    layout: Layout,
    staging_dir: str,
    max_partition_bytes: int,
    verify_gzip: bool,
) -> dict:
    """Read and validate a file's header.

    Spark detects gzip only by extension and cannot split it, so files with the wrong extension and large gzip files
    are staged as plain text first.
    """
    filesystem, fs_path = files.resolve_task_file_system(path)
    with filesystem.open_input_file(fs_path) as source:
        size, is_gzip = source.size(), source.read(2) == _GZIP_MAGIC
        if not size:
            return {"path": path, "problem": "the file is empty"}
        source.seek(0)
        try:
            stream = gzip.GzipFile(fileobj=source, mode="rb") if is_gzip else source
            header_line = (
                io.BytesIO(stream.read(_MAX_HEADER_BYTES))
                .readline()
                .decode("utf-8-sig")
            )
            header = [
                name.strip().lower() for name in next(csv.reader([header_line]), [])
            ]
            if missing := [
                name for name in layout.required if name not in layout.sources(header)
            ]:
                return {"path": path, "problem": f"no column {', '.join(missing)}"}
            if is_gzip != path.endswith(".gz") or (
                is_gzip and size * _GZIP_RATIO > max_partition_bytes
            ):
                stream.seek(0)
                path, size = _copy_as_text(
                    stream, f"{staging_dir}/{uuid.uuid4().hex}", path.rsplit("/", 1)[1]
                )
            while is_gzip and verify_gzip and stream.read(_BUFFER_BYTES):
                pass
        except (
            gzip.BadGzipFile,
            EOFError,
            zlib.error,
            UnicodeDecodeError,
            csv.Error,
        ) as error:
            return {"path": path, "problem": str(error)}
    return {"path": path, "header": header, "is_large": size > max_partition_bytes}


def _copy_as_text(stream: io.IOBase, folder: str, file_name: str) -> tuple[str, int]:
    filesystem, fs_path = files.resolve_task_file_system(folder)
    filesystem.create_dir(fs_path)
    with filesystem.open_output_stream(f"{fs_path}/{file_name}{_COPY_SUFFIX}") as sink:
        shutil.copyfileobj(stream, sink, _BUFFER_BYTES)
        return f"{folder}/{file_name}{_COPY_SUFFIX}", sink.tell()


def _has_multiline_records(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether any line ends inside a quoted field. The check is parallel and much cheaper than parsing."""
    lines_df = spark.read.text([files.escape_glob(path) for path in paths])
    quote_count_sql = """octet_length(value) - octet_length(replace(value, '"'))"""
    return lines_df.where(f"({quote_count_sql}) % 2 = 1").count() > 0


def _scan_csv_files(
    spark: SparkSession,
    paths: list[str],
    header: list[str],
    column_types: Mapping[str, str],
    layout: Layout,
    multi_line: bool,
) -> DataFrame:
    """Scan files that share a header. Malformed values become null without affecting the rest of the row."""
    reader = spark.read.schema(
        ", ".join(f"c{position} string" for position in range(len(header)))
    )
    raw_df = reader.options(**CSV_READ_OPTIONS | {"multiLine": multi_line}).csv(
        [files.escape_glob(path) for path in paths]
    )
    file_name_sql = f"replace(url_decode(replace(_metadata.file_name, '+', '%2B')), '{_COPY_SUFFIX}', '')"
    column_exprs = {"shard": file_name_sql, **layout.defaults, **layout.sources(header)}
    return select_columns(
        raw_df,
        **{
            name: _cast_sql(column_exprs.get(name, "NULL"), data_type)
            for name, data_type in column_types.items()
        },
        _file=f"struct({file_name_sql} AS name, _metadata.file_path AS path)",
        _block="_metadata.file_block_start",
    )


def _cast_sql(expr: str, data_type: str) -> str:
    cast_expr = f"try_cast({expr} AS {data_type})"
    return (
        f"coalesce({cast_expr}, {parse_compact_date(expr)})"
        if data_type == "date"
        else cast_expr
    )


def _with_line_numbers(df: DataFrame, per_file: bool) -> DataFrame:
    """Fill in 1-based line numbers from cumulative block row counts, to avoid shuffling a whole file to one task."""
    df = materialize(with_columns(df, _serial="monotonically_increasing_id()"))
    blocks_df = aggregate(
        df, ["_file", "_block"], first_serial="min(_serial)", lines="count(*)"
    )
    preceding_window = over(
        ["_file"] if per_file else [], "_file, _block", PRECEDING_FRAME
    )
    offsets_df = select_columns(
        blocks_df,
        "_file",
        "_block",
        _shift=f"coalesce(sum(lines) {preceding_window}, 0) + 1 - first_serial",
    )
    return with_columns(
        df.join(offsets_df, ["_file", "_block"]),
        line_no="coalesce(line_no, _serial + _shift)",
    )
