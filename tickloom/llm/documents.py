"""Column expressions and row filters shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

from tickloom.functions.frames import aggregate, estimate_partition_count
from tickloom.sources.files import get_max_partition_bytes
from tickloom.sources.store import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

ROW_KEY_TYPE = "struct<doc_id bigint, text_hash bigint>"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster built-in ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` marked ``kept`` in ``decisions``.

    Expects one decision per row. Only dropped or duplicated keys are joined, from a materialized table, so no text
    is shuffled if that table is small enough for Spark to broadcast.
    """
    by_key = aggregate(decisions, ["row_key"], kept="bool_or(kept)", copies="count(*)")
    dropped_or_duplicate_keys = materialize(
        by_key.where("NOT kept OR copies > 1").drop("copies")
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    filtered = keyed_docs.join(dropped_or_duplicate_keys, "row_key", "left_anti")
    if not (duplicate_keys := dropped_or_duplicate_keys.where("kept")).isEmpty():
        filtered = filtered.unionByName(
            keyed_docs.join(duplicate_keys, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return filtered.select("row.*")


def scan_width(df: DataFrame) -> int:
    """Estimate the partition count of a scan of the DataFrame's input files, with at least one per core."""
    return estimate_partition_count(df, get_max_partition_bytes(df.sparkSession))
