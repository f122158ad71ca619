"""Exact deduplication that handles data skew when one text makes up a large share of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex

from tickloom.functions.frames import aggregate, with_columns, over, select_columns
from tickloom.llm.documents import (
    ascii_lower,
    filter_by_decisions,
    row_key,
    text_or_empty,
)
from tickloom.llm.skew import find_hot_keys, salted_join, with_salt_counts
from tickloom.sources.store import materialize

TextFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Group documents by identical normalized text and return one row per document.

    Each row has ``keep_id`` (the group's largest id), ``group_size``, ``digest`` and ``kept``, which is true for
    exactly one row per group even if that row is duplicated. Null and empty texts form one group. A row with a
    null id is kept only if its group has no non-null id. Digests only partition rows: texts are always compared
    in full before being grouped, so the grouping is the same for any ``digest``.
    """
    normalized = docs.select(row_key(), normalize(text_or_empty()).alias("content"))
    normalized = normalized.withColumn("digest", digest(col("content")))
    doc_digests = materialize(normalized.drop("content"))
    hot_keys = find_hot_keys(doc_digests, "digest")
    groups = materialize(_aggregate_duplicate_groups(normalized, hot_keys))

    # Without hash collisions the digest identifies the group, which avoids shuffling the text again.
    if groups.groupBy("digest").count().where("count > 1").isEmpty():
        matched = salted_join(doc_digests, groups, "digest", "row_key", hot_keys)
    else:
        groups_with_content = groups.join(
            select_columns(
                normalized, winner="row_key", group_content="content"
            ).distinct(),
            "winner",
        )
        matched = salted_join(
            normalized, groups_with_content, "digest", "row_key", hot_keys
        ).where("content = group_content")

    matched = with_columns(matched, doc_id="row_key.doc_id")
    is_first_occurrence = (
        f"row_number() {over(['digest', 'salt', 'row_key'], 'doc_id')} = 1"
    )
    flagged = with_columns(
        matched,
        keep_id="winner.doc_id",
        kept=f"row_key = winner AND {is_first_occurrence}",
    )
    return flagged.select(
        "doc_id", "keep_id", "group_size", "kept", "digest", "row_key"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: TextFunction = ascii_lower
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_by_decisions(docs, find_exact_duplicates(docs, normalize))


def _aggregate_duplicate_groups(
    normalized: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Compute each group's canonical row (``winner``) and size in a three-stage aggregation on the full content.

    A task assigns the same salt to all its copies of a text, so partial aggregation emits one row per text.
    The first shuffle aggregates within each salt of a digest, and the second aggregates across salts. A digest
    with a single salt needs no further comparison, so its text is dropped before the second shuffle.
    """
    salted = with_columns(
        with_salt_counts(normalized, hot_keys, "digest"),
        salt="spark_partition_id() % salts",
    )
    aggregations = {"winner": "max(row_key)", "group_size": "count(*)"}
    by_salt = aggregate(salted, ["digest", "salts", "salt", "content"], **aggregations)
    group_keys = [
        "digest",
        "IF(salts > 1, content, NULL) AS content",
        "IF(salts > 1, NULL, winner) AS unrivalled",
    ]
    groups = aggregate(
        by_salt, group_keys, winner="max(winner)", group_size="sum(group_size)"
    )
    return groups.select("digest", "winner", "group_size")
