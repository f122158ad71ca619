"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from tickloom.functions.frames import (
    aggregate,
    with_columns,
    select_columns,
    create_small_df,
    union_all,
)
from tickloom.llm.batches import split_batches_by_bytes
from tickloom.llm.documents import doc_id, text_bytes
from tickloom.llm.tokenizing import BATCH_BYTES, SharedTokenizer
from tickloom.sources.store import Table, materialize, scratch_scope

DIMENSIONS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_bytes", "n_tokens")

_ENTRY_KEY = ("doc_id", *DIMENSIONS)
_ENTRY_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer_version string,"
    " n_documents bigint, n_bytes bigint, n_tokens bigint"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, version: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, without special tokens. Both are 0 for null or empty text.

    ``tokenizer_version`` defaults to the tokenizer's file name without its extension.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            _, offsets = tokenizer.encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    texts = docs.select(
        doc_id(),
        col("source").cast("string"),
        col("lang").cast("string"),
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        text_bytes().alias("text"),
    )
    counts = texts.mapInArrow(
        count_partition_tokens,
        "doc_id bigint, source string, lang string, n_bytes bigint, n_tokens bigint",
    )
    return counts.withColumn(
        "tokenizer_version", lit(version or PurePosixPath(tokenizer_path).stem)
    )


class TokenLedger:
    """Running token totals stored in a folder. Supports only one writer at a time.

    Each batch is stored as signed delta entries: its new counts minus the existing counts for the same documents.
    The deltas are added to the previous totals, which avoids double counting. Entries and totals are committed
    atomically under the batch id, and already committed ids are skipped. This makes :meth:`commit` idempotent,
    so it is safe to retry after a failure and to call from a stream's ``foreachBatch``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = Table(spark, folder, partition_by=["batch", "kind"])

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [part.partition("-")[2] for part in sorted(self._table.parts())]

    def totals(self) -> DataFrame:
        """Return document, byte and token totals per non-empty group. A null source or language is its own group."""
        return self._read("total", sorted(self._table.parts())[-1:]).drop("doc_id")

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
        deleted_versions: Sequence[str] | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it was already committed.

        ``counts``, from :func:`count_tokens`, upserts each document's counts, source and language for that
        tokenizer version. ``deleted`` lists the ``doc_id`` values to delete from ``deleted_versions`` (default: all
        versions). Unknown ids are ignored, and an id in both inputs is deleted first and then inserted. Rows in one
        batch with the same id, including null, are all counted and are later updated or deleted together.
        """
        if str(batch_id) in self.batch_ids():
            return False
        with scratch_scope():
            upserts = self._no_rows()
            if counts is not None:
                upserts = materialize(
                    with_columns(counts, n_documents="1L").select(
                        *_ENTRY_KEY, *MEASURES
                    )
                )
            affected_keys = upserts.select("doc_id", "tokenizer_version")
            if deleted is not None:
                for version in [None] if deleted_versions is None else deleted_versions:
                    affected_keys = affected_keys.union(
                        deleted.select(doc_id(), lit(version).cast("string"))
                    )
            entries = materialize(
                _net(upserts.unionByName(self._retractions(affected_keys)), _ENTRY_KEY)
            )
            totals = _net(self.totals().unionByName(entries.drop("doc_id")), DIMENSIONS)
            self._write(entries, totals, [f"{len(self._table.parts()):08d}-{batch_id}"])
        return True

    def compact(self) -> None:
        """Compact the deltas into one entry per live key, preserving totals and committed batch ids."""
        if parts := sorted(self._table.parts()):
            self._write(
                _net(self._read("entry", parts), _ENTRY_KEY), self.totals(), parts
            )

    def _retractions(self, affected_keys: DataFrame) -> DataFrame:
        """Return the negated entries for the affected keys. A null version matches all versions."""
        if not self._table.exists():
            return self._no_rows()
        min_id, max_id = affected_keys.agg(F.min("doc_id"), F.max("doc_id")).first()
        existing_entries = self._read("entry", sorted(self._table.parts()))
        in_range = existing_entries.where(
            col("doc_id").between(min_id, max_id) | col("doc_id").isNull()
        )
        join_keys = affected_keys.distinct().toDF("touched_id", "touched_version")
        join_condition = expr(
            "doc_id <=> touched_id AND coalesce(touched_version = tokenizer_version, true)"
        )
        negated = {name: f"-{name}" for name in MEASURES}
        return select_columns(
            in_range.join(join_keys, join_condition, "left_semi"),
            *_ENTRY_KEY,
            **negated,
        )

    def _no_rows(self) -> DataFrame:
        return create_small_df(self.spark, [], _ENTRY_SCHEMA)

    def _read(self, kind: str, parts: list[str]) -> DataFrame:
        if not parts:
            return self._no_rows()
        return (
            self._table.read(parts)
            .where(col("kind") == kind)
            .select(*_ENTRY_KEY, *MEASURES)
        )

    def _write(self, entries: DataFrame, totals: DataFrame, parts: list[str]) -> None:
        rows = union_all(
            [
                with_columns(entries, kind="'entry'"),
                with_columns(totals, doc_id="bigint(NULL)", kind="'total'"),
            ]
        )
        sorted_rows = rows.withColumn("batch", lit(parts[-1])).sortWithinPartitions(
            "batch", "kind", "doc_id"
        )
        self._table.write_parts(sorted_rows, parts)


def _net(deltas: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum signed deltas by key, dropping keys whose measures all net to zero."""
    sums = aggregate(deltas, keys, **{name: f"sum({name})" for name in MEASURES})
    return sums.where(" OR ".join(f"{name} != 0" for name in MEASURES))
