"""Streaming file sources and incremental upserts that are independent of arrival order.

A vendor may restate any day at any time, so state cannot be evicted with a watermark. Instead, state is stored
in a table deduplicated by key and partitioned by period, and each micro-batch rewrites only the affected
partitions. Merges are idempotent, which together with the streaming checkpoint gives exactly-once results
across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.frames import with_columns
from tickloom.operators.incremental import upsert
from tickloom.sources.formats import CSV_READ_OPTIONS
from tickloom.sources.store import Workspace, materialize, scratch_scope
from tickloom.sources.tables import LAYOUTS

Step = Callable[[DataFrame], DataFrame]

_STOCK_BUCKET = "int(pmod(xxhash64(stock_id), 16))"


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's CSV files from a folder. The query fails if a header does not match the schema."""
    reader = spark.readStream.schema(LAYOUTS[table_name].schema).options(
        **CSV_READ_OPTIONS, enforceSchema=False
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


class Feed:
    """A materialized view maintained incrementally from raw records.

    ``parse`` returns the relevant records, each with a ``date``, and ``resolve`` deduplicates them by ``key``,
    whose first column identifies the stock. ``digest`` transforms the deduplicated records of whole periods and
    must preserve the ``period`` column. Its output is the final result, unless ``per_stock`` is given to combine
    all periods for each stock affected by a batch. ``unit`` is the period granularity, from a day to a year.
    """

    def __init__(
        self,
        workspace: Workspace,
        unit: str,
        key: Sequence[str],
        parse: Step,
        resolve: Step,
        digest: Step,
        per_stock: Step | None = None,
    ):
        self.workspace = workspace
        self.unit = unit
        self.key = key
        self.parse = parse
        self.resolve = resolve
        self.digest = digest
        self.per_stock = per_stock
        self._winners = workspace.table("winning_lines", "period")
        self._digests = workspace.table("by_period", "period")
        self._stocks = workspace.table("by_stock", "bucket")

    @scratch_scope()
    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a micro-batch of raw records and refresh the affected results."""
        parsed_df = materialize(self.parse(batch_df))
        affected_periods = upsert(
            self._winners, parsed_df, self.key, self.resolve, self.unit
        )
        self._digests.write_parts(
            self.digest(self._winners.read(affected_periods)), affected_periods
        )
        if self.per_stock:
            self._refresh_stocks(
                materialize(
                    parsed_df.selectExpr(f"{self.key[0]} AS stock_id").distinct()
                )
            )
        for table in (self._winners, self._digests, self._stocks):
            table.drop_own_superseded()

    def _refresh_stocks(self, affected_stocks_df: DataFrame) -> None:
        buckets = [
            bucket
            for (bucket,) in affected_stocks_df.selectExpr(_STOCK_BUCKET)
            .distinct()
            .collect()
        ]
        result_df = with_columns(
            self.per_stock(
                self._digests.read().join(affected_stocks_df, "stock_id", "left_semi")
            ),
            bucket=_STOCK_BUCKET,
        )
        if self._stocks.exists():
            result_df = result_df.unionByName(
                self._stocks.read(buckets).join(
                    affected_stocks_df, "stock_id", "left_anti"
                )
            )
        self._stocks.write_parts(result_df.repartition("bucket"), buckets)

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start or resume the streaming merge. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.foreachBatch(self.merge).option(
            "checkpointLocation", f"{self.workspace.root}/progress"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Merge all available data, stop the query and return the current result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        if not self._digests.exists():
            self.merge(self.workspace.spark.createDataFrame([], stream_df.schema))
        return self.current()

    def current(self) -> DataFrame:
        return (
            self._stocks.read().drop("bucket")
            if self.per_stock
            else self._digests.read().drop("period")
        )
