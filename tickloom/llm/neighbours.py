"""Nearest neighbour search by inner product, using one vantage-point tree per shard."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.arrays import list_column_to_matrix
from tickloom.functions.frames import aggregate, with_columns, over, select_columns
from tickloom.llm import vp_tree
from tickloom.sources.store import materialize, scratch_scope

BRUTE_FORCE = 0.0
EXACT = 1.0
PRUNING_FACTORS = (EXACT, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0)

_QUERY_BATCH_SIZE = 1024
_MAX_TASKS = 1 << 20
_RESULT_SCHEMA = pa.schema(
    {
        "factor": pa.float64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index stored as a table with one row per vector: its ``shard``, tree ``slot`` and that slot's radius.

    Indexed vectors and queries both have ``vec_id`` and ``embedding`` columns. Vectors are ignored if they have a
    null id, are null, empty or zero, or contain a null or non-finite component. Vectors of different dimensions are
    never compared. Duplicate rows are separate candidates, and queries with the same id share one result list.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 8192, leaf_size: int = 64
    ) -> VectorIndex:
        """Hash-partition the vectors and build a tree per shard. The hash includes the id to spread duplicate embeddings."""

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            order, radii = vp_tree.build_tree_layout(
                _to_embedding_matrix(shard), leaf_size
            )
            reordered = shard.take(order).select(
                ["shard", "dims", "vec_id", "embedding"]
            )
            return reordered.append_column(
                "slot", [np.arange(len(order))]
            ).append_column("radius", [radii])

        num_shards = max(-(-vectors.count() // shard_rows), 1)
        sharded = with_columns(
            _filter_valid_vectors(vectors), shard=f"int(pmod(draw, {num_shards}))"
        ).repartitionById(num_shards, "shard")
        schema = sharded.selectExpr(
            "shard", "dims", "vec_id", "embedding", "0L AS slot", "0D AS radius"
        ).schema
        return cls(
            materialize(
                sharded.groupBy("shard", "dims").applyInArrow(
                    build_shard_tree, schema.toNullable()
                )
            ),
            num_shards,
        )

    @classmethod
    def from_table(cls, rows: DataFrame) -> VectorIndex:
        """Load an index from its previously saved ``rows``."""
        return cls(rows, (rows.agg(F.max("shard")).first()[0] or 0) + 1)

    def search(
        self, queries: DataFrame, k: int, factor: float = EXACT, block_rows: int = 8192
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Rows with the query's own id are excluded. The score is the double-precision inner product, with ties broken
        by smaller id. A pruning ``factor`` of 1 is exact; larger values prune more branches and may miss neighbours.
        """
        return self._search(queries, k, [factor], block_rows).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(
        self,
        queries: DataFrame,
        k: int,
        factors: Sequence[float] = PRUNING_FACTORS,
        sample_rows: int = 200,
    ) -> dict[float, float]:
        """Measure each pruning factor's recall against brute-force search on ``sample_rows`` random queries."""
        sample = _filter_valid_vectors(queries).orderBy("draw").limit(sample_rows)
        with scratch_scope():
            results = self._search(
                sample, k, sorted({BRUTE_FORCE, *factors}), sample_rows
            )
            factors_by_pair = aggregate(
                results, ["query_id", "vec_id"], factors="collect_set(factor)"
            )
            ground_truth = factors_by_pair.where(array_contains("factors", BRUTE_FORCE))
            hits = dict(
                ground_truth.select(explode("factors").alias("factor"))
                .groupBy("factor")
                .count()
                .collect()
            )
        return {
            factor: hits.get(factor, 0) / hits[BRUTE_FORCE] if hits else 1.0
            for factor in factors
        }

    def tune(self, queries: DataFrame, k: int, min_recall: float) -> float:
        """Return the largest of :data:`PRUNING_FACTORS` whose measured :meth:`recall` is at least ``min_recall``."""
        return max(
            (
                factor
                for factor, recall in self.recall(queries, k).items()
                if recall >= min_recall
            ),
            default=EXACT,
        )

    def _search(
        self, queries: DataFrame, k: int, factors: Sequence[float], block_rows: int
    ) -> DataFrame:
        """Search one query block against one shard's tree per task, then merge the per-shard top-k results."""

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            results = [_RESULT_SCHEMA.empty_table()]
            if len(shard) and len(query_block):
                shard = shard.sort_by("slot")
                tree = vp_tree.VantagePointTree(
                    shard["vec_id"].to_numpy(),
                    _to_embedding_matrix(shard),
                    shard["radius"].to_numpy(),
                )
                for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                    batch = query_block.slice(start, _QUERY_BATCH_SIZE)
                    query_ids = batch["vec_id"].to_numpy()
                    query_factors = batch["factor"].to_numpy()
                    top_k = tree.search(
                        query_ids, _to_embedding_matrix(batch), query_factors, k
                    )
                    columns = [
                        query_factors[top_k["query"]],
                        query_ids[top_k["query"]],
                        top_k["vec_id"],
                        top_k["score"],
                    ]
                    results.append(pa.table(columns, schema=_RESULT_SCHEMA))
            return pa.concat_tables(results)

        queries = materialize(_filter_valid_vectors(queries))
        num_blocks = max(-(-queries.count() // block_rows), 1)
        index_side = with_columns(
            self.rows, block=f"explode(sequence(0, {num_blocks - 1}))"
        )
        query_side = with_columns(
            queries,
            block=f"int(pmod(draw, {num_blocks}))",
            shard=f"explode(sequence(0, {self.shards - 1}))",
        )
        query_side = query_side.withColumn(
            "factor", explode(lit([float(factor) for factor in factors]))
        )
        num_partitions = min(self.shards * num_blocks, _MAX_TASKS)
        index_side, query_side = (
            with_columns(
                side,
                task=f"int((bigint(shard) * {num_blocks} + block) % {num_partitions})",
            )
            .repartitionById(num_partitions, "task")
            .groupBy("task", "shard", "block", "dims")
            for side in (index_side, query_side)
        )
        candidates = index_side.cogroup(query_side).applyInArrow(
            search_shard, from_arrow_schema(_RESULT_SCHEMA)
        )
        ranked = with_columns(
            candidates,
            rank=f"row_number() {over(['query_id', 'factor'], 'score DESC, vec_id')}",
        )
        return ranked.where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    df = select_columns(vectors, "embedding", vec_id="bigint(vec_id)")
    df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return with_columns(df, dims="size(embedding)", draw="xxhash64(vec_id, embedding)")


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return list_column_to_matrix(
        table["embedding"].combine_chunks(), table["dims"][0].as_py()
    ).astype(np.float64)
