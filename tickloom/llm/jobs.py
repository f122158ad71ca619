"""Jobs that run each corpus operator with production settings on the full tables in a data directory.

Jobs return reports with digests in place of text and token ids. Call the operators directly for the full data.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, left, length, lit, pmod, when, xxhash64

from tickloom.functions.frames import union_all
from tickloom.llm.documents import doc_id, text_or_empty
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.mixing import plan_mix
from tickloom.llm.neighbours import VectorIndex
from tickloom.llm.packing import pack
from tickloom.llm.prefix_sums import with_prefix_sums
from tickloom.llm.quality import QualityModel, fit_quality_model, score_quality
from tickloom.llm.sharding import assign_shards
from tickloom.llm.simhash import find_near_duplicates
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.token_counts import TokenLedger, count_tokens
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.sources.store import Workspace, materialize
from tickloom.sources.tables import load_table

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
SEQUENCE_LENGTH = 2048
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
WEIGHT_CYCLE, MAX_EPOCHS = (5, 2, 1), 3


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def is_held_out() -> Column:
    """Flag the 20% holdout set, whose labels are excluded from quality classifier training."""
    return expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    labels = load_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(load_table(spark, data_dir, "documents"), labels)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    sources = materialize(docs.select(col("source").cast("string")).distinct())
    numbered = with_prefix_sums(sources, ["source IS NULL", "source"], number="1")
    return numbered.select(
        "source",
        lit(list(weight_cycle))[(col("number") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def pack_stored_documents(
    docs: DataFrame, *extra_columns: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack a stored table and return each segment's source, checksum, output position and ``extra_columns``."""
    segments = pack(
        docs,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        WORD_END_ID,
        SEQUENCE_LENGTH,
        in_file_order=True,
    )
    source_columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    )
    return segments.selectExpr(
        *source_columns, "sequence_id", "offset", "doc_offset", *extra_columns
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per segment."""
    return pack_stored_documents(
        load_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit the byte-level quality classifier and score every document."""
    scores = score_quality(
        load_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, min_recall: float = 0.95
) -> DataFrame:
    """Find the nearest neighbours of every 20th embedding, using the largest pruning factor that meets ``min_recall``."""
    vectors = load_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.where("vec_id % 20 = 0")
    return index.search(queries, k, index.tune(queries, k, min_recall))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    docs = load_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs), max_epochs=MAX_EPOCHS, seed=seed)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as flat token files, then read them back and report offsets, counts and checksums."""
    tokens_dir = Workspace(spark, out_dir).folder("tokens").root
    docs = load_table(spark, data_dir, "documents")
    write_token_files(
        docs, tokens_dir, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), BYTE_END_ID
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the largest id in each group."""
    groups = find_exact_duplicates(load_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components of SimHash fingerprints within Hamming distance 4."""
    groups = find_near_duplicates(
        load_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus."""
    return remove_duplicate_substrings(
        load_table(spark, data_dir, "documents"), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: str = "initial",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Commit token counts for both tokenizers to a ledger and return its totals by source and language.

    Simulates incremental ingestion in two loads. 10% of documents are inserted at half length and then updated,
    another 10% are deleted and later restored, and one batch is replayed. The final totals match those of the full
    table. After an interruption, rerunning with the same ``out_dir`` and ``batch_id`` applies the missing batches.
    """
    ledger = TokenLedger(spark, Workspace(spark, out_dir).folder("token_ledger").root)
    docs = load_table(spark, data_dir, "documents")
    versions = {
        name: name.removesuffix(".json") for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }

    def count_per_tokenizer(df: DataFrame) -> DataFrame:
        return union_all(
            count_tokens(df, tokenizer_file(name, tokenizer_dir), versions[name])
            for name in versions
        )

    # Rows with the same id, including null, must be in the same batch, or later rows would overwrite earlier ones.
    bucket = pmod(xxhash64(doc_id()), lit(10))
    text = text_or_empty()
    is_initial = bucket < 5
    is_updated = bucket == 0
    is_deleted = bucket == 1
    initial_text = when(
        is_updated, left(text, (length(text) / 2).cast("int"))
    ).otherwise(text)
    batches = {
        "load": (
            count_per_tokenizer(
                docs.where(is_initial).withColumn("text", initial_text)
            ),
            None,
        ),
        "update": (
            count_per_tokenizer(docs.where(~is_initial | is_updated)),
            docs.where(is_deleted),
        ),
        "restore": (count_per_tokenizer(docs.where(is_deleted)), None),
    }
    for step in ("load", "update", "restore", "update"):
        ledger.commit(
            f"{batch_id}-{step}",
            *batches[step],
            deleted_versions=list(versions.values()),
        )
    return ledger.totals()


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    return assign_shards(load_table(spark, data_dir, "documents"), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "capacity",
    )
