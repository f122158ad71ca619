"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the ``documents`` schema. See each stage's operator for how it handles nulls and edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm import jobs
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.mixing import mix
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.sources.store import Workspace, scratch_scope
from tickloom.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(
        docs, jobs.quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest document id in each connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents to meet each source's target share of words. Upsampled rows keep their id."""
    mixed_df = mix(docs, jobs.assign_cyclic_weights(docs), max_epochs=jobs.MAX_EPOCHS)
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each chunk with its token ``ids`` and their checksum."""
    return jobs.pack_stored_documents(docs, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet for the next to read.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    workspace = Workspace(spark, out_dir)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = workspace.table(name)
        if not table.exists():
            with scratch_scope():
                table.write(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
