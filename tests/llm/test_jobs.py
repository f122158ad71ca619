"""Tests for the built-in corpus jobs and the pipeline, run against the sample tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, split_words
from tests.support import (
    area_under_roc,
    assert_same_rows,
    list_data_files,
    run_sql,
    sample_data_dir,
)
from tickloom.llm import jobs
from tickloom.llm.definitions import EXACT_DEDUP_SQL, SOURCE_MIX_SQL
from tickloom.sources.store import Workspace
from tickloom.sources.tables import load_table

LEADING_COLUMNS = {
    jobs.sequence_packing: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    jobs.token_id_files: "doc_id start n_tokens ids_crc32",
    jobs.simhash_dedup: "doc_id fingerprint:string component_id",
    jobs.suffix_array_dedup: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    jobs.balanced_shards: "doc_id size text_crc32 law:string shard:int slot grown_shard:int",
}


@pytest.mark.parametrize(
    ("job", "sql"),
    [(jobs.exact_dedup, EXACT_DEDUP_SQL), (jobs.source_mix, SOURCE_MIX_SQL)],
    ids=["exact", "mix"],
)
def test_job_matches_reference_sql(spark, job, sql):
    assert_same_rows(
        job(spark, sample_data_dir("sf0.01")), run_sql(sql, sample_data_dir("sf0.01"))
    )


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_job_output_has_expected_schema_and_covers_all_documents(spark, job):
    result_df = job(spark, sample_data_dir("sf0.001"))
    assert (
        " ".join(map(":".join, result_df.dtypes))
        .replace(":bigint", "")
        .startswith(LEADING_COLUMNS[job])
    )
    docs = load_table(spark, sample_data_dir("sf0.001"), "documents")
    assert {row.doc_id for row in result_df.collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_token_totals_count_all_documents_per_tokenizer(spark):
    totals_df = (
        jobs.token_totals(spark, sample_data_dir("sf0.001"))
        .groupBy("tokenizer_version")
        .sum("n_documents")
    )
    assert [row[1] for row in totals_df.collect()] == [
        load_table(spark, sample_data_dir("sf0.001"), "documents").count()
    ] * 2


def test_quality_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    scored_df = (
        jobs.quality_scores(spark, data_dir)
        .where("held_out")
        .join(load_table(spark, data_dir, "labels"), "doc_id")
    )
    pdf = scored_df.toPandas()
    assert (pdf.predicted == pdf.quality).mean() > 0.95 and area_under_roc(
        pdf.quality, pdf.score
    ) > 0.95


def test_nearest_neighbours_meets_recall_target(spark):
    expected = run_sql(
        """SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 20 = 0
        WINDOW nearest AS (PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding, c.embedding) DESC)
        QUALIFY row_number() OVER nearest <= 20""",
        sample_data_dir("sf0.1"),
    )
    actual = jobs.nearest_neighbours(spark, sample_data_dir("sf0.1")).toArrow()
    assert len(actual) == len(expected)
    assert len(
        actual.join(expected, expected.column_names, join_type="inner")
    ) >= 0.9 * len(expected)


def test_pipeline_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path
):
    data_dir = sample_data_dir("sf0.01")
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    raw_df = load_table(spark, data_dir, "documents")
    stage_dfs = [
        Workspace(spark, str(tmp_path)).load(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs)

    filtered, exact_deduped, near_deduped, mixed = (df.collect() for df in stage_dfs)
    assert (
        set(near_deduped) < set(exact_deduped) < set(filtered) < set(raw_df.collect())
    )
    assert len(exact_deduped) == len({row.text.encode().lower() for row in filtered})
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(
        word_counts[0], abs=len({row.source for row in near_deduped})
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) == 3 and copy_counts.keys() < {
        row.doc_id for row in near_deduped
    }
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == copy_counts

    files_before = list_data_files(tmp_path)
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == len(chunks)
        and list_data_files(tmp_path) == files_before
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    docs = documents(spark, make_edge_case_rows())
    result_df = stage(spark, docs, sample_data_dir("sf0.001"))
    assert result_df.collect() and (
        name == "packing" or result_df.dtypes == docs.dtypes
    )
    assert stage(spark, docs.limit(0), sample_data_dir("sf0.001")).collect() == []
