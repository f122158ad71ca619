"""Tests that ledger totals match a full recount of the current documents after any sequence of batches."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)
from tickloom.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    token_totals,
    tokenizer_file,
)
from tickloom.llm.token_counts import TokenLedger, count_tokens
from tickloom.sources.store import Table


def run_token_count(spark, rows, tokenizer_name=BYTE_TOKENIZER):
    return count_tokens(
        documents(spark, rows), tokenizer_file(tokenizer_name), tokenizer_name
    )


def reference_token_totals(rows, tokenizer_name=BYTE_TOKENIZER):
    sums = defaultdict(lambda: np.zeros(3, int))
    for (_, text, lang, source), ids in zip(
        rows, reference_token_ids(tokenizer_name, [row[1] for row in rows])
    ):
        sums[source, lang, tokenizer_name] += (1, len((text or "").encode()), len(ids))
    return {key: tuple(values) for key, values in sums.items()}


def totals(ledger):
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


@pytest.fixture
def corpus(spark, tmp_path):
    """Write edge-case documents and return the data directory and the expected totals for both tokenizers."""
    data_dir = str(tmp_path / "data")
    rows = make_edge_case_rows()
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    sums = reference_token_totals(rows) | reference_token_totals(rows, WORD_TOKENIZER)
    return data_dir, {
        (source, lang, name.removesuffix(".json")): counts
        for (source, lang, name), counts in sums.items()
    }


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = make_edge_case_rows()
    assert ledger.commit(
        "load/1",
        run_token_count(spark, rows).unionByName(
            run_token_count(spark, rows, WORD_TOKENIZER)
        ),
    )
    assert totals(ledger) == reference_token_totals(rows) | reference_token_totals(
        rows, WORD_TOKENIZER
    )

    upserts = [
        (12, "shorter", "en", "moved"),
        (5, generate_text(1, 9), "de", "s1"),
        (500, "new", None, "s0"),
        rows[20],
    ]
    deleted_ids = [5, 7, 102, None, 999]
    ledger.commit(
        2,
        run_token_count(spark, upserts),
        documents(spark, [(doc_id, None) for doc_id in deleted_ids]),
    )
    remaining_rows = [row for row in rows if row[0] not in deleted_ids]
    current_rows = [row for row in remaining_rows if row[0] not in (12, 20)] + upserts
    assert totals(ledger) == reference_token_totals(
        current_rows
    ) | reference_token_totals(remaining_rows, WORD_TOKENIZER)

    ledger.compact()
    assert totals(ledger) == reference_token_totals(
        current_rows
    ) | reference_token_totals(remaining_rows, WORD_TOKENIZER)
    ledger.commit(3, deleted=documents(spark, current_rows))
    assert totals(ledger) == {} and ledger.batch_ids() == ["load/1", "2", "3"]


def test_batch_commit_is_idempotent_across_retries(spark, tmp_path):
    first_batch = [(1, "a b", "en", "web")]
    second_batch = [(1, "a b c", "en", "web")]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit("a", run_token_count(spark, first_batch))
    with pytest.raises(Exception, match="stopped halfway"):
        ledger.commit(
            "b",
            run_token_count(spark, second_batch).where(
                raise_error("stopped halfway").isNull()
            ),
        )
    assert totals(ledger) == reference_token_totals(first_batch)
    assert ledger.commit("b", run_token_count(spark, second_batch))

    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("a", run_token_count(spark, first_batch))
    assert totals(reopened) == reference_token_totals(second_batch)


def test_empty_ledgers_and_batches_have_no_totals(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.compact()
    assert totals(ledger) == {}
    assert ledger.commit(0, run_token_count(spark, [])) and ledger.commit(1)
    assert totals(ledger) == {}


def test_job_totals_are_correct_after_updates_deletes_and_replay(
    spark, tmp_path, monkeypatch, corpus
):
    (data_dir, expected), original_commit, commit_results = (
        corpus,
        TokenLedger.commit,
        [],
    )

    def record_commit(ledger, *args, **kwargs):
        commit_results.append(original_commit(ledger, *args, **kwargs))
        return commit_results[-1]

    monkeypatch.setattr(TokenLedger, "commit", record_commit)
    assert {
        row[:3]: row[3:]
        for row in token_totals(spark, data_dir, str(tmp_path)).collect()
    } == expected

    entries = (
        Table(spark, str(tmp_path / "token_ledger"))
        .read()
        .where("kind = 'entry'")
        .collect()
    )
    assert any(entry.n_documents < 0 for entry in entries)
    assert any(entry.n_documents == 0 and entry.n_tokens > 0 for entry in entries)
    assert commit_results == [True, True, True, False]


def test_interrupted_job_resumes_and_preserves_other_tokenizer_versions(
    spark, tmp_path, monkeypatch, corpus
):
    (data_dir, expected), original_commit = corpus, TokenLedger.commit
    ledger = TokenLedger(spark, str(tmp_path / "token_ledger"))
    ledger.commit("another version", run_token_count(spark, make_edge_case_rows()))

    def interrupt_after_deletes(ledger, batch_id, counts=None, deleted=None, **kwargs):
        original_commit(ledger, batch_id, counts, deleted, **kwargs)
        if deleted is not None:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TokenLedger, "commit", interrupt_after_deletes)
        token_totals(spark, data_dir, str(tmp_path))
    token_totals(spark, data_dir, str(tmp_path))
    assert totals(ledger) == expected | reference_token_totals(make_edge_case_rows())
