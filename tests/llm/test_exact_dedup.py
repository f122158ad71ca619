import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows
from tickloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)

HOT_KEY_ROWS = [
    (1000 + i, ("Hot Text", "hot TEXT", "hot texu")[i % 3]) for i in range(300)
]
ROWS = (
    [row[:2] for row in make_edge_case_rows()]
    + HOT_KEY_ROWS
    + [(200, "É"), (201, "é"), (202, "ÉA"), (203, "Éa"), (None, "ONE")]
)


def groups():
    ids_by_content = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    return {
        content: sorted(ids, key=lambda x: (x is not None, x))
        for content, ids in ids_by_content.items()
    }


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 3], ids=["sha256", "colliding"]
)
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    actual = find_exact_duplicates(documents(spark, ROWS, 7), digest=digest).collect()
    expected = [
        (doc_id, ids[-1], len(ids), position == len(ids) - 1)
        for ids in groups().values()
        for position, doc_id in enumerate(ids)
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    if digest is sha256:
        assert {row.digest for row in actual} == {
            hashlib.sha256(content).digest() for content in groups()
        }


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    actual = [
        ((row.text or "").encode().lower(), row.doc_id) for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (content, ids[-1]) for content, ids in groups().items()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
