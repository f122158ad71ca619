from collections import Counter

import pytest

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, split_words
from tickloom.llm import mixing, skew
from tickloom.llm.jobs import assign_cyclic_weights
from tickloom.llm.mixing import mix, plan_mix
from tickloom.llm.prefix_sums import with_prefix_sums


def weights(spark, weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def sum_by_key(pairs):
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return +totals


def test_prefix_sums_accumulate_across_range_partitions(spark):
    rows = [
        (None if i % 7 == 0 else "hot" if i % 5 else "rare", i, i % 4)
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "source string, place int, size int")
    expected = [
        (*row, sum(size for source, _, size in rows[: row[1]] if source == row[0]))
        for row in rows
    ]
    assert sort_rows(
        with_prefix_sums(df, ["place"], ["source"], n="size").collect()
    ) == sort_rows(expected)


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    docs = documents(
        spark,
        [(1, "", "en", source) for source in ("b", None, "B", "🙂", "￿", "a", "b")],
    )
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "￿": 5,
        "🙂": 2,
        None: 1,
    }


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Source a is allocated 500 of 1,000 words but capped at 30. This raises b from 200 to 388, capped at 300.
    doc_counts = {"a": 1, "b": 10, "c": 40, None: 40, "unlisted": 9}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [(doc_id, "w " * 10, "en", source) for doc_id, source in enumerate(sources)],
    )
    plan = plan_mix(
        docs, weights(spark, {"a": 5, "b": 2, "c": 1, None: 2, "absent": 4})
    ).collect()
    targets = {"a": 30, "b": 300, "c": 670 / 3, None: 1340 / 3, "unlisted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in plan) == {
        "a": 30,
        "b": 300,
        "c": 223,
        None: 447,
    }
    assert Counter(row.taken for row in plan if row.source is None) == {
        10: 35,
        17: 1,
        20: 4,
    }


def test_mix_word_counts_match_plan(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs)).collect()
    word_counts = [(row[0], len(split_words(row[1]))) for row in rows]
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(word_counts)
    assert all(0 <= row.taken <= 3 * row.size for row in plan)
    budgets = {row.source: round(row.target) for row in plan if row.target}
    assert sum_by_key((row.source, row.taken) for row in plan) == budgets

    mixed_df = mix(documents(spark, rows[::-1], 5), assign_cyclic_weights(docs))
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and {row["size"] for row in mixed_rows} == {
        "extra"
    }
    expected = sum_by_key(((row.source, row.doc_id), row.taken) for row in plan)
    assert (
        sum_by_key(
            ((row.source, row.doc_id), len(split_words(row.text))) for row in mixed_rows
        )
        == expected
    )


def test_mix_is_independent_of_parallelism_and_broadcast_threshold(spark, monkeypatch):
    results = []
    for num_tasks, broadcast_bytes in [(1, 1 << 20), (7, 0)]:
        monkeypatch.setattr(skew, "_MAX_BROADCAST_BYTES", broadcast_bytes)
        monkeypatch.setattr(mixing, "scan_width", lambda df: num_tasks)
        mixed_df = mix(
            documents(spark, make_edge_case_rows(), num_tasks),
            weights(spark, {"s0": 1, "s2": 2, "s3": 2}),
        )
        results.append([(row.doc_id, row.text) for row in mixed_df.collect()])
    assert results[0] == results[1] != sort_rows(results[0])


def test_null_id_rows_are_sampled_randomly_without_partition_skew(spark):
    docs = documents(spark, [(None, "w " * num_words) for num_words in range(1, 201)])
    mixed_df = mix(docs, weights(spark, {"web": 1}), total_words=10_000)
    mixed_rows = mixed_df.selectExpr("text", "spark_partition_id() AS task").collect()
    word_counts = [len(split_words(row.text)) for row in mixed_rows]
    assert sum(word_counts) == 10_000 and max(word_counts) > 190
    assert max(Counter(row.task for row in mixed_rows).values()) < len(mixed_rows) / 2


def test_truncates_long_duplicate_document_at_word_budget(spark):
    docs = documents(spark, [(1, " a\n" * 200_000)] * 3)
    mixed_rows = mix(docs, weights(spark, {"web": 1}), total_words=350_000).collect()
    assert sorted(row.text for row in mixed_rows) == [
        (" a\n" * 150_000).rstrip(),
        " a\n" * 200_000,
    ]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        documents(spark, [(1, "a b")]),
        weights(spark, {"web": 1}),
        total_words=100,
        max_epochs=4,
    )
    assert plan_df.select("target", "taken").collect() == [(8, 8)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    docs = documents(spark, rows)
    assert mix(docs, assign_cyclic_weights(docs)).collect() == []
