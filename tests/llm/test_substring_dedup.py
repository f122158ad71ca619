import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm import substring_dedup
from tickloom.llm.substring_dedup import remove_duplicate_substrings
from tickloom.llm.suffixes import WindowShape, find_anchors, multikey_quicksort


def brute_force_dedup(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield row[0], len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


def assert_matches_brute_force(spark, rows, length, partitions=3, **kwargs):
    actual = remove_duplicate_substrings(
        documents(spark, rows, partitions), length, **kwargs
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, length))
    return {row[0]: row[2] for row in actual}


@given(st.lists(st.lists(st.integers(0, 3), min_size=3, max_size=3)))
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows))) and [
        rows[i] for i in order
    ] == sorted(rows)


@pytest.mark.parametrize("unit", [b"a", b"ha ", b"the same words again, "])
def test_periodic_text_produces_few_anchors(unit):
    data = np.frombuffer(unit * 100_000, np.uint8)
    assert (
        len(find_anchors(data, np.array([0, len(data)]), WindowShape(400))["anchor"])
        < 5
    )


def test_adjacent_duplicates_of_periodic_text_are_fully_removed(spark):
    # The repeated line is synthetic test data.
    rows = [(doc_id, "click here\n" * 100) for doc_id in range(2)]
    assert assert_matches_brute_force(spark, rows, 400, partitions=1) == {
        0: [(0, 1100)],
        1: [(0, 1100)],
    }


@pytest.mark.parametrize("segment_bytes", [70, 1 << 16])
def test_periodic_run_does_not_extend_into_previous_document(spark, segment_bytes):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        unit = rng.choice(["ab", "abc", "aabab"])
        rows.append(
            (doc_id, (unit * 100)[rng.randrange(len(unit)) :][: rng.randint(20, 200)])
        )
    assert_matches_brute_force(
        spark, rows, 24, partitions=1, segment_bytes=segment_bytes
    )


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=2000))
    boundary_rows = [
        (200, f"1{letters[:400]}2"),
        (201, f"3{letters[:400]}4"),
        (202, f"1{letters[400:799]}2"),
        (203, f"3{letters[400:799]}4"),
        (204, f"{letters[800:1250]}-{letters[800:1250]}"),
        (205, "é" * 201),
        (206, "z" * 400),
        (207, f"{generate_text(1, 20)} {'ha ' * 900}{generate_text(2, 30)}"),
        (208, f"-{'ha ' * 133}h-"),
    ]
    spans = assert_matches_brute_force(
        spark, [row[:2] for row in make_edge_case_rows()] + boundary_rows, 400
    )
    assert [spans[doc_id] for doc_id in (200, 202, 204, 205, 206)] == [
        [(1, 401)],
        [],
        [(0, 450), (451, 901)],
        [(0, 402)],
        [],
    ]


@pytest.mark.parametrize(
    ("length", "most_ranges"),
    [(1, 1000), (6, 1000), (24, 1000), (60, 1000), (24, 1), (60, 1)],
)
def test_finds_duplicates_across_buckets_and_segments(
    spark, monkeypatch, length, most_ranges
):
    monkeypatch.setattr(substring_dedup, "_MOST_RANGES", most_ranges)
    rng = random.Random(length)

    def make_noise(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    shared_text = "".join(rng.choices("cdefgh", k=length * 3 // 4))
    rows = [(i, make_noise(40) + shared_text + make_noise(40)) for i in range(300)]
    rows += [
        (1000 + i, make_noise(9) + make_noise(5) * rng.randint(0, 40) + make_noise(150))
        for i in range(40)
    ]
    assert_matches_brute_force(
        spark,
        rows + rows[:3] * 20,
        length,
        bucket_rows=60 if length > 8 else 2000,
        segment_bytes=70,
    )


def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark):
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, [(1, "short"), (2, "short"), (3, None)], 400)
