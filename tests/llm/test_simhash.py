import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tickloom.llm import simhash
from tickloom.llm.components import connected_components
from tickloom.llm.hamming import find_hamming_edges

BASE_TEXT = generate_text(1, 300)
NEAR_DUPLICATE_ROWS = [
    (1000 + i, f"{BASE_TEXT} {generate_text(i, i % 9)}") for i in range(120)
]
ROWS = (
    [row[:2] for row in make_edge_case_rows()]
    + NEAR_DUPLICATE_ROWS
    + [(2000 + i, "the same") for i in range(60)]
)


def reference_simhash(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    ]


def expected_rows():
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    components = reference_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    rows_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(ROWS, fingerprints)
        if doc_id is not None
    ]
    min_ids = {
        fp: min(
            (doc_id for doc_id, other in rows_with_id if other in components[fp]),
            default=None,
        )
        for fp in fingerprints
    }
    return [
        (doc_id, fp, min_ids[fp]) for (doc_id, _), fp in zip(ROWS, fingerprints)
    ], set(components.values())


@pytest.mark.parametrize("width", [1, 4])
@pytest.mark.parametrize("words", [0, 1, 3, 4, 5, 200])
def test_chunked_fingerprint_matches_reference(monkeypatch, words, width):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", 5)
    text = generate_text(words, words)
    assert simhash.fingerprint(text.encode(), width) % (1 << 64) == reference_simhash(
        text, width
    )


def test_components_match_all_pairs_reference(spark):
    actual = simhash.find_near_duplicates(documents(spark, ROWS)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(expected_rows()[0])


def test_keeps_one_unmodified_row_per_component(spark):
    docs, (expected, components) = documents(spark, ROWS), expected_rows()
    deduped_rows = simhash.drop_near_duplicates(docs).collect()
    assert len(deduped_rows) == len(components) and set(deduped_rows) <= set(
        docs.collect()
    )
    assert all(
        (row.doc_id, reference_simhash(row.text), row.doc_id) in expected
        for row in deduped_rows
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"),
    [(0, 1 << 21), (3, 1 << 21), (4, 1 << 21), (4, 3000), (2, 3)],
)
def test_hamming_edges_yield_same_components_as_all_pairs(spark, distance, cell_size):
    rng, fingerprints = random.Random(distance), {0, -1, -(1 << 63)}
    for centre in (0, -1, *(rng.getrandbits(63) for _ in range(3))):
        bits = rng.sample(range(63), rng.choice([10, 25, 63]))
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
            for _ in range(70)
        }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = list(map(tuple, find_hamming_edges(df, distance, cell_size).collect()))
    near_pairs = find_pairs_within_distance(fingerprints, distance)
    assert set(edges) <= set(near_pairs) and len(set(map(frozenset, edges))) == len(
        edges
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs
    )


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [(5, 5), *zip(chain, chain[1:])]
    edges += [(node, node + 1) for node in range(400, 600)] + [
        (999, node) for node in range(700, 900)
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=150
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(roots_df.collect()) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
