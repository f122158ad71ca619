"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tickloom.functions.frames import aggregate, with_columns, select_columns
from tickloom.llm.components import connected_components
from tickloom.llm.documents import (
    WHITESPACE_PATTERN,
    ROW_KEY_TYPE,
    filter_by_decisions,
    row_key,
    text_bytes,
)
from tickloom.llm.hamming import find_hamming_edges
from tickloom.llm.skew import salted_join
from tickloom.sources.store import materialize

_HASH_SEED = 42
_BYTES_AT_ONCE = 1 << 20
_WHITESPACE_RE = re.compile(WHITESPACE_PATTERN.encode())


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes, or 0 if there are no words."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, with ``kept`` marking component representatives.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    a single shingle; null or blank text has fingerprint 0, which is matched like any other. Fingerprints are connected
    if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest id in the connected
    component, or null if all its ids are null. Duplicate rows are all returned, but fingerprints are deduplicated
    before the search.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(row_key(), text_bytes().alias("text"))
    doc_fingerprints = materialize(
        texts.mapInArrow(
            add_fingerprints, f"row_key {ROW_KEY_TYPE}, fingerprint bigint"
        )
    )
    nodes = materialize(
        aggregate(
            doc_fingerprints,
            ["fingerprint"],
            first="min(struct(row_key.doc_id IS NULL, row_key))",
        )
    )
    components = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance)
    )

    clustered = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(with_columns(clustered, root="coalesce(root, fingerprint)"))
    representatives = aggregate(clustered, ["root"], leader="min(first).row_key")
    lookup = salted_join(
        clustered.drop("first"), representatives, "root", "fingerprint"
    ).select("fingerprint", "leader")
    return select_columns(
        salted_join(doc_fingerprints, lookup, "fingerprint", "row_key"),
        "row_key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row_key",
        kept="row_key = leader",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, with all its columns."""
    return filter_by_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text in batches to bound memory use."""
    words: list[bytes] = []
    start = num_words = 0
    while start < len(text):
        separator = _WHITESPACE_RE.search(text, start + _BYTES_AT_ONCE)
        end = separator.end() if separator else len(text)
        new_words = text[start:end].lower().split()
        words, start, num_words = (
            words[max(len(words) - shingle_words + 1, 0) :] + new_words,
            end,
            num_words + len(new_words),
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])
