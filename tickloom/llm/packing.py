"""Sequence packing by concatenating all documents and splitting the token stream into fixed-length sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    input_file_block_start,
    input_file_name,
    lit,
)

from tickloom.functions.frames import aggregate, with_columns, select_columns
from tickloom.llm.batches import build_binary_column, split_batches_by_bytes
from tickloom.llm.documents import doc_id, text_bytes
from tickloom.llm.prefix_sums import exclusive_prefix_sum
from tickloom.llm.tokenizing import BATCH_BYTES, SharedTokenizer
from tickloom.sources.store import materialize


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    in_file_order: bool = False,
) -> DataFrame:
    """Pack documents into sequences and return one boundary record per document segment.

    The first pass tokenizes each partition locally and materializes the token ids with their local offsets.
    Prefix sums of the partition totals convert these to global offsets, which the second pass uses to split the
    stream. Neither text nor token ids are shuffled, so documents keep the input's partition and row order; sort
    the input for a different order. Every sequence but the last is full.

    Spark assigns files to partitions based on file size and core count. With ``in_file_order``, rows read from a
    single stored table keep their write order, so every cluster produces the same sequences.

    A segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. ``ids`` stores them as little-endian uint32. A null or empty text encodes
    to just ``end_id``, and a long text spans several sequences. Duplicate rows are packed once per occurrence and
    are distinguished by ``doc_offset``, the document's global offset in the stream. A null id stays null.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    texts = docs.select(
        doc_id(),
        text_bytes().alias("text"),
        (input_file_name() if in_file_order else lit("")).alias("file"),
        (input_file_block_start() if in_file_order else lit(0).cast("bigint")).alias(
            "block"
        ),
    )
    encoded = materialize(
        _encode_runs(texts, SharedTokenizer(docs.sparkSession, tokenizer_path), end_id),
        "zstd",
    )
    run_totals = aggregate(
        encoded, ["file", "block", "part", "run"], tokens="sum(doc_tokens)"
    )
    # There is one row per partition or file split, which bounds the size of both this window and the broadcast.
    # Sort by file name length first, since Spark only zero-pads part numbers to five digits.
    base_offsets = select_columns(
        run_totals,
        "part",
        "run",
        base=exclusive_prefix_sum("tokens", [], "length(file), file, block, part"),
    )

    with_offsets = with_columns(
        encoded.join(broadcast(base_offsets), ["part", "run"]),
        doc_offset="base + run_offset",
    )
    # Using length(ids) here makes Spark fetch the ids once per document instead of once per segment.
    sequence_ids = f"sequence(doc_offset div {sequence_length}, (doc_offset + length(ids) div 4 - 1) div {sequence_length})"
    segments = with_columns(
        with_columns(with_offsets, sequence_id=f"explode({sequence_ids})"),
        piece_start=f"greatest(doc_offset, sequence_id * {sequence_length})",
        piece_end=f"least(doc_offset + doc_tokens, (sequence_id + 1) * {sequence_length})",
    )
    return segments.selectExpr(
        "doc_id",
        "piece_start - doc_offset AS start",
        "piece_end - piece_start AS length",
        "doc_tokens",
        "sequence_id",
        f"piece_start % {sequence_length} AS offset",
        "doc_offset",
        "substring(ids, int(4 * (piece_start - doc_offset) + 1), int(4 * (piece_end - piece_start))) AS ids",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Combine :func:`pack` segments into one row per sequence with ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    A short final sequence is padded to the full length, unless its own length is a power of two.
    """
    sorted_segments = (
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids)))"
    )
    sequences = aggregate(
        segments, ["sequence_id"], n_tokens="sum(length)", pieces=sorted_segments
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({sequence_length} - n_tokens))"
    padding = f"repeat(string(X'{pad_id.to_bytes(4, 'little').hex()}'), {pad_length})"
    return select_columns(
        sequences,
        "sequence_id",
        "n_tokens",
        ids=f"binary(array_join(CAST(pieces.ids AS array<string>), '') || {padding})",
        boundaries="transform(pieces, p -> struct(p.offset, p.doc_id, p.start, p.length))",
    )


def _encode_runs(
    texts: DataFrame, tokenizer: SharedTokenizer, end_id: int
) -> DataFrame:
    """Tokenize each document and record its offset in its ``run``: the rows one task reads from one file split."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_by_split, tokens_by_run = {}, Counter()
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            token_ids, doc_bounds = tokenizer.encode(batch["text"], end_id)
            splits = zip(batch["file"].to_pylist(), batch["block"].to_pylist())
            runs = [
                run_by_split.setdefault(split, len(run_by_split)) for split in splits
            ]
            offsets = []
            for run, num_tokens in zip(runs, np.diff(doc_bounds).tolist()):
                offsets.append(tokens_by_run[run])
                tokens_by_run[run] += num_tokens
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "file", "block")},
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "run": pa.array(runs, pa.int32()),
                    "run_offset": pa.array(offsets, pa.int64()),
                    "doc_tokens": np.diff(doc_bounds),
                    "ids": build_binary_column(token_ids, doc_bounds).cast(pa.binary()),
                }
            )

    position_schema = "file string, block bigint, part int, run int, run_offset bigint"
    return texts.mapInArrow(
        encode_partition,
        f"doc_id bigint, {position_schema}, doc_tokens bigint, ids binary",
    )
