"""Store a corpus as flat files of token ids that a data loader can memory-map.

A folder contains shards in ascending ``doc_id`` order, each made of three headerless little-endian files:

``NAME.tokens``   concatenated token ids: uint16 if they fit, otherwise uint32
``NAME.offsets``  uint64: each document's start offset in ``NAME.tokens``, followed by the final end offset
``NAME.docs``     int64: each document's id

The Parquet table ``manifest`` lists the shards with their global token and document offsets. It is written last
and references only files from successful tasks, so failed or retried tasks do not affect the result.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import with_columns
from tickloom.llm.batches import (
    build_binary_column,
    split_batches_by_bytes,
    split_ranges_by_size,
)
from tickloom.llm.documents import doc_id, scan_width, text_bytes
from tickloom.llm.prefix_sums import exclusive_prefix_sum
from tickloom.llm.tokenizing import BATCH_BYTES, SharedTokenizer
from tickloom.sources import files

_SHARD_SCHEMA = "shard bigint, name string, token_type string, documents bigint, null_ids bigint, tokens bigint"
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, write the shards to a new folder and return the manifest.

    Null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written, ordered by text.
    Null ids sort first; they are stored as 0 and counted in the manifest's ``null_ids``.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    folder = files.qualify_path(spark, folder)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    token_type = (
        "<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
        entry = {
            "shard": partition_id,
            "name": name,
            "token_type": token_type,
            "documents": 0,
            "null_ids": 0,
            "tokens": 0,
        }
        fs, path = files.resolve_task_file_system(folder)
        fs.create_dir(path)
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(fs.open_output_stream(f"{path}/{name}.{suffix}"))
                for suffix in ("tokens", "offsets", "docs")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in split_batches_by_bytes(
                itertools.chain([first_batch], batches), BATCH_BYTES
            ):
                token_ids, offsets = tokenizer.encode(batch["text"], end_id)
                tokens_file.write(token_ids.astype(token_type))
                offsets_file.write((entry["tokens"] + offsets[1:]).astype("<u8"))
                doc_ids_file.write(
                    batch["doc_id"].fill_null(0).to_numpy().astype("<i8")
                )
                entry["documents"] += len(batch)
                entry["null_ids"] += batch["doc_id"].null_count
                entry["tokens"] += len(token_ids)
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(doc_id(), text_bytes().alias("text"))
    sorted_texts = texts.repartitionByRange(
        scan_width(docs), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    manifest = with_columns(
        sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA),
        token_base=exclusive_prefix_sum("tokens", [], "shard"),
        document_base=exclusive_prefix_sum("documents", [], "shard"),
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` as packed uint32."""
    folder = files.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = TokenShard(folder, entry)
            for start, end in split_ranges_by_size(shard.offsets, _TOKENS_PER_BATCH):
                offsets = shard.offsets[start : end + 1].astype(np.int64)
                token_ids = shard.tokens[offsets[0] : offsets[-1]].astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            shard.doc_ids[start:end],
                            mask=np.arange(start, end) < entry["null_ids"],
                        ),
                        "start": entry["token_base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": build_binary_column(
                            token_ids, offsets - offsets[0]
                        ).cast(pa.binary()),
                    }
                )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), manifest["shard"].cast("int")
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random-access reader for one manifest entry: ``shard[n]`` returns the token ids of its n-th document.

    Files on a mounted file system are memory-mapped; shards in an object store are downloaded.
    """

    def __init__(self, folder: str, entry: Mapping):
        fs, path = (
            files.resolve_task_file_system(folder)
            if ":/" in folder
            else (LocalFileSystem(), folder)
        )
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )

        def load_array(suffix: str, dtype: str, count: int) -> np.ndarray:
            with open_file(f"{path}/{entry['name']}.{suffix}") as source:
                if source.size() != count * np.dtype(dtype).itemsize:
                    raise OSError(
                        f"{entry['name']}.{suffix} does not have the size that the manifest states"
                    )
                return np.frombuffer(source.read_buffer(), dtype)

        self.tokens = load_array("tokens", entry["token_type"], entry["tokens"])
        self.offsets = load_array("offsets", "<u8", entry["documents"] + 1)
        self.doc_ids = load_array("docs", "<i8", entry["documents"])

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][number] : self.offsets[1:][number]]
