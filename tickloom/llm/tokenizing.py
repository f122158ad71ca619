"""Encode text as token ids using a ``tokenizer.json`` file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import json
import operator
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.batches import build_binary_column, flatten_binary_column
from tickloom.sources import files

# Bytes of text that a task encodes per batch.
BATCH_BYTES = 4 << 20

_MAX_DEFINITION_CHARS = 64 << 20
_WORDS_PER_LOOKUP = 1 << 20
_WORDS_PER_CALL = 1 << 8
_CACHED_WORDS = 1_200_000
_LONGEST_CACHED_WORD = 40

_PUNCTUATION = ".,:;!?"
_WORD_SEPARATOR = " ~"

# Tokenizer steps that never cross a word boundary, whether at whitespace or at a _PUNCTUATION character.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_SECONDARY_PRE_TOKENIZERS = ({"type": "ByteLevel", "add_prefix_space": False},)


class SharedTokenizer:
    """A tokenizer broadcast to the executors. Only the driver needs access to its file."""

    def __init__(self, spark: SparkSession, path: str):
        definition = (
            files.read_text(spark, path)
            if ":/" in path
            else Path(path).read_text("utf-8")
        )
        if len(definition) > _MAX_DEFINITION_CHARS:
            raise ValueError(f"{path} is too large for a tokenizer file")
        self.vocabulary_size = (
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets for UTF-8 texts, appending ``end_id`` to each text if given."""
        # Workers cache broadcast values across tasks, so storing the encoder here also preserves its word cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        token_ids, offsets = state["encoder"].encode(texts)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    If the tokenizer config guarantees that words are tokenized independently, each distinct word is encoded
    once and cached. Otherwise, it falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _words_are_independent(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_column(texts)
        is_boundary = (
            _mark_word_ends(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_column(data, word_offsets)
        batch_starts = range(0, len(word_offsets), _WORDS_PER_LOOKUP)
        encoded = pa.concat_arrays(
            [
                self._look_up(words.slice(start, _WORDS_PER_LOOKUP))
                for start in batch_starts
            ]
        )
        id_bytes, byte_offsets = flatten_binary_column(encoded)
        return (
            id_bytes.view(np.uint32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed uint32 bytes, encoding any cache misses."""
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        misses = np.flatnonzero(
            np.fromiter(map(operator.is_, ids, itertools.repeat(None)), bool, len(ids))
        )
        for start in range(0, len(misses), _WORDS_PER_CALL):
            indices = misses[start : start + _WORDS_PER_CALL]
            ids[indices] = self._encode_new(distinct_words[indices])
        cacheable = misses[
            np.diff(flatten_binary_column(dict_array.dictionary)[1])[misses]
            <= _LONGEST_CACHED_WORD
        ]
        self._known.update(zip(distinct_words[cacheable], ids[cacheable]))
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        if len(self._known) > _CACHED_WORDS:
            self._known = dict(
                itertools.islice(self._known.items(), _CACHED_WORDS // 2)
            )
        return pa.array(ids, pa.large_binary()).take(dict_array.indices)

    def _encode_new(self, words: np.ndarray) -> list[bytes]:
        """Encode uncached words, joining them into one text with a rare separator where possible.

        This avoids the library's per-text overhead, which costs as much as encoding a word.
        """
        texts = [word.decode(errors="replace") for word in words]
        joinable = [
            text
            for text in texts
            if self.by_word and text[0] in " \n" and not text[-1].isspace()
        ]
        joined_ids, sep_ids = self._encode_whole(
            [_WORD_SEPARATOR.join(joinable), _WORD_SEPARATOR]
        )
        ids_by_text = {}
        if len(sep_ids) == 4:
            ends = 4 * np.flatnonzero(
                np.frombuffer(joined_ids + sep_ids, np.uint32)
                == np.frombuffer(sep_ids, np.uint32)
            )
            if len(ends) == len(joinable):
                spans = itertools.pairwise([-4, *ends.tolist()])
                ids_by_text = {
                    text: joined_ids[prev_end + 4 : end]
                    for text, (prev_end, end) in zip(joinable, spans)
                }
        remaining = [text for text in texts if text not in ids_by_text]
        ids_by_text.update(zip(remaining, self._encode_whole(remaining)))
        return [ids_by_text[text] for text in texts]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: a space or newline after definite non-whitespace, or punctuation after an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_boundary[space_idx] = (
        (data[space_idx - 1] > 0x20)
        & (data[space_idx - 2] != 0xC2)
        & (data[space_idx - 3] - np.uint8(0xE1) > 2)
    )
    punct_idx = (
        np.flatnonzero(
            functools.reduce(
                operator.or_, (data[1:] == byte for byte in _PUNCTUATION.encode())
            )
        )
        + 1
    )
    is_boundary[punct_idx] = (data[punct_idx - 1] | 0x20) - np.uint8(ord("a")) < 26
    return is_boundary


def _words_are_independent(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    def all_supported(steps: list[dict], supported: tuple[dict, ...]) -> bool:
        return all(
            any(step | settings == step for settings in supported) for step in steps
        )

    def spans_words(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_context_sensitive or any(
            char in _PUNCTUATION or char.isspace() for char in token["content"]
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _WORD_PRE_TOKENIZERS)
        and all_supported(pre_tokenizers[1:], _SECONDARY_PRE_TOKENIZERS)
        and all_supported(get_steps("normalizer", "normalizers"), _LOCAL_NORMALIZERS)
        and not config["model"].get("dropout")
        and not any(map(spans_words, config.get("added_tokens", [])))
    )
