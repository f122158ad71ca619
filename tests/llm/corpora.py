"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tickloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOKENIZERS = (BYTE_TOKENIZER, WORD_TOKENIZER)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key size count salt salts digest content winner score label quality draw place epoch weight target part"
    " start end length offset ids shard slot root fingerprint spans anchor segment n_tokens n_bytes kind batch cut"
).split()

_SYLLABLES = "ka lo mi ren tu sa vel or in ed qua bri zon é ñu ßa".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word.capitalize() + "." if rng.random() < 0.1 else word for word in words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return normal documents plus edge cases: nulls in every column, empty and long texts, duplicate rows and ids."""
    normal_rows = [
        (doc_id, generate_text(doc_id, 5 + 11 * doc_id % 170), "en", f"s{doc_id % 4}")
        for doc_id in range(40)
    ]
    edge_case_rows = [
        (100, None, None, None),
        (101, "", "en", "s0"),
        (102, " \t\n\x0b\x0c\r ", "en", "blank"),
        (103, "one", None, "s1"),
        (104, "Ünï   cödé  　x 漢字 🙂\x00 İ K <|endoftext|> it's  \n\n", "de", "é"),
        (105, generate_text(105, 30_000), "en", None),
        (None, generate_text(106, 90), "en", "s2"),
        (None, generate_text(107, 3), "en", "s2"),
        (-7, generate_text(3, 38).replace("k", "K"), "fr", ""),
        (1 << 62, generate_text(9, 104), "fr", "s3"),
        (7, generate_text(108, 70), "en", "s3"),
    ]
    return [*normal_rows, *edge_case_rows, normal_rows[12], normal_rows[12]]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, lang, source) rows and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    df = spark.createDataFrame(full_rows, SCHEMA).repartition(partitions)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token ids from encoding each full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
