"""Key salting to mitigate data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickloom.functions.frames import with_columns, estimate_input_bytes, select_columns
from tickloom.sources.store import materialize

# A hot key must have at least 1/_MAX_HOT_KEYS of all rows, which caps the number of hot keys and the broadcast size.
_MAX_HOT_KEYS = 100_000
_MIN_HOT_ROWS = 32

_MAX_BROADCAST_BYTES = 8 << 20


def select_hot_keys(key_counts: DataFrame, key: str, total: int) -> DataFrame:
    """Select hot keys by their ``count`` out of ``total`` rows, setting ``salts`` to the square root of the count."""
    hot_keys = key_counts.where(
        col("count") >= max(-(-total // _MAX_HOT_KEYS), _MIN_HOT_ROWS)
    )
    return materialize(select_columns(hot_keys, key, salts="int(sqrt(count))"))


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    return select_hot_keys(rows.groupBy(key).count(), key, rows.count())


def with_salt_counts(rows: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add a ``salts`` column with the number of salt values for each row's key, 1 unless the key is hot."""
    return with_columns(
        rows.join(broadcast(hot_keys), key, "left"), salts="coalesce(salts, 1)"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with few rows per key, salting hot keys by a hash of ``salt_by``."""
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    salted_rows = with_columns(
        with_salt_counts(rows, hot_keys, key),
        salt=f"int(pmod(xxhash64({salt_by}), salts))",
    )
    replicated_lookup = with_columns(
        with_salt_counts(lookup, hot_keys, key), salt="explode(sequence(0, salts - 1))"
    )
    return salted_rows.drop("salts").join(
        replicated_lookup.drop("salts"), [key, "salt"], "left"
    )


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key: broadcast if its files are small, else salted."""
    if estimate_input_bytes(lookup) <= _MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, "left")
    return salted_join(rows, lookup, key, salt_by).drop("salt")
