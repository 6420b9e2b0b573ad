"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.sources.storage import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

# Target number of rows that a single task handles for one join key.
ROWS_PER_SALT = 50_000

# Rows sampled per ROWS_PER_SALT input rows to estimate key frequencies.
SAMPLES_PER_SALT = 25

# Only the most frequent keys are salted. Any other key has less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``df`` to a lookup table with one row per key, salting hot keys to reduce skew.

    Each hot key gets a number of salts proportional to its row count, and its lookup row is
    replicated once per salt. A row's salt is a hash of the ``spread_by`` column and its partition
    ID, which also spreads duplicate rows and is stable across task retries.
    The result matches a plain inner, left, semi or anti join, even if the estimated key
    frequencies are inaccurate.
    """
    join_keys = list(join_keys)
    hot_keys = checkpoint(
        df.sample(SAMPLES_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / SAMPLES_PER_SALT).alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"), *join_keys)
        .limit(MAX_HOT_KEYS)
    ).hint("broadcast")
    n_salts = F.coalesce("_n_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left = df.join(hot_keys, join_keys, "left").select(
        *df.columns, row_salt.alias("_salt")
    )
    right = lookup.join(hot_keys, join_keys, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A lookup table with one row per key that is usually small, but not guaranteed to be.

    The table is checkpointed and its size estimated once. Joins broadcast it to avoid a shuffle
    if it is small enough, and otherwise fall back to `salted_join`.
    """

    def __init__(self, table: DataFrame, join_keys: Sequence[str]) -> None:
        self.table = checkpoint(table)
        self._keys = list(join_keys)
        self._bytes = self.table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]

    @property
    def is_empty(self) -> bool:
        return self._bytes is None

    def join(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to the lookup table."""
        if self.is_empty or self._bytes <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(self.table), self._keys, how)
        return salted_join(df, self.table, self._keys, spread_by, how)
