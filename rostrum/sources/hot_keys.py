"""Detect hot keys: skewed key values that account for a large share of a table's rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.session import get_shuffle_partitions
from rostrum.settings import SEED

# Hot values are detected from a sample of the rows. Any beyond the limit are left for Spark to handle.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 100
MAX_VALUES_PER_KEY = 200

Key = str | Sequence[str]


def get_key_columns(key: Key) -> tuple[str, ...]:
    """Return the column names of a single-column or composite key."""
    return (key,) if isinstance(key, str) else tuple(key)


class HotKeys:
    """Detect values of ``keys`` that would each fill at least half an average shuffle partition.

    All keys are profiled lazily in a single pass over ``df``, the first time a join needs them.
    """

    def __init__(self, df: DataFrame, *keys: Key):
        self._rows = df
        self._keys = [get_key_columns(key) for key in keys]

    def is_hot(self, key: Key) -> Column | None:
        """Return a predicate matching hot values of ``key``, or ``None`` if there are none."""
        hot_hashes = self._values[self._keys.index(get_key_columns(key))]
        return _fingerprint(key).isin(hot_hashes) if hot_hashes else None

    @cached_property
    def _values(self) -> list[list[int]]:
        hashes = F.posexplode(F.array(*map(_fingerprint, self._keys))).alias(
            "key", "value"
        )
        grouped = (
            self._rows.sample(SAMPLE_FRACTION, seed=SEED)
            .select(hashes)
            .rollup("key", "value")
        )
        max_rows = (MAX_VALUES_PER_KEY + 1) * len(self._keys) + 1
        top_counts = (
            grouped.count().orderBy(F.desc("count"), "value").limit(max_rows).collect()
        )
        sample_size = top_counts[0]["count"] / len(self._keys) if top_counts else 0
        min_count = max(
            sample_size / (2 * get_shuffle_partitions(self._rows.sparkSession)),
            MIN_SAMPLED_ROWS,
        )
        hot = [
            (key_idx, value)
            for key_idx, value, n in top_counts
            if value is not None and n >= min_count
        ]
        return [
            [value for key_idx, value in hot if key_idx == i]
            for i in range(len(self._keys))
        ]


def _fingerprint(key: Key) -> Column:
    """Hash the key columns as strings so that equal values match regardless of column type."""
    return F.xxhash64(*(F.col(name).cast("string") for name in get_key_columns(key)))
