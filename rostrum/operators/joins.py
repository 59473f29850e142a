"""Skew-aware lookup joins and DataFrame unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.session import can_broadcast, get_shuffle_partitions
from rostrum.sources.hot_keys import HotKeys, Key, get_key_columns

SALT = "_salt"
SALTED_COPY = "_salted_copy"
CANDIDATE_VALUE = "_offered_value"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    how: str = "left",
    like: HotKeys | DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one or a few rows per key.

    Null keys never match. The lookup table is broadcast if it fits the session's threshold.
    Otherwise both sides are shuffled, and Spark splits skewed partitions across tasks.

    Spark detects skew by compressed partition size, so it can miss hot keys caused by duplicate
    rows. To salt hot keys explicitly, pass ``like``: either a stored DataFrame with the same key
    distribution as ``df``, or its ``HotKeys`` profile, which several joins can share. Salting
    blocks predicate pushdown, so filter ``df`` first.
    """
    if not can_broadcast(lookup_df):
        return shuffle_lookup_join(df, lookup_df, key, how, like)
    key = list(get_key_columns(key))
    return _restore_column_order(df.join(F.broadcast(lookup_df), key, how), df)


def shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    how: str = "left",
    like: HotKeys | DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join to a lookup table that may be too large to broadcast. See ``lookup_join``."""
    key = list(get_key_columns(key))
    dtypes = dict(lookup_df.dtypes)
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(key)}
    left = df
    right = lookup_df.withColumnsRenamed(key_aliases)
    # Spark only splits skewed partitions if the join has its own shuffle. Also joining on the hashes
    # stops an aggregate or window on the same key from reusing it. As expressions they are not shuffled.
    left_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in key))
    right_hash = F.xxhash64(*key_aliases.values())
    hot_keys = HotKeys(like, key) if isinstance(like, DataFrame) else like
    is_hot = hot_keys.is_hot(key) if hot_keys else None
    if is_hot is not None:
        num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
        left = df.withColumn(SALT, F.spark_partition_id() % num_salts)
        right = lookup_df.withColumn(
            SALTED_COPY, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        right = right.withColumnsRenamed(key_aliases)
        left_hash = left_hash.bitwiseXOR(F.col(SALT))
        right_hash = right_hash.bitwiseXOR(F.col(SALTED_COPY))

    def build_key_condition(name: str) -> Column:
        left_key = F.col(name)
        right_key = F.col(key_aliases[name])
        return left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key

    conditions = [left_hash == right_hash, *map(build_key_condition, key)]
    return _restore_column_order(
        left.join(right, conditions, how).drop(SALTED_COPY, *key_aliases.values()), df
    )


def nested_lookup_join(
    df: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    key: tuple[str, str],
    like: HotKeys,
) -> DataFrame:
    """Join two lookup tables on a ``(group, member)`` key, shuffling ``df`` only once.

    Rows without a match in ``groups`` are dropped. ``members`` has one or a few rows per key and
    one value column. Each row gets the minimum matching value, or null if unmatched. ``members``
    scales with ``df``, so it is never broadcast. ``like`` identifies the hot groups and keys.
    """
    group_col, member_col = key
    [value_col] = members.drop(*key).columns
    output_cols = [*df.columns, *groups.drop(group_col).columns, value_col]
    df = df.filter(F.isnotnull(group_col))
    members = members.dropna()
    partition_cols = [group_col]
    if (is_hot_group := like.is_hot(group_col)) is not None:
        # Salt hot groups by member, and replicate a hot member's value to every salt bucket.
        num_salts = F.when(
            is_hot_group, get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        is_hot_key = like.is_hot(key)
        num_copies = (
            F.lit(1)
            if is_hot_key is None
            else F.when(is_hot_key, num_salts).otherwise(1)
        )
        base_salt = F.pmod(F.hash(F.col(member_col).cast("string")), num_salts)
        df = df.withColumn(
            SALT, (base_salt + F.spark_partition_id() % num_copies) % num_salts
        )
        members = members.withColumn(
            SALT, F.explode(F.sequence(base_salt, base_salt + num_copies - 1))
        )
        members = members.withColumn(SALT, F.col(SALT) % num_salts)
        groups = groups.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        partition_cols.append(SALT)
    # Joining on the full key would need another shuffle. A window reuses the group join's shuffle.
    combined = df.unionByName(
        members.withColumnRenamed(value_col, CANDIDATE_VALUE), allowMissingColumns=True
    )
    min_value = F.min(CANDIDATE_VALUE).over(
        Window.partitionBy(*partition_cols, member_col)
    )
    enriched = (
        combined.repartition(*partition_cols)
        .withColumn(value_col, min_value)
        .filter(F.isnull(CANDIDATE_VALUE))
    )
    return enriched.join(groups, partition_cols).select(*output_cols)


def _restore_column_order(joined: DataFrame, original: DataFrame) -> DataFrame:
    return joined.select(
        *original.columns, *joined.drop(SALT, *original.columns).columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
