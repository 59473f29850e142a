"""Balanced partitioning of large, similarly sized groups, such as index shards."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rostrum.session import get_shuffle_partitions

# A shard id is its source partition id shifted left by this many bits, plus its index within that
# partition. Spark's ``monotonically_increasing_id`` uses the same layout.
PARTITION_SHIFT_BITS = 33


def index_in_partition(id_col: str) -> Column:
    """Return the index of a shard or row within its source partition."""
    return F.col(id_col) % (1 << PARTITION_SHIFT_BITS)


def group_by_shard(df: DataFrame, shard_col: str, *extra_cols: str) -> GroupedData:
    """Group by the given columns, assigning shards to tasks round-robin. With only a few shards
    per task, hash partitioning would cause heavy skew."""
    n_tasks = 2 * get_shuffle_partitions(df.sparkSession)
    slot = (
        2 * F.shiftright(shard_col, PARTITION_SHIFT_BITS)
        + index_in_partition(shard_col)
        + F.hash(F.lit(0), *extra_cols)
    )
    assigned = df.withColumn("task", F.pmod(slot, n_tasks).cast("int"))
    return assigned.repartitionById(n_tasks, "task").groupBy(
        "task", shard_col, *extra_cols
    )
