"""Deduplication and top-N per key. Rows are reduced per partition first, so hot keys stay cheap."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions.missing import all_not_null, nan_to_null, nulls_last
from rostrum.settings import ENTRY_KEY
from rostrum.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum size of the duplicate-key bitmap in 64-bit words, regardless of the number of duplicates.
BITMAP_WORDS = 2**20


def keep_top_n(
    df: DataFrame, key: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans the filter as a group limit, which trims each partition before the shuffle.
    """
    # Key columns run from coarse to fine. Sorting is fastest with a high-cardinality column first.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(key)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_last_n(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows per key when sorted ascending by the ``order_by`` columns."""
    return keep_top_n(df, key, [F.desc(name) for name in order_by], n, "_rank").drop(
        "_rank"
    )


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Order, **aggs: Column
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, plus aggregates over the key's rows.

    Aggregates and streaming inputs require ``min_by``; otherwise the faster group limit is used.
    """
    value_cols = [name for name in df.columns if name not in key and name not in aggs]
    if not aggs and not df.isStreaming:
        return keep_top_n(df, key, order_by, 1, "_rank").select(*key, *value_cols)
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_kept")
    return (
        df.groupBy(*reversed(key))
        .agg(first_row, *(expr.alias(name) for name, expr in aggs.items()))
        .select(*key, "_kept.*", *aggs)
    )


def result_priority(columns: Collection[str]) -> list[Column]:
    """Return sort keys: best position, most points, lowest result id. Skip missing columns."""
    exprs = {
        "position_order": F.col("position_order"),
        "points": -nan_to_null("points"),
        "result_id": F.col("result_id"),
    }
    return [
        part
        for name, expr in exprs.items()
        if name in columns
        for part in nulls_last(expr)
    ]


def best_results(
    results: DataFrame, key: Sequence[str] = ENTRY_KEY, **aggs: Column
) -> DataFrame:
    """Keep the best result per key, dropping rows with any null key column. Supports streaming."""
    valid = results.filter(all_not_null(key))
    return keep_first(valid, key, result_priority(results.columns), **aggs)


def best_results_with_counts(
    results: DataFrame, key: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Return ``best_results`` with ``n_removed``, the number of duplicates dropped per key.

    Most keys are unique, so keys are counted separately, and full rows are shuffled only if their
    key hashes to the same bitmap bit as a duplicate key. ``results`` is scanned three times.
    """
    valid = results.filter(all_not_null(key))
    word_idx = F.pmod(F.xxhash64(*key), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*key), F.lit(64))
    )
    duplicate_keys = valid.groupBy(*key).count().filter(F.col("count") > 1)
    bitmap = duplicate_keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = valid.withColumn("_word", word_idx).join(
        F.broadcast(materialize(bitmap)), "_word", "left"
    )
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    candidates, unique = (
        joined.filter(cond).select(*results.columns) for cond in (~is_unique, is_unique)
    )
    deduplicated = best_results(candidates, key, n_removed=F.count("*") - 1)
    return deduplicated.unionByName(unique.withColumn("n_removed", F.lit(0)))
