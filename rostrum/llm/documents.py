"""Document keys and helpers for joining per-document results back to the input rows.

A document table has an integer ``doc_id`` and a ``text``; either may be null or duplicated.
Rows that match on both are treated as one document: they get the same result and rank equally.
Documents are ordered by id, with nulls last and ties broken by a hash.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.operators.joins import lookup_join, shuffle_lookup_join
from rostrum.sources.hot_keys import Key

DOC_KEY = ["doc_order", "doc_hash"]
DOC_KEY_DDL = "doc_order long, doc_hash long"

_MAX_DOC_ORDER = 2**63 - 1
_DIGEST_BYTES = 16


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, ``doc_id``, ``text`` (empty if null) and the input as a ``row`` struct.

    Nesting the input avoids name collisions between the caller's columns and an operator's.
    """
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ORDER)).alias("doc_order"),
        F.xxhash64(doc_id, "text").alias("doc_hash"),
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unwrap_rows(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``wrap_with_doc_key``, adding or replacing ``result_cols``."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_cols | {name: c.alias(name) for name, c in result_cols.items()}
        ).values()
    )


def join_large_table(
    df: DataFrame, table: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join a table that grows with the corpus, always using a sort-merge join, which can spill.

    Broadcasting is unsafe because size on disk poorly predicts the memory its arrays and hashes use.
    """
    return shuffle_lookup_join(df, table.hint("merge"), key, how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``excluded``."""
    return lookup_join(
        wrap_with_doc_key(docs),
        excluded.select(*DOC_KEY).distinct(),
        DOC_KEY,
        "left_anti",
    ).select("row.*")


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` rows with distinct hashes, independently of partitioning.

    Rows are filtered before the shuffle, so only about twice that many need to be sorted.
    """
    sampled = df.withColumn("_draw", row_hash).filter(
        F.pmod("_draw", df.count() + 1) <= 2 * max_rows
    )
    return (
        sampled.dropDuplicates(["_draw"])
        .orderBy("_draw")
        .limit(max_rows)
        .drop("_draw")
        .toArrow()
    )


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 truncated to 128 bits; collisions are negligible in any corpus."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, _DIGEST_BYTES)
