"""Synthetic document helpers for the tests."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with columns used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc_order",
    "doc_hash",
    "digest",
    "removed",
    "guess",
    "best",
    "_salt",
    "a.b",
]


def random_text(seed: int, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate random words. Different seeds rarely produce the same word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_documents(spark, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with conflicting columns and up to three partitions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(df.coalesce(3))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str]:
    """Return the document texts in a data directory, keyed by ``doc_id`` in ascending order."""
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents"))
    )
