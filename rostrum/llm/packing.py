"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    rebatch_by_text_bytes,
)
from rostrum.llm.documents import wrap_with_doc_key
from rostrum.llm.packing_plan import N_GROUPS, Slot, plan_slots
from rostrum.llm.tokenizing import TOKEN, Encoder, read_tokenizer
from rostrum.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Larger batches contain more repeated words, which are encoded only once.
_BLOCK_BYTES = 3 << 20


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the tokens into chunks.

    Returns ``doc_id, piece, start, length, ids``. When a document exceeds ``capacity``, only its
    first chunk may be partial. ``ids`` holds little-endian uint32 token ids. Null text is treated
    as empty and yields a one-token chunk. Each row is chunked independently, including duplicates
    and rows with a null id; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_bc.value)
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_index = parent_indices(n_chunks)
            chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                TOKEN, copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": pack_binary(token_ids, sizes_to_offsets(end - start)),
                }
            )

    texts = wrap_with_doc_key(docs).select("doc_id", "text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, n_groups: int = N_GROUPS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Only the histogram of chunk lengths is collected to the driver. The resulting plan maps each
    length and rank to a position, so packing is global across the corpus. Sequences are numbered
    from 0 and filled from offset 0 without gaps. Chunks of equal length are interchangeable and
    are assigned in storage order.
    """
    spark = chunks.sparkSession
    row = F.struct(
        *(chunks[f"`{name}`"] for name in chunks.drop("sequence_id", "offset").columns)
    )
    indexed_chunks = materialize(
        chunks.select(
            row.alias("row"),
            F.col("length").cast("long").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    # Rank within each partition to avoid skew: even the most common length spans many tasks.
    partition_counts = materialize(
        indexed_chunks.groupBy("length", "part").agg(F.count("*").alias("n"))
    )
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col(
        "n"
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("number")) - 1
    )
    ranked = indexed_chunks.join(
        partition_counts.withColumn("before", rank_offset).hint("merge"),
        ["length", "part"],
    )
    ranked = ranked.withColumn("rank", F.col("before") + local_rank)

    plan = plan_slots(
        dict(partition_counts.groupBy("length").agg(F.sum("n")).collect()),
        capacity,
        n_groups,
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Slot._fields)).T
    slots = spark.createDataFrame(pa.table(list(columns), list(Slot._fields)))
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + rank_in_slot % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks by offset into ``sequence_id, doc_ids, lengths, ids``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )
