"""Idempotent merges into the stored result, entry and score tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.functions.missing import all_not_null, nan_to_null
from rostrum.operators.dedupe import keep_first, keep_last_n, result_priority
from rostrum.operators.entries import RESOLVED_COLUMNS, finished_in_top, dedupe_results
from rostrum.operators.joins import lookup_join
from rostrum.settings import ENTRY_KEY, STARTER_KEY
from rostrum.sources.scratch import materialize, scratch_scope
from rostrum.sources.upsert_table import UpsertTable

RESULT_COLUMNS = (
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "grid",
    "position_text",
    "position_order",
    "points",
    "status_id",
)


def store_results(table: UpsertTable, results: DataFrame) -> None:
    """Initialize a result table keyed by ``result_id``, with no corrections applied."""
    table.replace(
        results.select(*RESULT_COLUMNS)
        .withColumn("points", nan_to_null("points"))
        .distinct()
        .withColumn("action", F.lit("kept"))
        .withColumn("line_id", F.lit(None).cast("bigint"))
        .withColumn("sent_at", F.lit(None).cast("timestamp"))
    )


@scratch_scope()
def merge_corrections(table: UpsertTable, accepted: DataFrame) -> None:
    """Upsert the most recently sent accepted line for each result.

    Rows are versioned by ``(sent_at, line_id)``, so a late file never overwrites newer data.
    """
    version = ["sent_at", "line_id"]
    latest = keep_last_n(
        accepted.select(*RESULT_COLUMNS, *version), ["result_id"], version
    )
    is_newer = F.isnull("stored_version") | (
        F.struct(*version) > F.col("stored_version")
    )
    in_initial_load = F.col("action").isin("kept", "updated")
    changes = materialize(latest)
    existing = table.find(changes).withColumn("stored_version", F.struct(*version))
    table.commit(
        changes.join(
            existing.select("result_id", "action", "stored_version"),
            "result_id",
            "left",
        )
        .filter(is_newer)
        .withColumn("action", F.when(in_initial_load, "updated").otherwise("inserted"))
        .drop("stored_version")
    )


@scratch_scope()
def upsert_result_batch(
    table: UpsertTable,
    results: DataFrame,
    races: DataFrame,
    batch: int,
    is_open: bool = False,
) -> None:
    """Upsert a batch, keeping the best result per season, round and driver.

    An already applied batch is skipped unless ``is_open`` is set, as it may then have new rows.
    ``first_batch`` is the batch that inserted the key; ``kept_batch`` supplied its current row.
    """
    last_batch = table.last_batch()
    if last_batch is not None and batch <= last_batch and not is_open:
        return
    deduped = dedupe_results(results, races)
    deduped = deduped.withColumns(
        {"first_batch": F.lit(batch), "kept_batch": F.lit(batch)}
    )
    if table.last_batch(before=batch) is None:
        table.commit(deduped, batch)
        return
    incoming = materialize(deduped)
    candidates = incoming.unionByName(table.find(incoming, before=batch))
    sort_keys = [*result_priority(RESOLVED_COLUMNS), "kept_batch"]
    best = keep_first(
        candidates, ENTRY_KEY, sort_keys, first_batch=F.min("first_batch")
    )
    table.commit(best.filter(F.col("kept_batch") == batch), batch)


def backfill_labels(table: UpsertTable, results: DataFrame) -> DataFrame:
    """Backfill ``y`` in a stored score log from each starter's best recorded finishing position.

    Returns every score with its previous label ``logged_y``, its ``y`` and the ``action`` taken:
    ``unmatched``, ``filled``, ``confirmed`` or ``corrected``.
    """
    labels = (
        results.filter(all_not_null([*STARTER_KEY, "position_order"]))
        .groupBy(*STARTER_KEY)
        .agg(F.max(finished_in_top()).alias("final_y"))
    )
    logged_label = F.col("logged_y")
    final_label = F.col("final_y")
    action = (
        F.when(final_label.isNull(), "unmatched")
        .when(logged_label.isNull(), "filled")
        .when(logged_label == final_label, "confirmed")
        .otherwise("corrected")
    )
    scores = table.read()
    audit = materialize(
        lookup_join(
            scores.withColumnRenamed("y", "logged_y"), labels, STARTER_KEY, like=scores
        )
        .withColumns({"y": F.coalesce(final_label, logged_label), "action": action})
        .drop("final_y")
    )
    table.commit(
        audit.filter(F.col("action").isin("filled", "corrected")).select(
            *scores.columns
        )
    )
    return audit
