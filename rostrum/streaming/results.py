"""Streaming jobs over race results.

Results can arrive years late and must still be processed, so these jobs set no watermark. Each
``start_*`` function stores its output table and checkpoint in ``folder`` and resumes from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostrum.operators.dedupe import best_results
from rostrum.operators.entries import (
    finished_in_top,
    placed_results,
    join_results_to_races,
    with_names,
    with_qpos,
)
from rostrum.operators.form import current_form, latest_entries
from rostrum.operators.joins import lookup_join
from rostrum.session import can_broadcast
from rostrum.settings import ENTRY_KEY, LABEL, STARTER_KEY, FormSettings
from rostrum.sources.hot_keys import HotKeys
from rostrum.sources.scratch import materialize
from rostrum.sources.tables import RESULT_JOIN_KEYS, Tables, write_table
from rostrum.sources.upsert_table import UpsertTable
from rostrum.streaming.runner import deduplicate_stream, start_batches

ENTRY_COLUMNS = (
    "result_id",
    *STARTER_KEY,
    "constructor_id",
    "year",
    "round",
    "circuit_id",
    "grid",
    "qpos",
    "position_order",
    "points",
    "driver_ref",
    "constructor_name",
    "country",
)
RANKED_COLUMNS = (*ENTRY_KEY, "result_id", "race_id", "position_order", "points")


def start_entries(
    results: DataFrame, tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming results, enrich them from the static tables and append them."""

    def append_entries(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df)
        hot_keys = HotKeys(new_df, *RESULT_JOIN_KEYS)
        # Prefilter the two largest static tables to this batch's races, unless the semi join
        # would itself shuffle them in full.
        race_ids = materialize(new_df.select("race_id").distinct())
        races_df, qualifying_df = (
            (
                lookup_join(table, race_ids, "race_id", "left_semi")
                if can_broadcast(race_ids)
                else table
            )
            for table in (tables.calendar, tables.qualifying)
        )
        entries = with_names(
            with_qpos(
                placed_results(new_df, races_df, hot_keys), qualifying_df, hot_keys
            ),
            tables,
            hot_keys,
        )
        write_table(entries.select(*ENTRY_COLUMNS), folder, f"table/batch={batch_id}")

    projected_df = results.select(
        *(name for name in results.columns if name in ENTRY_COLUMNS)
    )
    return start_batches(
        deduplicate_stream(projected_df, "result_id"),
        append_entries,
        folder,
        interval,
        "append",
    )


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries appended so far."""
    return spark.read.parquet(f"{folder}/table").drop("batch")


def start_best_results(
    results: DataFrame, tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the best result per season, round and driver, with the number of rows seen.

    The output table is the only state. Races are joined per micro-batch so that skewed race keys
    can be salted.
    """
    table = UpsertTable(results.sparkSession, f"{folder}/table", ENTRY_KEY)

    def upsert_best_results(batch_df: DataFrame, batch_id: int) -> None:
        new_df = join_results_to_races(batch_df, tables.calendar).select(
            *RANKED_COLUMNS, "recorded_at"
        )
        best_df = materialize(best_results(new_df, n_seen=F.count("*")))
        if table.last_batch(before=batch_id) is not None:
            candidates_df = best_df.unionByName(table.find(best_df, before=batch_id))
            best_df = best_results(candidates_df, n_seen=F.sum("n_seen"))
        table.commit(best_df, batch_id)

    return start_batches(results, upsert_best_results, folder, interval)


def read_best_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current best results."""
    return UpsertTable(spark, f"{folder}/table", ENTRY_KEY).read()


def start_driver_form(
    results: DataFrame,
    tables: Tables,
    folder: str,
    interval: str | None = None,
    length: int = FormSettings.length,
) -> StreamingQuery:
    """Upsert each driver's form over the last ``length`` entries in calendar, not arrival, order.

    Each output row also stores those entries. No other state is needed: entries are only ever
    added or improved, so one that has left the window cannot re-enter it.
    """
    table = UpsertTable(results.sparkSession, f"{folder}/table", ["driver_id"])
    history = F.collect_list(F.struct(*RANKED_COLUMNS))

    def upsert_driver_form(batch_df: DataFrame, batch_id: int) -> None:
        placed_df = placed_results(batch_df, tables.calendar).select(*RANKED_COLUMNS)
        recent_df = materialize(
            latest_entries(best_results(placed_df), ["driver_id"], length)
        )
        if table.last_batch(before=batch_id) is not None:
            stored_df = table.find(recent_df, before=batch_id).select(
                F.inline("history")
            )
            recent_df = best_results(recent_df.unionByName(stored_df))
        entries = recent_df.withColumn(LABEL, finished_in_top())
        table.commit(
            current_form(entries, "driver_id", length, history=history), batch_id
        )

    return start_batches(results, upsert_driver_form, folder, interval)


def read_driver_form(spark: SparkSession, folder: str) -> DataFrame:
    """Read each driver's current form."""
    return UpsertTable(spark, f"{folder}/table", ["driver_id"]).read().drop("history")
