"""Incremental appends and corrections to stored form features, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.operators.dedupe import best_results
from rostrum.operators.entries import label_entries, dedupe_results
from rostrum.operators.form import (
    ENTITIES,
    HISTORY_COLUMNS,
    MEASURES,
    entries_near_changes,
    form_features,
    latest_entries,
    with_entity_form,
    with_form,
)
from rostrum.operators.joins import lookup_join, union_all
from rostrum.settings import (
    CHRONOLOGICAL_ORDER,
    ENTRY_KEY,
    FORM_FEATURES,
    LABEL,
    TOLERANCE,
    FormSettings,
)
from rostrum.sources import files
from rostrum.sources.scratch import materialize, scratch_scope
from rostrum.sources.tables import write_table
from rostrum.sources.upsert_table import UpsertTable

FEATURE_COLUMNS = (LABEL, *FORM_FEATURES)


class IncrementalSeasonFeatures:
    """Form features appended in batches of complete seasons, numbered in ascending order.

    Each batch stores its features and the latest entries of every driver and team seen so far.
    The next batch needs only that history and its own entries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: int = FormSettings.length
    ):
        self.spark = spark
        self.folder = folder
        self.form = FormSettings(length)

    @scratch_scope()
    def append(self, entries: DataFrame, batch: int) -> None:
        """Append cleaned entries newer than all prior batches. Rerunning a batch overwrites it."""
        df = entries.select(*HISTORY_COLUMNS).withColumn("is_new", F.lit(True))
        prior_batches = [batch_id for batch_id in self._batches() if batch_id < batch]
        if prior_batches:
            history = self.spark.read.parquet(
                f"{self.folder}/history/{prior_batches[-1]}"
            )
            [last_year] = history.agg(F.max("year")).first()
            if not entries.filter(F.col("year") <= last_year).isEmpty():
                raise ValueError(
                    f"The entries of batch {batch} must follow the year {last_year}"
                )
            df = df.unionByName(history.withColumn("is_new", F.lit(False)))

        features = form_features(with_form(df, self.form)).filter("is_new")
        features = features.select(*ENTRY_KEY, "constructor_id", *FORM_FEATURES)
        write_table(features, self.folder, f"features/{batch}")
        recent = (
            latest_entries(df, [column], self.form.length)
            for column in ENTITIES.values()
        )
        write_table(
            union_all(recent).drop("is_new").distinct(), self.folder, f"history/{batch}"
        )

    def read(self) -> DataFrame:
        """Read the features of all completed batches."""
        return self.spark.read.parquet(
            *(f"{self.folder}/features/{n}" for n in self._batches())
        )

    def _batches(self) -> list[int]:
        history_dir = f"{self.folder}/history"
        names = files.list_names(self.spark, history_dir)
        return sorted(
            int(n) for n in names if files.is_complete(self.spark, f"{history_dir}/{n}")
        )


class UpsertFeatureTable:
    """Form feature table that supports upserts for any season, including late-arriving results.

    A single table stores the best result per key and its form before debuts are masked. A result
    affects the form of only the next few entries of its driver and its teams, so only those are
    recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: int = FormSettings.length
    ):
        self.table = UpsertTable(spark, folder, ENTRY_KEY)
        self.length = length

    @scratch_scope()
    def build(self, results: DataFrame, races: DataFrame) -> None:
        """Compute the features of ``results`` and overwrite the table."""
        deduped = dedupe_results(results, races)
        entries = self._with_form(
            self._with_form(label_entries(deduped), "team"), "driver"
        )
        # Results without a team are not entries: they have no form and are excluded from history.
        without_team = deduped.filter(F.isnull("constructor_id"))
        entry_rows = entries.select(*deduped.columns, *ENTITIES)
        self.table.replace(
            entry_rows.unionByName(without_team, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Read the label and the four form features of every entry."""
        return _select_features(self.table.read())

    def absorb(self, results: DataFrame, races: DataFrame) -> DataFrame:
        """Upsert results and return the feature rows that changed.

        ``change_type`` is ``insert``, ``update`` or ``delete``; an entry is deleted when a better
        result without a team replaces it. The operation is idempotent.
        """
        # Each row keeps its previous state in ``was``, so change detection needs no extra join.
        state = F.struct(
            "result_id", "race_id", "constructor_id", "position_order", *ENTITIES
        )
        incoming = materialize(dedupe_results(results, races))
        existing = self.table.find(incoming).withColumn("was", state)
        best = best_results(
            existing.unionByName(incoming, allowMissingColumns=True), was=F.max("was")
        )
        upserts = materialize(
            best.filter(~F.col("result_id").eqNullSafe(F.col("was.result_id")))
        )

        related = self._touched_by(upserts).join(upserts, list(ENTRY_KEY), "left_anti")
        histories = materialize(
            label_entries(related.withColumn("was", state).unionByName(upserts))
        )
        recomputed = self._renew(histories, upserts)
        changed = materialize(recomputed.filter(~state.eqNullSafe(F.col("was"))))
        self.table.commit(changed.drop("was"))
        return _diff_features(
            _select_features(changed.select(*ENTRY_KEY, "was.*")),
            _select_features(changed),
        )

    def _touched_by(self, upserts: DataFrame) -> DataFrame:
        """Return the stored rows for each upserted result's driver, new team and previous team."""
        teams = F.explode(F.array("constructor_id", "was.constructor_id")).alias(
            "constructor_id"
        )
        df = stored = self.table.read()
        for entity, ids in {"driver": F.col("driver_id"), "team": teams}.items():
            flags = (
                upserts.select(ids)
                .distinct()
                .withColumn(f"{entity}_touched", F.lit(True))
            )
            df = lookup_join(df, materialize(flags), ENTITIES[entity])
        return df.filter(F.col("driver_touched") | F.col("team_touched")).select(
            *stored.columns
        )

    def _renew(self, histories: DataFrame, upserts: DataFrame) -> DataFrame:
        """Recompute form for the upserts and entries following their old or new history position."""
        replaced = upserts.select(*ENTRY_KEY, "was.race_id", "was.constructor_id")
        changes = replaced.unionByName(
            upserts.select(*CHRONOLOGICAL_ORDER, "constructor_id")
        )
        changes = changes.filter(F.isnotnull("constructor_id"))
        row = F.struct(*upserts.columns)
        updates = upserts.select(*ENTRY_KEY, row.alias("row"))
        merged = F.first("row")
        for entity, id_column in ENTITIES.items():
            nearby = materialize(
                entries_near_changes(histories, changes, id_column, self.length)
            )
            affected = self._with_form(nearby.withColumn("row", row), entity).filter(
                "is_affected"
            )
            entity_updates = affected.select(*ENTRY_KEY, "row", entity)
            updates = updates.unionByName(entity_updates, allowMissingColumns=True)
            merged = merged.withField(
                entity, F.coalesce(F.max(entity), F.first("row")[entity])
            )
        return updates.groupBy(*ENTRY_KEY).agg(merged.alias("row")).select("row.*")

    def _with_form(self, entries: DataFrame, entity: str) -> DataFrame:
        """Add the entity's form as a ``driver`` or ``team`` struct, before debuts are masked."""
        form = F.struct(*(f"{entity}_{name}" for name in (*MEASURES, "debut")))
        return with_entity_form(entries, entity, self.length).withColumn(entity, form)


def _select_features(stored: DataFrame) -> DataFrame:
    entries = label_entries(stored).select(
        *ENTRY_KEY, LABEL, *(f"{name}.*" for name in ENTITIES)
    )
    return form_features(entries).select(*ENTRY_KEY, *FEATURE_COLUMNS)


def _diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    old = old.select(*ENTRY_KEY, F.struct(*FEATURE_COLUMNS).alias("old"))
    max_diff = F.greatest(
        *(F.abs(F.col(name) - F.col("old")[name]) for name in FEATURE_COLUMNS)
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull(LABEL), "delete")
        .when(max_diff > TOLERANCE, "update")
    )
    return (
        new.join(old, list(ENTRY_KEY), "full")
        .select(*ENTRY_KEY, change_type.alias("change_type"), *FEATURE_COLUMNS)
        .filter(F.isnotnull("change_type"))
    )
