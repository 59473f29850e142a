"""Recent form features: rolling means over a driver's or team's previous entries.

All functions take cleaned entries, which are unique by season, round and driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rostrum.operators.dedupe import keep_last_n, keep_top_n
from rostrum.operators.joins import lookup_join, union_all
from rostrum.operators.ordered import WindowColumns, add_rolling_columns
from rostrum.settings import CHRONOLOGICAL_ORDER, FORM_FEATURES, LABEL, FormSettings
from rostrum.sources.scratch import materialize

# Maps each entity type to its ID column.
ENTITIES = {"driver": "driver_id", "team": "constructor_id"}
# Maps each form measure to the column it averages.
MEASURES = {"points_ln": "points", "podiumrate_ln": LABEL}
# Input columns required to compute form.
HISTORY_COLUMNS = (*CHRONOLOGICAL_ORDER, "constructor_id", *MEASURES.values())
TEAM_FEATURES = tuple(f"team_{measure}" for measure in MEASURES)


def with_history_windows(
    entries: DataFrame,
    group_cols: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns computed over at most ``lookback`` preceding entries per group.

    A driver has at most one entry per round, so the number of rounds bounds the partition size.
    Any other group can be heavily skewed and is split across tasks.
    """
    if "driver_id" in group_cols:
        return entries.withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*group_cols).orderBy(*CHRONOLOGICAL_ORDER)
                )
            )
        )
    return add_rolling_columns(
        entries, group_cols, CHRONOLOGICAL_ORDER, lookback, build_columns
    )


def lagged_mean(value_col: str, window: WindowSpec, length: int) -> Column:
    """Average the previous ``length`` rows. Nulls count toward the frame but are not averaged."""
    return F.avg(value_col).over(window.rowsBetween(-length, -1))


def with_lagged_means(
    entries: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    lengths: Mapping[str, int],
) -> DataFrame:
    """Add one lagged mean of ``value_col`` per group for each ``{column name: length}``."""
    if min(lengths.values()) < 1:
        raise ValueError(f"History lengths must be at least 1: {dict(lengths)}")

    def build_means(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lagged_mean(value_col, window, length)
            for name, length in lengths.items()
        }

    return with_history_windows(entries, group_cols, max(lengths.values()), build_means)


def with_entity_form(
    entries: DataFrame, entity: str, length: int = FormSettings.length
) -> DataFrame:
    """Add form columns for ``entity`` (``"driver"`` or ``"team"``), prefixed with its name.

    Besides the measures, ``_history`` counts the entries in the window, ``_debut`` flags the first
    entry, and ``_saw_same_race`` flags windows that include a result from the current race.
    """

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        history_count = F.count("*").over(window.rowsBetween(-length, -1))
        columns = {
            **{
                name: lagged_mean(value_col, window, length)
                for name, value_col in MEASURES.items()
            },
            "history": history_count.cast("int"),
            "debut": F.row_number().over(window) == 1,
            "saw_same_race": F.lag("race_id").over(window).eqNullSafe(F.col("race_id")),
        }
        return {f"{entity}_{name}": column for name, column in columns.items()}

    return with_history_windows(entries, [ENTITIES[entity]], length, build_form_columns)


def with_strict_team_form(team_form: DataFrame, prefix: str = "") -> DataFrame:
    """Assign all teammates the team's form from before its first entry in the race.

    Non-strict team form updates with every entry, leaking an earlier teammate's result to a later
    one. The strict values overwrite the existing columns unless a ``prefix`` is given.
    """
    join_key = ["constructor_id", "race_id"]
    strict_cols = {prefix + name: F.col(name) for name in TEAM_FEATURES}
    pre_race_form = team_form.filter(~F.col("team_saw_same_race")).withColumns(
        strict_cols
    )
    return lookup_join(
        team_form.drop(*strict_cols),
        pre_race_form.select(*join_key, *strict_cols),
        join_key,
    )


def with_form(entries: DataFrame, settings: FormSettings = FormSettings()) -> DataFrame:
    """Add team and driver form columns to each entry."""
    entries = with_entity_form(entries, "team", settings.length)
    if settings.strict:
        entries = with_strict_team_form(entries)
    return with_entity_form(entries, "driver", settings.length)


def mask_debuts(form: DataFrame, columns: Sequence[str] = FORM_FEATURES) -> DataFrame:
    """Set all of ``columns`` to null on a driver's or team's first entry."""
    has_history = ~(F.col("driver_debut") | F.col("team_debut"))
    return form.withColumns(
        {name: F.when(has_history, F.col(name)) for name in columns}
    )


def form_features(form: DataFrame, columns: Sequence[str] = FORM_FEATURES) -> DataFrame:
    """Prepare form columns as model inputs by setting debuts and null means to 0."""
    return mask_debuts(form, columns).withColumns(
        {name: F.zeroifnull(name) for name in columns}
    )


def latest_entries(
    entries: DataFrame, group_cols: Sequence[str], length: int
) -> DataFrame:
    """Return the latest ``length`` entries of each group."""
    return keep_last_n(entries, group_cols, CHRONOLOGICAL_ORDER, length)


def entries_near_changes(
    entries: DataFrame, changes: DataFrame, id_column: str, lookback: int
) -> DataFrame:
    """Return entries within ``lookback`` rows of a change in their history. ``changes`` is keyed by
    ``id_column`` and ``CHRONOLOGICAL_ORDER``. Scans ``entries`` several times.

    ``is_affected`` flags entries whose window can include a change; the rest supply their history.
    Changed rounds split each history into segments, and only the ends of each segment are shuffled.
    """
    round_key = [id_column, "year", "round"]
    sort_key = F.struct("race_id", "driver_id")
    changed_ranges = changes.groupBy(*round_key).agg(
        F.min(sort_key).alias("_from"), F.max(sort_key).alias("_to")
    )
    window = Window.partitionBy(id_column)
    preceding_window = window.orderBy("year", "round").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = {
        "_stretch": F.count("_from").over(preceding_window),
        "_last": F.count("_from").over(window),
    }
    rounds = (
        entries.select(*round_key).distinct().join(changed_ranges, round_key, "full")
    )
    joined = lookup_join(
        entries, materialize(rounds.withColumns(counts)), round_key, "inner"
    )

    in_changed_range = sort_key.between(F.col("_from"), F.col("_to")).eqNullSafe(True)
    segment_offset = (sort_key > F.col("_to")).eqNullSafe(True).cast("int")
    segments = joined.filter(~in_changed_range).withColumn(
        "_stretch", F.col("_stretch") + segment_offset
    )
    segment_key = [id_column, "_stretch"]
    parts = [
        (joined.filter(in_changed_range), True),
        (
            keep_top_n(
                segments.filter("_stretch > 0"),
                segment_key,
                CHRONOLOGICAL_ORDER,
                lookback,
                "_rank",
            ),
            True,
        ),
        (
            keep_last_n(
                segments.filter("_stretch < _last"),
                segment_key,
                CHRONOLOGICAL_ORDER,
                lookback,
            ),
            False,
        ),
    ]
    flagged = union_all(
        df.select(*entries.columns, F.lit(flag).alias("_mark")) for df, flag in parts
    )
    return flagged.groupBy(*entries.columns).agg(F.max("_mark").alias("is_affected"))


def current_form(
    entries: DataFrame,
    id_column: str,
    length: int = FormSettings.length,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute each driver's or team's form for its next race, including its latest entry.

    ``extra_aggs`` adds named aggregates over the same ``length`` entries.
    """
    latest_round = F.max(F.struct("year", "round"))
    return (
        latest_entries(entries, [id_column], length)
        .groupBy(id_column)
        .agg(
            F.count("*").cast("int").alias("n_history"),
            latest_round["year"].alias("last_year"),
            latest_round["round"].alias("last_round"),
            *(F.avg(value_col).alias(name) for name, value_col in MEASURES.items()),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def form_timeline(
    entries: DataFrame, entity: str, length: int = FormSettings.length
) -> DataFrame:
    """Compute each driver's or team's form after every round in which it started.

    Only a team's last ``length`` entries per round affect later rounds. Dropping the rest limits
    window partitions to ``length`` rows per round, even for the largest team.
    """
    id_column = ENTITIES[entity]
    window = Window.partitionBy(id_column).orderBy(*CHRONOLOGICAL_ORDER)
    rolling_window = window.rowsBetween(1 - length, Window.currentRow)
    means = (
        F.avg(MEASURES[name]).over(rolling_window).alias(f"{entity}_{name}")
        for name in MEASURES
    )
    year_round = F.struct("year", "round")
    if entity == "team":
        entries = latest_entries(entries, ["year", "round", id_column], length)
    return (
        entries.withColumn("form", F.struct(*means))
        .withColumn(
            "round_goes_on", F.lead(year_round).over(window).eqNullSafe(year_round)
        )
        .filter(~F.col("round_goes_on"))
        .select(id_column, "year", "round", "form")
    )


def with_form_as_of(df: DataFrame, timeline: DataFrame, entity: str) -> DataFrame:
    """As-of join the latest form in ``timeline`` from strictly before each row's year and round."""
    id_column = ENTITIES[entity]
    join_key = [id_column, "year", "round"]
    lookup_keys = df.select(*join_key).distinct()
    history = timeline.join(lookup_keys.select(id_column), id_column, "left_semi")
    # Lookup rows have null form, so they sort before the timeline row for the same round.
    window = Window.partitionBy(id_column).orderBy(
        "year", "round", F.col("form").isNotNull()
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of_form = (
        history.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("answer", F.last("form", ignorenulls=True).over(cumulative_window))
        .filter(F.col("form").isNull())
        .select(*join_key, "answer.*")
    )
    return lookup_join(df, as_of_form, join_key)
