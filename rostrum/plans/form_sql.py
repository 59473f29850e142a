"""DuckDB reference queries for the form plans."""

from rostrum.plans.shared_sql import (
    CHRONOLOGICAL_ORDER,
    IS_DEBUT,
    ENRICHED_CTE,
    ENTRIES_CTE,
    FEATURES_CTE,
    FORM_CTE,
    FORM_COLUMNS,
    KEY_NOT_NULL,
    FORM_FEATURES,
    DEDUP_ORDER,
    join_races_sql,
)

_MASKED_FORM_COLUMNS = ", ".join(
    f"CASE WHEN NOT ({IS_DEBUT}) THEN {name} END AS {name}" for name in FORM_FEATURES
)
_TEAMMATES_WINDOW = (
    "teammates AS (PARTITION BY constructor_id, race_id ORDER BY driver_id)"
)


def _lookback_window_sql(window_size: int, partition_cols: str = "driver_id") -> str:
    frame = f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"
    return f"(PARTITION BY {partition_cols} ORDER BY year, round {frame})"


def _pre_race_form_sql(entity: str, id_column: str) -> str:
    return f"""
    SELECT coalesce(avg(points), 0) AS {entity}_points_ln,
           coalesce(avg(y_podium), 0) AS {entity}_podiumrate_ln
    FROM (
        SELECT e.points, e.y_podium FROM entries e
        WHERE e.{id_column} = s.{id_column} AND (e.year, e.round) < (s.year, s.round)
        ORDER BY e.year DESC, e.round DESC, e.race_id DESC, e.driver_id DESC LIMIT 5
    )"""


FEATURE_TABLE = f"""
WITH {FEATURES_CTE}
SELECT year, round, driver_id, race_id, grid, qpos, {FORM_COLUMNS},
       driver_ref, constructor_name, circuit_id, country, y_podium, split
FROM features"""

DRIVER_FORM = f"""
WITH {FORM_CTE}
SELECT year, round, driver_id, n_history::INT AS n_history, driver_points_ln, driver_podiumrate_ln
FROM form"""

TEAM_FORM = f"""
WITH {FORM_CTE}
SELECT year, round, driver_id, race_id, constructor_id, team_points_ln, team_podiumrate_ln
FROM form"""

STRICT_TEAM_FORM = f"""
WITH {FORM_CTE}
SELECT year, round, driver_id, race_id, constructor_id,
       first_value(team_points_ln) OVER teammates AS team_points_ln,
       first_value(team_podiumrate_ln) OVER teammates AS team_podiumrate_ln
FROM form WINDOW {_TEAMMATES_WINDOW}"""

MASKED_FORM = f"""
WITH {FORM_CTE} SELECT year, round, driver_id, driver_debut, team_debut, {_MASKED_FORM_COLUMNS} FROM form"""

IMPUTED_COUNTS = f"""
WITH {FEATURES_CTE}, observed AS (SELECT split, qpos, {_MASKED_FORM_COLUMNS} FROM form WHERE split IS NOT NULL)
SELECT split, feature, count(*) AS n, n - count(value) AS n_imputed, n_imputed / n AS imputed_share
FROM observed UNPIVOT INCLUDE NULLS (value FOR feature IN (qpos, {FORM_COLUMNS}))
GROUP BY split, feature"""

QUALIFYING_FORM = f"""
WITH {ENRICHED_CTE}
SELECT year, round, driver_id, avg(qpos) OVER {_lookback_window_sql(3)} AS qpos_l3,
       avg(qpos) OVER {_lookback_window_sql(5)} AS qpos_l5, avg(qpos) OVER {_lookback_window_sql(10)} AS qpos_l10,
       CASE WHEN circuit_id IS NOT NULL
            THEN avg(qpos) OVER {_lookback_window_sql(5, "driver_id, circuit_id")} END AS circuit_qpos_l5
FROM described"""

LATEST_FORM = f"""
WITH {ENTRIES_CTE}, owned AS (
    SELECT 'driver' AS entity, driver_id AS entity_id, * FROM entries
    UNION ALL SELECT 'team', constructor_id, * FROM entries
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY entity, entity_id ORDER BY ({CHRONOLOGICAL_ORDER}) DESC) AS age
    FROM owned
)
SELECT entity, entity_id, count(*) AS n_entries,
       arg_min(year, age) AS last_year, arg_min(round, age) AS last_round,
       avg(points) FILTER (age <= 5) AS points_ln, avg(y_podium) FILTER (age <= 5) AS podiumrate_ln
FROM aged GROUP BY entity, entity_id"""

UPCOMING_RACE_FEATURES = f"""
WITH {ENTRIES_CTE}, starters AS (
    SELECT race_id, driver_id, year, round, constructor_id, position AS qpos
    FROM qualifying JOIN races USING (race_id) ANTI JOIN race_results USING (race_id)
    WHERE {KEY_NOT_NULL}
    QUALIFY row_number()
        OVER (PARTITION BY race_id, driver_id ORDER BY position NULLS LAST, qualify_id) = 1
)
SELECT s.*, {FORM_COLUMNS}
FROM starters s, LATERAL ({_pre_race_form_sql("driver", "driver_id")}),
     LATERAL ({_pre_race_form_sql("team", "constructor_id")})"""

TEAM_LEAK_BY_SEASON = f"""
WITH {FORM_CTE}, shifts AS (
    SELECT year, row_number() OVER teammates > 1 AS exposed,
           abs(coalesce(team_points_ln, 0)
               - coalesce(first_value(team_points_ln) OVER teammates, 0)) AS shift
    FROM form WINDOW {_TEAMMATES_WINDOW}
)
SELECT year, count(*) AS n, count(*) FILTER (exposed) AS n_exposed,
       count(*) FILTER (shift > 1e-9) AS n_changed,
       avg(shift) AS mean_abs_shift, max(shift) AS max_abs_shift
FROM shifts GROUP BY year"""

WEEKEND_FORM = f"""
WITH {ENTRIES_CTE}, sprints AS (
    SELECT race_id, driver_id, points AS sprint_points FROM ({join_races_sql("sprint_results")})
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY {DEDUP_ORDER}) = 1
), weekends AS (
    SELECT year, round, driver_id, sprint_points,
           list_sum([points, sprint_points]) AS weekend_points
    FROM entries LEFT JOIN sprints USING (race_id, driver_id)
)
SELECT *, avg(weekend_points) OVER {_lookback_window_sql(5)} AS weekend_points_ln FROM weekends"""
