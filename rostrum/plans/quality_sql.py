"""DuckDB reference queries for the data quality plans."""

from rostrum.plans.shared_sql import ENRICHED_CTE, JOINED_CTE, KEY_NOT_NULL, DEDUP_ORDER


def _rule_violations_sql(stage: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, 0 AS missing_columns,
           count(*) - count(year) AS null_year, count(*) - count(round) AS null_round,
           count(*) - count(driver_id) AS null_driver_id,
           count(*) - count(constructor_id) AS null_constructor_id,
           count(*) FILTER ({KEY_NOT_NULL}) - count(DISTINCT (year, round, driver_id)) FILTER ({KEY_NOT_NULL})
               AS repeated_key
    FROM {stage}"""


def _join_coverage_sql(target: str, *key_cols: str) -> str:
    return f"""
    SELECT '{target}' AS target, count(*) FILTER (NOT keyed) AS n_null_key,
           count(*) FILTER (found) AS n_matched,
           count(*) FILTER (keyed AND NOT found) AS n_unmatched,
           count(DISTINCT ({", ".join(key_cols)})) FILTER (keyed AND NOT found) AS n_missing_keys
    FROM (
        SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in key_cols)} AS keyed,
               EXISTS (FROM {target} t WHERE {" AND ".join(f"t.{k} = j.{k}" for k in key_cols)}) AS found
        FROM joined j
    )"""


RULE_VIOLATIONS = f"""
WITH {JOINED_CTE}, resolved AS (
    SELECT * FROM joined WHERE {KEY_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY year, round, driver_id ORDER BY {DEDUP_ORDER}) = 1
), counts AS ({_rule_violations_sql("joined")} UNION ALL {_rule_violations_sql("resolved")})
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE stage) INTO NAME check_name VALUE violations)"""

INCOMPLETE_RESULTS = f"""
WITH {JOINED_CTE}
SELECT result_id, race_id,
       CASE WHEN position_order IS NULL OR grid IS NULL OR year IS NULL THEN 'join'
            WHEN round IS NULL OR driver_id IS NULL THEN 'dedupe' ELSE 'features' END AS stage,
       concat_ws(',',
           CASE WHEN position_order IS NULL THEN 'position_order' END,
           CASE WHEN grid IS NULL THEN 'grid' END,
           CASE WHEN year IS NULL THEN 'year' END,
           CASE WHEN round IS NULL THEN 'round' END,
           CASE WHEN driver_id IS NULL THEN 'driver_id' END,
           CASE WHEN constructor_id IS NULL THEN 'constructor_id' END) AS missing
FROM joined WHERE missing <> ''"""

JOIN_COVERAGE = f"""
WITH {JOINED_CTE}
{_join_coverage_sql("races", "race_id")}
UNION ALL {_join_coverage_sql("circuits", "circuit_id")}
UNION ALL {_join_coverage_sql("qualifying", "race_id", "driver_id")}
UNION ALL {_join_coverage_sql("drivers", "driver_id")}
UNION ALL {_join_coverage_sql("constructors", "constructor_id")}"""

SEASON_COVERAGE = f"""
WITH {ENRICHED_CTE}
SELECT year, n_races, count(DISTINCT race_id) AS n_races_run, count(race_id) AS n_entries,
       count(*) FILTER (y_podium = 1) AS positives, count(race_id) - count(qpos) AS n_without_qpos,
       count(DISTINCT driver_id) AS n_drivers, count(DISTINCT constructor_id) AS n_teams
FROM (SELECT year, count(*) AS n_races FROM races WHERE year IS NOT NULL GROUP BY year)
LEFT JOIN described USING (year)
GROUP BY year, n_races"""
