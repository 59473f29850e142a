"""DuckDB reference queries for the preparation plans."""

from rostrum.plans.shared_sql import (
    ENRICHED_CTE,
    ENTRIES_CTE,
    JOINED_CTE,
    KEY_NOT_NULL,
    DEDUP_ORDER,
    clean_entries_sql,
    enrich_entries_sql,
    parse_number_sql,
    parse_integer_sql,
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

PARSED_RESULT_LINES = rf"""
WITH fields AS (
    SELECT line_id, CASE WHEN regexp_full_match(line || ',', '({_FIELD_PATTERN},){{10}}') THEN [
        CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
    ] END AS raw
    FROM result_lines WHERE line_no <> 1
), judged AS (
    SELECT line_id, CASE WHEN raw IS NULL THEN 'malformed'
               WHEN ({parse_integer_sql("raw[1]", "BIGINT")}) IS NULL THEN 'no_id' END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN raw END AS f
    FROM fields
)
SELECT line_id, reject_reason,
       {parse_integer_sql("f[1]", "BIGINT")} AS result_id, {parse_integer_sql("f[2]", "BIGINT")} AS race_id,
       {parse_integer_sql("f[3]", "BIGINT")} AS driver_id, {parse_integer_sql("f[4]", "BIGINT")} AS constructor_id,
       {parse_integer_sql("f[5]", "INT")} AS grid, {parse_integer_sql("f[6]", "INT")} AS position,
       nullif(nullif(f[7], ''), '\N') AS position_text, {parse_integer_sql("f[8]", "INT")} AS position_order,
       {parse_number_sql("f[9]")} AS points, {parse_integer_sql("f[10]", "BIGINT")} AS status_id
FROM judged"""

COERCED_NUMBERS = f"""
SELECT result_id, {parse_number_sql("r.number")} AS number, {parse_number_sql("r.position")} AS position,
       {parse_number_sql("r.milliseconds")} AS milliseconds, {parse_number_sql("r.fastest_lap")} AS fastest_lap
FROM race_results r"""

BEST_QUALIFYING = """
SELECT race_id, driver_id, min(position) AS qpos
FROM qualifying WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY ALL"""

ENTRY_TABLE = f"""
WITH {JOINED_CTE}
SELECT result_id, race_id, driver_id, constructor_id, grid,
       {parse_integer_sql("e.position", "INT")} AS position, position_text, position_order, points, status_id,
       year, round, circuit_id, name, date, circuit_name, location, country, qpos,
       driver_ref, code, nationality, constructor_name
FROM ({enrich_entries_sql("joined")}) e
WHERE grid IS NOT NULL AND position_order IS NOT NULL AND year IS NOT NULL"""

DISPLAY_CONTEXT = f"""
SELECT result_id, year, coalesce(round, -1) AS round, name AS event_name, country, driver_ref,
       constructor_name, grid, coalesce(qpos::VARCHAR, 'NA') AS qpos_text,
       (position_order <= 3)::INT AS y_podium
FROM ({ENTRY_TABLE})"""

DEDUPLICATED_RESULTS = f"""
WITH {JOINED_CTE}
SELECT year, round, driver_id, result_id, race_id, constructor_id, position_order, points,
       count(*) OVER (PARTITION BY year, round, driver_id) - 1 AS n_removed
FROM joined WHERE {KEY_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY year, round, driver_id ORDER BY {DEDUP_ORDER}) = 1"""

CLEAN_ENTRIES = f"""
WITH {ENRICHED_CTE}
SELECT year, round, driver_id, result_id, race_id, constructor_id, circuit_id, grid, qpos,
       position_order, points, y_podium, driver_ref, constructor_name, country
FROM described"""

RACE_AND_SPRINT_ENTRIES = f"""
SELECT session_type, year, round, driver_id, result_id, race_id, constructor_id, grid,
       position_order, points, y_podium
FROM (
    SELECT 'race' AS session_type, * FROM ({clean_entries_sql("race_results")})
    UNION ALL SELECT 'sprint', * FROM ({clean_entries_sql("sprint_results")})
)"""

SPLIT_FLAGS = f"""
WITH {ENTRIES_CTE}
SELECT year, round, driver_id, result_id, y_podium, year <= 2018 AS is_train,
       year BETWEEN 2019 AND 2020 AS is_val, year BETWEEN 2021 AND 2023 AS is_test
FROM entries"""

SPLIT_SUMMARY = f"""
WITH {ENTRIES_CTE}
SELECT split, min(year) AS first_year, max(year) AS last_year, count(*) AS n,
       sum(y_podium)::BIGINT AS positives, avg(y_podium) AS positive_rate
FROM entries WHERE split IS NOT NULL GROUP BY split"""

CLASS_WEIGHTS = f"""
WITH {ENTRIES_CTE}
SELECT year, round, driver_id, y_podium,
       count(*) OVER () / (2 * count(*) OVER same) AS balanced_weight,
       CASE WHEN y_podium = 1 THEN count(*) OVER () / count(*) OVER same - 1 ELSE 1 END
           AS tree_weight
FROM entries WHERE split = 'train' WINDOW same AS (PARTITION BY y_podium)"""
