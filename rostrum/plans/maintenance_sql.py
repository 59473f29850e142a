"""DuckDB reference queries for the maintenance plans, each computed as a full refresh."""

from rostrum.plans.preparation_sql import PARSED_RESULT_LINES
from rostrum.plans.shared_sql import (
    FORM_CTE,
    FORM_COLUMNS,
    JOINED_CTE,
    KEY_NOT_NULL,
    FORM_FEATURES,
    DEDUP_ORDER,
    clean_entries_sql,
    impute_form_sql,
    add_form_sql,
)

_RESULT_COLUMNS = """result_id, race_id, driver_id, constructor_id, grid, position_text, position_order,
    points, status_id"""

CORRECTED_RESULTS = f"""
WITH {JOINED_CTE}, winners AS (
    SELECT * FROM ({PARSED_RESULT_LINES}) JOIN result_lines USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY sent_at DESC, line_id DESC) = 1
)
SELECT {_RESULT_COLUMNS}, CASE WHEN result_id IN (SELECT result_id FROM joined)
    THEN 'updated' ELSE 'inserted' END AS action, line_id
FROM winners
UNION ALL SELECT DISTINCT {_RESULT_COLUMNS}, 'kept', NULL FROM joined ANTI JOIN winners USING (result_id)"""

UPSERTED_ENTRIES = f"""
WITH {JOINED_CTE}, batched AS (
    SELECT *, least(greatest(year(make_timestamp(epoch_us(recorded_at))), 2018), 2024)::INT AS batch
    FROM joined WHERE {KEY_NOT_NULL} AND grid IS NOT NULL AND position_order IS NOT NULL
)
SELECT year, round, driver_id, result_id, race_id, constructor_id, position_order, points,
       min(batch) OVER (PARTITION BY year, round, driver_id) AS first_batch, batch AS kept_batch
FROM batched
QUALIFY row_number() OVER (PARTITION BY year, round, driver_id ORDER BY {DEDUP_ORDER}) = 1"""

APPENDED_FEATURES = f"""
WITH {FORM_CTE}
SELECT year, round, driver_id, constructor_id, {FORM_COLUMNS}
FROM ({impute_form_sql("form")}) WHERE year > 2021"""

CHANGED_FEATURES = f"""
WITH {FORM_CTE},
on_time AS (SELECT * FROM race_results WHERE epoch_us(recorded_at) < epoch_us(DATE '2023-01-01')),
early_entries AS ({clean_entries_sql("on_time")}), early_form AS ({add_form_sql("early_entries")})
SELECT year, round, driver_id,
       CASE WHEN was.y_podium IS NULL THEN 'insert' WHEN now.y_podium IS NULL THEN 'delete'
            WHEN was.y_podium <> now.y_podium
              OR {" OR ".join(f"abs(was.{name} - now.{name}) > 1e-9" for name in FORM_FEATURES)}
            THEN 'update' END AS change_type,
       now.y_podium, {", ".join(f"now.{name}" for name in FORM_FEATURES)}
FROM ({impute_form_sql("early_form")}) was FULL JOIN ({impute_form_sql("form")}) now USING (year, round, driver_id)
WHERE change_type IS NOT NULL"""

BACKFILLED_LABELS = """
SELECT DISTINCT score_id, model, s.y AS logged_y, coalesce(final_y, s.y) AS y,
       CASE WHEN final_y IS NULL THEN 'unmatched' WHEN s.y IS NULL THEN 'filled'
            WHEN s.y = final_y THEN 'confirmed' ELSE 'corrected' END AS action
FROM score_log s LEFT JOIN (
    SELECT race_id, driver_id, (min(position_order) <= 3)::INT AS final_y
    FROM race_results GROUP BY race_id, driver_id
) USING (race_id, driver_id)"""
