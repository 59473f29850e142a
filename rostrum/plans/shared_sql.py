"""DuckDB CTEs and SQL fragments shared by the other ``*_sql`` modules."""

DEDUP_ORDER = "position_order NULLS LAST, points DESC NULLS LAST, result_id"
CHRONOLOGICAL_ORDER = "year, round, race_id, driver_id"
KEY_NOT_NULL = "year IS NOT NULL AND round IS NOT NULL AND driver_id IS NOT NULL"
IS_DEBUT = "driver_debut OR team_debut"
FORM_FEATURES = (
    "driver_points_ln",
    "team_points_ln",
    "driver_podiumrate_ln",
    "team_podiumrate_ln",
)
FORM_COLUMNS = ", ".join(FORM_FEATURES)
SPLIT_EXPR = """CASE WHEN year <= 2018 THEN 'train' WHEN year <= 2020 THEN 'val'
    WHEN year <= 2023 THEN 'test' END"""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite ASCII decimal."""
    pattern = r"[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*"
    value = f"try_cast({expr} AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def parse_integer_sql(expr: str, dtype: str) -> str:
    """Return SQL that parses a string expression as an integer of type ``dtype``."""
    return f"CASE WHEN ({parse_number_sql(expr)}) % 1 = 0 THEN try_cast({expr} AS {dtype}) END"


def clean_entries_sql(results: str) -> str:
    """Return SQL that turns a results table into deduplicated, labelled entries."""
    return f"""
    SELECT *, (position_order <= 3)::INT AS y_podium, {SPLIT_EXPR} AS split
    FROM (
        SELECT * FROM ({join_races_sql(results)})
        WHERE {KEY_NOT_NULL} AND grid IS NOT NULL AND position_order IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY year, round, driver_id ORDER BY {DEDUP_ORDER}) = 1
    )
    WHERE constructor_id IS NOT NULL"""


def join_races_sql(results: str) -> str:
    """Return SQL that left joins results to their races."""
    return f"""
    SELECT * REPLACE (CASE WHEN NOT isnan(points) THEN points END AS points)
    FROM {results} LEFT JOIN races USING (race_id)"""


def enrich_entries_sql(table: str) -> str:
    """Return SQL that adds the best qualifying position and circuit, driver and team details."""
    return f"""
    SELECT r.*, q.qpos, c.name AS circuit_name, c.location, c.country,
           d.driver_ref, d.code, d.nationality, t.name AS constructor_name
    FROM {table} r
    LEFT JOIN (SELECT race_id, driver_id, min(position) AS qpos FROM qualifying GROUP BY ALL) q
        ON q.race_id = r.race_id AND q.driver_id = r.driver_id
    LEFT JOIN circuits c ON c.circuit_id = r.circuit_id
    LEFT JOIN drivers d ON d.driver_id = r.driver_id
    LEFT JOIN constructors t ON t.constructor_id = r.constructor_id"""


def add_form_sql(entries: str) -> str:
    """Return SQL that adds rolling form features (before imputation) and debut flags."""
    window_spec = (
        f"ORDER BY {CHRONOLOGICAL_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING"
    )
    return f"""
    SELECT *, count(*) OVER d AS n_history,
           count(*) OVER d = 0 AS driver_debut, count(*) OVER t = 0 AS team_debut,
           avg(points) OVER d AS driver_points_ln, avg(points) OVER t AS team_points_ln,
           avg(y_podium) OVER d AS driver_podiumrate_ln, avg(y_podium) OVER t AS team_podiumrate_ln
    FROM {entries}
    WINDOW d AS (PARTITION BY driver_id {window_spec}),
           t AS (PARTITION BY constructor_id {window_spec})"""


def impute_form_sql(table: str) -> str:
    """Return SQL that sets form features to 0 on debuts and where they are null."""
    imputed = (
        f"CASE WHEN {IS_DEBUT} THEN 0 ELSE coalesce({name}, 0) END AS {name}"
        for name in FORM_FEATURES
    )
    return f"SELECT * REPLACE ({', '.join(imputed)}) FROM {table}"


def f1_at_threshold_sql(threshold: str) -> str:
    """Return a SQL aggregate for F1, treating ``p >= threshold`` as a positive prediction."""
    true_pos = f"count_if(p >= {threshold} AND y = 1)"
    pred_pos = f"count_if(p >= {threshold})"
    return f"2 * {true_pos} / greatest({pred_pos} + sum(y), 1)"


def metrics_sql(scores: str, group_by: str) -> str:
    """Return SQL for the row and positive counts, PR AUC, Brier score and F1 of each group."""
    return f"""
    SELECT {group_by}, count(*) AS n, sum(y)::BIGINT AS positives,
           coalesce(avg(share) FILTER (y = 1), 0) AS pr_auc,
           avg((p - y) ** 2) AS brier, {f1_at_threshold_sql("0.5")} AS f1_at_05
    FROM (SELECT *, avg(y) OVER (PARTITION BY {group_by} ORDER BY p DESC) AS share FROM {scores})
    GROUP BY {group_by}"""


def threshold_sweep_sql(scores: str, group_by: str) -> str:
    """Return SQL for each group's classification metrics at the 19 default thresholds."""
    return f"""
    SELECT {group_by}, threshold,
           count_if(p >= threshold AND y = 1)::BIGINT AS tp,
           count_if(p >= threshold AND y = 0)::BIGINT AS fp,
           count_if(p < threshold AND y = 1)::BIGINT AS fn,
           tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           {f1_at_threshold_sql("threshold")} AS f1, tp + fn AS support_pos
    FROM (SELECT *, unnest(range(1, 20)) / 20 AS threshold FROM {scores})
    GROUP BY {group_by}, threshold"""


def tune_threshold_sql(scores: str, group_by: str) -> str:
    """Return SQL for each group's best validation threshold and the resulting F1 per split."""
    return f"""
    WITH sweep AS ({threshold_sweep_sql(scores, f"{group_by}, split")})
    SELECT {group_by}, split, threshold AS opt_threshold, f1 AS f1_at_opt
    FROM sweep SEMI JOIN (
        SELECT {group_by}, first(threshold ORDER BY f1 DESC, threshold) AS threshold
        FROM sweep WHERE split = 'val' GROUP BY {group_by}
    ) USING ({group_by}, threshold)"""


JOINED_CTE = f"joined AS ({join_races_sql('race_results')})"
ENTRIES_CTE = f"entries AS ({clean_entries_sql('race_results')})"
ENRICHED_CTE = f"{ENTRIES_CTE}, described AS ({enrich_entries_sql('entries')})"
FORM_CTE = f"{ENTRIES_CTE}, form AS ({add_form_sql('entries')})"
FEATURES_CTE = f"""{ENRICHED_CTE}, form AS ({add_form_sql("described")}),
features AS (SELECT * REPLACE (coalesce(qpos, grid) AS qpos) FROM ({impute_form_sql("form")}))"""
SCORES_CTE = f"""
usable AS (SELECT *, {SPLIT_EXPR} AS split FROM score_log WHERE y IN (0, 1) AND p BETWEEN 0 AND 1),
held_out AS (SELECT * FROM usable WHERE split IN ('val', 'test')),
val AS (SELECT * FROM usable WHERE split = 'val'),
test AS (SELECT * FROM usable WHERE split = 'test')"""
