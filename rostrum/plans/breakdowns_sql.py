"""DuckDB reference queries for the breakdown plans."""

from rostrum.plans.shared_sql import (
    ENRICHED_CTE,
    JOINED_CTE,
    DEDUP_ORDER,
    SCORES_CTE,
    metrics_sql,
)

_LATEST_SCORE_FILTER = """race_id IS NOT NULL AND driver_id IS NOT NULL QUALIFY row_number()
    OVER (PARTITION BY model, race_id, driver_id ORDER BY scored_at DESC, score_id DESC) = 1"""

METRICS_BY_CIRCUIT = f"""
WITH {SCORES_CTE}, keyed AS (SELECT *, coalesce(circuit_id::VARCHAR, 'NA') AS group_key FROM test)
SELECT * EXCLUDE positives FROM ({metrics_sql("keyed", "model, group_key")}) WHERE n >= 15"""

METRICS_BY_SEASON = f"""
WITH {SCORES_CTE} SELECT * EXCLUDE positives FROM ({metrics_sql("test", "model, year")})"""

METRICS_BY_TEAM = f"""
WITH {ENRICHED_CTE}, matched AS (
    SELECT model, constructor_id, constructor_name, p, y_podium AS y
    FROM score_log JOIN described USING (race_id, driver_id)
    WHERE p BETWEEN 0 AND 1 AND split = 'test'
)
SELECT * EXCLUDE positives
FROM ({metrics_sql("matched", "model, constructor_id, constructor_name")}) WHERE n >= 15"""

ERRORS_BY_STATUS = f"""
WITH {SCORES_CTE}, {JOINED_CTE}, endings AS (
    SELECT race_id, driver_id, status_id FROM joined
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY {DEDUP_ORDER}) = 1
)
SELECT model, status_id, status, count(*) AS n, count(*) FILTER (p >= 0.5 AND y = 0) AS fp,
       count(*) FILTER (p < 0.5 AND y = 1) AS fn, avg((p - y) ** 2) AS brier,
       coalesce(sum((p - y) ** 2) / nullif(sum(sum((p - y) ** 2)) OVER (PARTITION BY model), 0), 0)
           AS error_share
FROM test JOIN endings USING (race_id, driver_id) LEFT JOIN statuses USING (status_id)
WHERE status_id IS NOT NULL GROUP BY model, status_id, status"""

METRICS_BY_SEASON_AND_COUNTRY = f"""
WITH {SCORES_CTE}, hosted AS (
    SELECT model, p, y, year, coalesce(country, 'NA') AS country
    FROM test LEFT JOIN circuits USING (circuit_id)
), grains AS (
    SELECT *, 'year_country' AS grain FROM hosted
    UNION ALL SELECT model, p, y, year, NULL, 'year' FROM hosted
    UNION ALL SELECT model, p, y, NULL, country, 'country' FROM hosted
    UNION ALL SELECT model, p, y, NULL, NULL, 'all' FROM hosted
)
SELECT * EXCLUDE positives
FROM ({metrics_sql("grains", "model, grain, year, country")}) WHERE n >= 15"""

PODIUM_PICKS = f"""
WITH latest AS (SELECT * FROM score_log WHERE p BETWEEN 0 AND 1 AND {_LATEST_SCORE_FILTER})
SELECT model, race_id,
       (row_number() OVER (PARTITION BY model, race_id ORDER BY p DESC, driver_id))::INT AS pick,
       driver_id, p, CASE WHEN y IN (0, 1) THEN y END AS y
FROM latest QUALIFY pick <= 3"""

HEAD_TO_HEAD = f"""
WITH {SCORES_CTE}, latest AS (SELECT * FROM test WHERE {_LATEST_SCORE_FILTER}), shared AS (
    SELECT a.model AS model_a, b.model AS model_b, a.p AS p_a, a.y AS y_a, b.p AS p_b, b.y AS y_b,
           abs(b.p - b.y) - abs(a.p - a.y) AS edge
    FROM latest a JOIN latest b USING (race_id, driver_id) WHERE a.model < b.model
), wins AS (
    SELECT model_a, model_b,
           count(*) FILTER (edge > 1e-9) AS wins_a, count(*) FILTER (edge < -1e-9) AS wins_b
    FROM shared GROUP BY model_a, model_b
)
SELECT model_a, model_b, a.n, a.pr_auc AS pr_auc_a, b.pr_auc AS pr_auc_b,
       a.brier AS brier_a, b.brier AS brier_b, wins_a, wins_b
FROM wins
JOIN ({metrics_sql("(SELECT *, p_a AS p, y_a AS y FROM shared)", "model_a, model_b")}) a
    USING (model_a, model_b)
JOIN ({metrics_sql("(SELECT *, p_b AS p, y_b AS y FROM shared)", "model_a, model_b")}) b
    USING (model_a, model_b)"""
