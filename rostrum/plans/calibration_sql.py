"""DuckDB reference queries for the calibration plans."""

from rostrum.plans.shared_sql import (
    SCORES_CTE,
    metrics_sql,
    threshold_sweep_sql,
    tune_threshold_sql,
)


def _isotonic_fit_sql(scores: str, group_cols: str) -> str:
    """Build SQL for isotonic regression using the max-min formula: the fitted value at ``p`` is
    the max over ``a <= p`` of the min over ``b >= p`` of the mean label in ``[a, b]``.
    """
    return f"""
    WITH steps AS (
        SELECT {group_cols}, p, count(*) AS n, sum(y)::BIGINT AS k,
               (sum(count(*)) OVER below)::BIGINT AS all_n,
               (sum(sum(y)) OVER below)::BIGINT AS all_k
        FROM {scores} GROUP BY {group_cols}, p WINDOW below AS (PARTITION BY {group_cols} ORDER BY p)
    ), ranges AS (
        SELECT {group_cols}, b.p, b.n, b.k,
               min((b.all_k - a.all_k + a.k) / (b.all_n - a.all_n + a.n))
                   OVER (PARTITION BY {group_cols}, a.p ORDER BY b.p DESC) AS lowest
        FROM steps a JOIN steps b USING ({group_cols})
        WHERE a.p <= b.p AND (a.k > 0 OR a.all_n = a.n)
    )
    SELECT {group_cols}, p, n, k, max(lowest) AS fitted FROM ranges GROUP BY ALL"""


def _apply_calibration_sql(scores: str, calibrators: str, group_cols: str) -> str:
    return f"""
    SELECT s.*, CASE WHEN low.p < high.p
        THEN low.fitted + (high.fitted - low.fitted) * (s.p - low.p) / (high.p - low.p)
        ELSE coalesce(low.fitted, high.fitted) END AS p_calibrated
    FROM {scores} s
    ASOF LEFT JOIN {calibrators} low ON {_join_condition_sql(group_cols, "low")} AND s.p >= low.p
    ASOF LEFT JOIN {calibrators} high ON {_join_condition_sql(group_cols, "high")} AND s.p <= high.p
    WHERE p_calibrated IS NOT NULL"""


def _join_condition_sql(join_keys: str, right_alias: str) -> str:
    return " AND ".join(
        f"s.{key} = {right_alias}.{key}" for key in join_keys.split(", ")
    )


def _calibration_curve_sql(scores: str) -> str:
    return f"""
    SELECT model, len([edge FOR edge IN edges IF edge < p])::INT AS bin,
           count(*) AS n, avg(p) AS mean_p, avg(y) AS positive_rate
    FROM {scores} JOIN (
        SELECT model, [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
        FROM (SELECT model, list(p ORDER BY p) AS sorted FROM {scores} GROUP BY model)
    ) USING (model)
    GROUP BY model, bin"""


_CALIBRATED_CTE = f"""{SCORES_CTE}, fit AS ({_isotonic_fit_sql("val", "model")}),
mapped AS ({_apply_calibration_sql("held_out", "fit", "model")}),
calibrated AS (SELECT * REPLACE (round(p_calibrated, 9) AS p), p AS p_raw FROM mapped),
calibrated_test AS (
    SELECT *, coalesce(circuit_id::VARCHAR, 'NA') AS group_key FROM calibrated WHERE split = 'test'
)"""

CALIBRATION_CURVE = f"WITH {SCORES_CTE} {_calibration_curve_sql('test')}"

ISOTONIC_BLOCKS = f"""
WITH {_CALIBRATED_CTE}
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY fitted) - 1)::INT AS block_no,
       min(p) AS p_low, max(p) AS p_high, sum(n)::BIGINT AS n, sum(k)::BIGINT AS positives, fitted
FROM fit GROUP BY model, fitted"""

CALIBRATED_SCORES = f"""
WITH {_CALIBRATED_CTE}
SELECT score_id, model, year, circuit_id, p, y, p_calibrated FROM mapped WHERE split = 'test'"""

CALIBRATION_GAIN = f"""
WITH {_CALIBRATED_CTE}, variants AS (
    SELECT model, split, 'raw' AS variant, p, y FROM mapped
    UNION ALL SELECT model, split, 'calibrated', p, y FROM calibrated
)
SELECT model, variant, n, pr_auc, brier, f1_at_05, opt_threshold, f1_at_opt
FROM ({metrics_sql("variants", "model, variant, split")})
JOIN ({tune_threshold_sql("variants", "model, variant")}) USING (model, variant, split)
WHERE split = 'test'"""

CALIBRATED_SWEEP = f"""
WITH {_CALIBRATED_CTE} SELECT * EXCLUDE (tp, fp, fn) FROM ({threshold_sweep_sql("calibrated_test", "model")})"""

CALIBRATED_METRICS_BY_CIRCUIT = f"""
WITH {_CALIBRATED_CTE}
SELECT * EXCLUDE positives FROM ({metrics_sql("calibrated_test", "model, group_key")})
JOIN (SELECT model, group_key, avg((p_raw - y) ** 2) AS raw_brier FROM calibrated_test GROUP BY ALL)
    USING (model, group_key)
WHERE n >= 15"""

CALIBRATED_CURVE = f"WITH {_CALIBRATED_CTE} {_calibration_curve_sql('calibrated_test')}"

ROLLING_RECALIBRATION = f"""
WITH {SCORES_CTE}, earlier AS (
    SELECT model, year + unnest([1, 2]) AS year, p, y FROM usable WHERE usable.year IS NOT NULL
), fit AS ({_isotonic_fit_sql("earlier", "model, year")})
SELECT model, year, n_fit, count(*) AS n, avg(y) AS positive_rate,
       avg(p_calibrated) AS mean_calibrated, avg((p - y) ** 2) AS raw_brier,
       avg((p_calibrated - y) ** 2) AS calibrated_brier
FROM ({_apply_calibration_sql("usable", "fit", "model, year")})
JOIN (SELECT model, year, count(*) AS n_fit FROM earlier GROUP BY ALL) USING (model, year)
GROUP BY model, year, n_fit"""
