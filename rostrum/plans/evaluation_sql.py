"""DuckDB reference queries for the evaluation plans."""

from rostrum.plans.shared_sql import (
    SCORES_CTE,
    f1_at_threshold_sql,
    metrics_sql,
    threshold_sweep_sql,
    tune_threshold_sql,
)

AVERAGE_PRECISION = f"""
WITH {SCORES_CTE}
SELECT model, n, positives, n_scores, pr_auc
FROM ({metrics_sql("usable", "model")})
JOIN (SELECT model, count(DISTINCT p) AS n_scores FROM usable GROUP BY model) USING (model)"""

PRECISION_RECALL_CURVE = f"""
WITH {SCORES_CTE}
SELECT DISTINCT model, p, count(*) OVER above AS n_selected, (sum(y) OVER above)::BIGINT AS tp,
       avg(y) OVER above AS "precision",
       sum(y) OVER above / greatest(sum(y) OVER (PARTITION BY model), 1) AS recall
FROM test WINDOW above AS (PARTITION BY model ORDER BY p DESC)"""

CONFUSION_AT_DEFAULT_THRESHOLD = f"""
WITH {SCORES_CTE}
SELECT model, split,
       count(*) FILTER (p >= 0.5 AND y = 1) AS tp, count(*) FILTER (p >= 0.5 AND y = 0) AS fp,
       count(*) FILTER (p < 0.5 AND y = 1) AS fn, count(*) FILTER (p < 0.5 AND y = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       {f1_at_threshold_sql("0.5")} AS f1
FROM held_out GROUP BY model, split"""

BRIER_SKILL = f"""
WITH {SCORES_CTE}
SELECT model, split, count(*) AS n, avg((p - y) ** 2) AS brier, var_pop(y) AS constant_brier,
       1 - brier / nullif(constant_brier, 0) AS skill
FROM held_out GROUP BY model, split"""

HELD_OUT_METRICS = f"WITH {SCORES_CTE} {metrics_sql('held_out', 'model, split')}"

THRESHOLD_SWEEP = f"WITH {SCORES_CTE} SELECT * EXCLUDE (tp, fp, fn) FROM ({threshold_sweep_sql('test', 'model')})"

TUNED_THRESHOLDS = f"""
WITH {SCORES_CTE}
SELECT model, first(threshold ORDER BY f1 DESC, threshold) AS best_threshold, max(f1) AS best_f1,
       list(f1 ORDER BY threshold) AS curve
FROM ({threshold_sweep_sql("val", "model")}) GROUP BY model"""

THRESHOLD_TRANSFER = f"""
WITH {SCORES_CTE}, tuned AS ({tune_threshold_sql("held_out", "model")})
SELECT q.model, v.opt_threshold, v.f1_at_opt AS val_f1, t.f1_at_opt, q.f1_at_05
FROM ({metrics_sql("test", "model")}) q
LEFT JOIN tuned v ON v.model = q.model AND v.split = 'val'
LEFT JOIN tuned t ON t.model = q.model AND t.split = 'test'"""

PUBLISHED_METRICS = f"""
WITH {SCORES_CTE}, metrics AS (
    SELECT model, split, pr_auc, brier, f1_at_05 AS "f1@0.5", f1_at_opt AS "f1@opt",
           CASE WHEN split = 'val' THEN opt_threshold END AS opt_threshold
    FROM ({metrics_sql("held_out", "model, split")})
    LEFT JOIN ({tune_threshold_sql("held_out", "model")}) USING (model, split)
)
SELECT * FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (model, split)) INTO NAME metric VALUE value)"""
