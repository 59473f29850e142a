"""DuckDB reference queries for the baseline plans."""

from rostrum.plans.shared_sql import ENTRIES_CTE, FORM_CTE, metrics_sql

GRID_RULE_METRICS = f"""
WITH {ENTRIES_CTE}, scores AS (
    SELECT split, (grid <= 3)::DOUBLE AS p, y_podium AS y
    FROM entries WHERE split IN ('val', 'test')
) {metrics_sql("scores", "split")}"""

GRID_VERSUS_FORM = f"""
WITH {FORM_CTE}, scores AS (
    SELECT year, y_podium AS y, unnest(['grid', 'form']) AS scorer,
           unnest([(grid <= 3)::DOUBLE, coalesce(driver_podiumrate_ln, 0)]) AS p
    FROM form WHERE split = 'test'
)
SELECT * EXCLUDE positives FROM ({metrics_sql("scores", "year, scorer")})"""

METRICS_BY_HISTORY_LENGTH = f"""
WITH {ENTRIES_CTE}, scores AS (
    SELECT window_size, split, y_podium AS y, coalesce(avg(y_podium) OVER (
        PARTITION BY window_size, driver_id ORDER BY year, round
        ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING), 0) AS p
    FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20]) AS window_size FROM entries)
    QUALIFY split IN ('val', 'test')
)
SELECT window_size, split, n, pr_auc, brier FROM ({metrics_sql("scores", "window_size, split")})"""

METRICS_BY_GRID_CUTOFF = f"""
WITH {ENTRIES_CTE}, decisions AS (
    SELECT split, cutoff, y_podium AS y, unnest([true, false]) AS with_pit_lane,
           unnest([grid <= cutoff, grid BETWEEN 1 AND cutoff])::INT AS selected
    FROM (SELECT *, unnest(range(1, 11))::INT AS cutoff FROM entries WHERE split IS NOT NULL)
)
SELECT split, cutoff, with_pit_lane, sum(selected)::BIGINT AS n_selected,
       sum(selected * y) / greatest(n_selected, 1) AS "precision",
       sum(selected * y) / greatest(sum(y), 1) AS recall,
       2 * sum(selected * y) / greatest(n_selected + sum(y), 1) AS f1
FROM decisions GROUP BY split, cutoff, with_pit_lane"""
