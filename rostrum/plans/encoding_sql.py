"""DuckDB reference queries for the encoding plans."""

from rostrum.plans.shared_sql import FEATURES_CTE, FORM_FEATURES

_NUMERIC_FEATURES = ["year", "round", "grid", "qpos", *FORM_FEATURES]

_MANIFEST_CTE = f"""{FEATURES_CTE},
entry_levels AS (
    SELECT *, column_name || '_' || level AS feature FROM (
        SELECT year, round, driver_id, split, unnest([1, 2, 3, 4]) AS column_no,
               unnest(['driver_ref', 'constructor_name', 'circuit_id', 'country']) AS column_name,
               unnest([driver_ref, constructor_name, circuit_id::VARCHAR, country]) AS level,
               unnest([0, 0, circuit_id, 0]) AS id
        FROM described
    ) WHERE level IS NOT NULL
), kept AS (
    SELECT * FROM (SELECT DISTINCT column_no, id, level, feature FROM entry_levels)
    QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY id, level) > 1
), manifest AS (
    SELECT unnest(range(8)) AS feature_index, unnest({_NUMERIC_FEATURES}) AS feature
    UNION ALL SELECT 7 + row_number() OVER (ORDER BY column_no, id, level), feature FROM kept
), matrix AS (
    SELECT year, round, driver_id, split, unnest({_NUMERIC_FEATURES}) AS feature,
           unnest([{", ".join(_NUMERIC_FEATURES)}]::DOUBLE[]) AS value
    FROM features
    UNION ALL SELECT year, round, driver_id, split, feature, 1 FROM entry_levels
)"""

FEATURE_MANIFEST = f"WITH {_MANIFEST_CTE} SELECT * FROM manifest"

ONE_HOT_POSITIONS = f"""
WITH {_MANIFEST_CTE}
SELECT year, round, driver_id,
       (SELECT feature_index FROM manifest WHERE feature = 'driver_ref_' || driver_ref)
           AS driver_index,
       (SELECT feature_index FROM manifest WHERE feature = 'constructor_name_' || constructor_name)
           AS team_index,
       (SELECT feature_index FROM manifest WHERE feature = 'circuit_id_' || circuit_id)
           AS circuit_index,
       (SELECT feature_index FROM manifest WHERE feature = 'country_' || country) AS country_index,
       (SELECT count(*) FROM manifest) AS n_features
FROM described"""

_OLDER_MANIFEST_CTE = _MANIFEST_CTE.replace(
    "FROM entry_levels)", "FROM entry_levels WHERE year <= 2020)"
)

ALIGNED_FEATURES = f"""
WITH {_OLDER_MANIFEST_CTE}
SELECT year, round, driver_id, feature_index, feature, value
FROM matrix JOIN manifest USING (feature) WHERE year >= 2021 AND value <> 0"""

FEATURE_SCALES = f"""
WITH {_MANIFEST_CTE}, sizes AS (SELECT split, count(*) AS n FROM features GROUP BY split),
means AS (
    SELECT feature, split, n, sum(value) / n AS mean
    FROM matrix JOIN sizes USING (split) GROUP BY feature, split, n
), scales AS (
    SELECT feature, sqrt((sum((value - mean) ** 2) + (n - count(*)) * mean ** 2) / n) AS spread
    FROM matrix JOIN means USING (feature, split) WHERE split = 'train'
    GROUP BY feature, n, mean HAVING min(value) < max(value) OR count(*) < n
)
SELECT feature_index, feature, coalesce(spread, 1) AS scale,
       coalesce(max(mean) FILTER (split = 'train'), (SELECT 0 FROM sizes WHERE split = 'train'))
           / scale AS train_mean,
       coalesce(max(mean) FILTER (split = 'val'), (SELECT 0 FROM sizes WHERE split = 'val'))
           / scale AS val_mean,
       coalesce(max(mean) FILTER (split = 'test'), (SELECT 0 FROM sizes WHERE split = 'test'))
           / scale AS test_mean
FROM manifest LEFT JOIN scales USING (feature) LEFT JOIN means USING (feature)
GROUP BY feature_index, feature, spread"""

UNSEEN_LEVELS = f"""
WITH {_MANIFEST_CTE}
SELECT column_name, level AS level_value, min(year) AS first_year,
       count(*) FILTER (split = 'val') AS n_val, count(*) FILTER (split = 'test') AS n_test
FROM entry_levels GROUP BY column_name, level HAVING first_year BETWEEN 2019 AND 2023"""
