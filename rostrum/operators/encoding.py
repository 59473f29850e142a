"""One-hot encoding against a feature manifest.

The manifest is a table of ``(feature_index, feature, column_name, level)``: the numeric
features, whose level is null, followed by one feature per category level. Driver and team
cardinality grows with the data, so the manifest stays a DataFrame and is applied with joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rostrum.operators.joins import lookup_join
from rostrum.operators.ordered import add_running_totals
from rostrum.session import can_broadcast, map_concurrently
from rostrum.settings import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from rostrum.sources.hot_keys import HotKeys
from rostrum.sources.scratch import materialize

MANIFEST_SCHEMA = {
    "feature_index": "bigint",
    "feature": "string",
    "column_name": "string",
    "level": "string",
}


def category_levels(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot categorical columns to ``id_cols`` plus ``(column_name, level)``, dropping nulls."""
    string_df = df.select(
        *id_cols, *(F.col(name).cast("string") for name in CATEGORICAL_FEATURES)
    )
    levels = string_df.unpivot(
        list(id_cols), list(CATEGORICAL_FEATURES), "column_name", "level"
    )
    return levels.filter(F.col("level").isNotNull())


def _level_feature() -> Column:
    return F.concat_ws("_", "column_name", "level")


def build_manifest(
    df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Build the feature manifest for ``df``, in training order.

    Each column's levels are sorted ascending (ids numerically, strings by code point) and are never
    normalised. The first is dropped as the reference level, which is encoded as all zeros.
    """
    integer_cols = [
        name
        for name in CATEGORICAL_FEATURES
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    numeric_level = F.when(
        F.col("column_name").isin(integer_cols), F.col("level").try_cast("bigint")
    )
    levels = (
        category_levels(df)
        .distinct()
        .withColumns({"number": numeric_level, "levels": F.lit(1)})
    )
    ranked = add_running_totals(
        levels, ["column_name"], ["number", "level"], ["levels"]
    )

    cardinalities = dict(ranked.groupBy("column_name").count().collect())
    offsets = [len(numeric_cols)]
    for name in CATEGORICAL_FEATURES[:-1]:
        offsets.append(offsets[-1] + cardinalities.get(name, 1) - 1)
    offset = F.map_from_arrays(F.lit(list(CATEGORICAL_FEATURES)), F.lit(offsets))[
        F.col("column_name")
    ]
    level_features = ranked.filter(F.col("running_levels") > 1).select(
        (offset + F.col("running_levels") - 2).alias("feature_index"),
        _level_feature().alias("feature"),
        "column_name",
        "level",
    )
    return _numeric_features(df, numeric_cols).unionByName(level_features)


def _numeric_features(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    name = F.lit(list(numeric_cols))[F.col("id").cast("int")]
    features = df.sparkSession.range(len(numeric_cols), numPartitions=1)
    return features.select("id", name, name, F.lit(None).cast("string")).toDF(
        *MANIFEST_SCHEMA
    )


def numeric_names(manifest: DataFrame) -> list[str]:
    """Return the numeric feature names in index order. There are few enough to collect."""
    numeric_features = manifest.filter(F.col("level").isNull()).select(
        "feature_index", "feature"
    )
    return [name for _, name in sorted(numeric_features.collect())]


def replace_numeric(manifest: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Replace the manifest's numeric features and shift the level indexes to follow them."""
    shift = len(numeric_cols) - len(numeric_names(manifest))
    levels = manifest.filter(F.col("level").isNotNull())
    levels = levels.withColumn("feature_index", F.col("feature_index") + shift)
    return _numeric_features(manifest, numeric_cols).unionByName(levels)


def align_inputs(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Add missing model input columns, defaulting numeric ones to 0 and categorical ones to null."""
    defaults = {name: F.lit(0.0) for name in numeric_cols}
    defaults |= {name: F.lit(None).cast("string") for name in CATEGORICAL_FEATURES}
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in df.columns}
    )


class CategoryLevelLookup:
    """Maps each level in ``features``, a manifest with optional extra columns, to ``value``.

    The planner estimates a filtered table at its unfiltered size. If the manifest is too large to
    broadcast, each category is materialized separately so the small ones can still be broadcast.
    """

    def __init__(self, features: DataFrame, value: Column, suffix: str):
        def build_lookup(name: str) -> tuple[str, DataFrame]:
            levels = features.filter(F.col("column_name") == name)
            levels = levels.select(
                F.col("level").alias(f"_{name}"), value.alias(name + suffix)
            )
            return f"_{name}", levels if can_broadcast(levels) else materialize(levels)

        self._tables = dict(
            map_concurrently(features.sparkSession, build_lookup, CATEGORICAL_FEATURES)
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``<category><suffix>`` per category. Null, unseen and reference levels get null."""
        df = df.withColumns(
            {f"_{name}": F.col(name).cast("string") for name in CATEGORICAL_FEATURES}
        )
        hot_keys = HotKeys(df, *self._tables)
        for key, levels in self._tables.items():
            df = lookup_join(df, levels, key, like=hot_keys)
        return df.drop(*self._tables)


def level_indexes(manifest: DataFrame) -> CategoryLevelLookup:
    """Build a lookup for ``<category>_index``, each level's one-hot index in the feature matrix."""
    return CategoryLevelLookup(manifest, F.col("feature_index"), "_index")


def feature_values(
    df: DataFrame, numeric_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return the sparse feature matrix: ``id_cols`` and ``(feature, value)`` per non-zero value."""

    def make_entry(feature: Column, value: Column) -> Column:
        return F.struct(feature.alias("feature"), value.cast("double").alias("value"))

    entries = [make_entry(F.lit(name), F.col(name)) for name in numeric_cols]
    entries += [
        make_entry(F.concat(F.lit(f"{name}_"), F.col(name).cast("string")), F.lit(1))
        for name in CATEGORICAL_FEATURES
    ]
    values = align_inputs(df, numeric_cols).select(
        *id_cols, F.inline(F.array(*entries))
    )
    return values.filter(F.col("feature").isNotNull() & (F.col("value") != 0))


def align_to_manifest(
    df: DataFrame, manifest: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return the sparse feature matrix indexed by the manifest, dropping unknown features."""
    values = feature_values(df, numeric_names(manifest), id_cols)
    indexes = manifest.select("feature", "feature_index")
    aligned = lookup_join(values, indexes, "feature", "inner", like=values)
    return aligned.select(*id_cols, "feature_index", "feature", "value")


def with_scales(manifest: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``scale``: the population standard deviation over ``train``, or 1 for zero variance."""
    numeric_cols = numeric_names(manifest)
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in numeric_cols
    )
    n, *stddevs = train.agg(F.count("*"), *stddev_exprs).first()
    numeric_scales = F.map_from_arrays(
        F.lit(numeric_cols), F.lit([sd or 1.0 for sd in stddevs])
    )

    counts = category_levels(train).groupBy(_level_feature().alias("feature")).count()
    level_count = F.col("count").cast("double")
    level_scale = F.when(level_count < n, F.sqrt(level_count * (n - level_count)) / n)
    scale = F.coalesce(
        F.try_element_at(numeric_scales, "feature"), level_scale, F.lit(1.0)
    )
    return manifest.join(counts, "feature", "left").select(
        *manifest.columns, scale.alias("scale")
    )
