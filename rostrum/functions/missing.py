"""Column expressions for handling nulls and NaNs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this pushes down through joins to scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def nulls_last(value: Column) -> list[Column]:
    """Return ascending sort keys that place nulls last."""
    return [value.isNull(), value]
