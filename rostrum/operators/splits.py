"""Season-based train/validation/test splits, class weighting and sampling."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.settings import ENTRY_KEY, LABEL, SEED, SPLITS, Seasons


def in_split(split: str, seasons: Seasons = Seasons()) -> Column:
    """Return a predicate that matches rows whose ``year`` is in the given split."""
    year = F.col("year")
    if split == "train":
        return year <= seasons.train_end
    if split == "val":
        return year.between(seasons.val_start, seasons.val_end)
    if split == "test":
        return year.between(seasons.test_start, seasons.test_end)
    raise ValueError(f"Unknown split {split!r}; expected one of {SPLITS}")


def first_matching_split(seasons: Seasons = Seasons()) -> Column:
    """Return the name of the first split a row belongs to, or null if none match."""
    return F.coalesce(*(F.when(in_split(split, seasons), split) for split in SPLITS))


def explode_by_split(
    df: DataFrame, splits: Sequence[str] = SPLITS, seasons: Seasons = Seasons()
) -> DataFrame:
    """Emit each row once per matching split in ``splits``, with its name in the ``split`` column."""
    conditions = {split: in_split(split, seasons) for split in splits}
    split_names = F.array(
        *(F.when(condition, split) for split, condition in conditions.items())
    )
    in_any_split = reduce(or_, conditions.values())
    return (
        df.filter(in_any_split)
        .withColumn("split", F.explode(split_names))
        .filter("split IS NOT NULL")
    )


def summarize_splits(entries: DataFrame, seasons: Seasons = Seasons()) -> DataFrame:
    """Return the observed year range, row count and class balance of each non-empty split."""
    return (
        explode_by_split(entries, SPLITS, seasons)
        .groupBy("split")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("n"),
            F.sum(LABEL).alias("positives"),
            F.avg(LABEL).alias("positive_rate"),
        )
    )


def require_splits(
    df: DataFrame, splits: Sequence[str] = SPLITS, seasons: Seasons = Seasons()
) -> None:
    """Raise ``ValueError`` if any of ``splits`` has no rows."""
    row_counts = df.agg(
        *(F.count_if(in_split(split, seasons)) for split in splits)
    ).first()
    empty_splits = [split for split, count in zip(splits, row_counts) if count == 0]
    if empty_splits:
        raise ValueError(f"Empty split: {', '.join(empty_splits)} under {seasons}")


class ClassBalance(NamedTuple):
    """Counts of positive and negative training rows."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, train_df: DataFrame) -> "ClassBalance":
        """Count the positive and negative labels in ``train_df``."""
        label = F.col(LABEL)
        return cls(
            *train_df.agg(F.count_if(label == 1), F.count_if(label == 0)).first()
        )

    @property
    def n(self) -> int:
        """The total row count."""
        return self.positives + self.negatives

    @property
    def odds(self) -> float:
        """The ratio of negatives to positives, or 1 if there are no positives."""
        return self.negatives / self.positives if self.positives else 1.0

    def balanced_weight(self) -> Column:
        """Return sample weights that sum to half the total row count for each class."""
        class_size = F.when(F.col(LABEL) == 1, self.positives).otherwise(self.negatives)
        return F.try_divide(F.lit(self.n / 2), class_size)

    def tree_weight(self) -> Column:
        """Return sample weights for boosted trees: ``odds`` for positive rows, otherwise 1."""
        return F.when(F.col(LABEL) == 1, self.odds).otherwise(1.0)


def sample_entries(entries: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` entries uniformly. The result depends only on the seed and entry keys."""
    return entries.orderBy(F.xxhash64(F.lit(seed), *ENTRY_KEY), *ENTRY_KEY).limit(size)
