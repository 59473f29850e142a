"""Column roles and configuration for the feature, training and scoring jobs."""

from dataclasses import dataclass, field

# Unique key of a cleaned entry: one row per season, round and driver.
ENTRY_KEY = ("year", "round", "driver_id")
# Sort columns that define a total chronological order over entries.
CHRONOLOGICAL_ORDER = ("year", "round", "race_id", "driver_id")
# Join key shared by results, qualifying and the score log.
STARTER_KEY = ("race_id", "driver_id")
# Identifies a driver-team pair. Each pair has many results.
DRIVER_TEAM_KEY = ("driver_id", "constructor_id")

LABEL = "y_podium"
PODIUM_PLACES = 3
SEED = 42
# Absolute tolerance for comparing means and errors.
TOLERANCE = 1e-9

# Model inputs, in training order.
START_FEATURES = ("year", "round", "grid", "qpos")
POINTS_FEATURES = ("driver_points_ln", "team_points_ln")
RATE_FEATURES = ("driver_podiumrate_ln", "team_podiumrate_ln")
FORM_FEATURES = POINTS_FEATURES + RATE_FEATURES
NUMERIC_FEATURES = START_FEATURES + FORM_FEATURES
CATEGORICAL_FEATURES = ("driver_ref", "constructor_name", "circuit_id", "country")

SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")


@dataclass(frozen=True)
class Seasons:
    """Inclusive year bounds of the three splits. They may overlap or leave gaps."""

    train_end: int = 2018
    val_start: int = 2019
    val_end: int = 2020
    test_start: int = 2021
    test_end: int = 2023


@dataclass(frozen=True)
class FormSettings:
    """Settings for the rolling form features.

    ``length`` is the number of previous entries averaged. ``points`` and ``rates`` each enable
    a pair of features, one for drivers and one for teams. ``strict`` excludes a
    teammate's result in the same race from team form.
    """

    length: int = 5
    points: bool = True
    rates: bool = True
    strict: bool = False

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"History length must be at least 1, not {self.length}")

    @property
    def columns(self) -> tuple[str, ...]:
        """The enabled form features."""
        return (POINTS_FEATURES if self.points else ()) + (
            RATE_FEATURES if self.rates else ()
        )

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """All numeric model inputs under these settings."""
        return START_FEATURES + self.columns


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    Rows and features are subsampled per tree. ``l2`` is the L2 penalty on leaf values, and
    ``min_leaf_weight`` is the minimum sum of Hessians required in a leaf.
    """

    n_trees: int = 600
    max_depth: int = 5
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    l2: float = 1.0
    min_leaf_weight: float = 1.0
    max_bins: int = 256
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_bins < 2 or not 1 <= self.max_depth <= 10:
            raise ValueError("Boosting needs a tree, two bins and a depth from 1 to 10")
        if not (0 < self.row_sample <= 1 and 0 < self.feature_sample <= 1):
            raise ValueError("Sampling rates must be above 0 and at most 1")
        if self.learning_rate <= 0 or self.l2 <= 0 or self.min_leaf_weight <= 0:
            raise ValueError("learning_rate, l2 and min_leaf_weight must be positive")


@dataclass(frozen=True)
class TrainingOptions:
    """Configuration for a training run. The three boolean flags are independent."""

    seasons: Seasons = field(default_factory=Seasons)
    form: FormSettings = field(default_factory=FormSettings)
    trees: TreeSettings = field(default_factory=TreeSettings)
    boost: bool = True
    calibrate: bool = True
    tune_threshold: bool = True
