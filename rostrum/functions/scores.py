"""Column expressions over a predicted probability ``p`` and a binary label ``y``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
# Scores within this distance of 0 or 1 are clipped into the outermost bins of ``log_odds_bin``.
SCORE_EPSILON = 1e-7


def has_valid_probability() -> Column:
    """Check that ``p`` is in [0, 1]. NaN fails because Spark sorts it above every number."""
    return F.col("p").between(0.0, 1.0)


def has_valid_label() -> Column:
    """Check that ``y`` is 0 or 1."""
    return F.col("y").isin(0, 1)


def is_evaluable() -> Column:
    """Check that a row has both a valid probability and a valid label."""
    return has_valid_probability() & has_valid_label()


def squared_error(p: str = "p", y: str = "y") -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    error = F.col(p) - F.col(y)
    return error * error


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def classification_metrics(
    true_pos: Column, pred_pos: Column, actual_pos: Column
) -> Column:
    """Compute F1 from the counts of true, predicted and actual positives."""
    return safe_divide(2 * true_pos, pred_pos + actual_pos)


def decision_quality(
    true_pos: Column, pred_pos: Column, actual_pos: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from the counts of true, predicted and actual positives."""
    return {
        "precision": safe_divide(true_pos, pred_pos),
        "recall": safe_divide(true_pos, actual_pos),
        "f1": classification_metrics(true_pos, pred_pos, actual_pos),
    }


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def round_score(p: Column, decimals: int = 9) -> Column:
    """Round half up so that scores differing only by floating-point error compare equal."""
    return F.floor(p * 10.0**decimals + 0.5) / 10.0**decimals


def log_odds_bin(p: Column, bins_per_unit: int) -> Column:
    """Assign ``p`` to an equal-width log-odds bin, which preserves resolution near 0 and 1."""
    clipped = F.least(F.greatest(p, F.lit(SCORE_EPSILON)), F.lit(1 - SCORE_EPSILON))
    return F.floor(F.log(clipped / (1 - clipped)) * bins_per_unit)
