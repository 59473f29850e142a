"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives and the corpus is unlabelled. With ``prior`` as the fraction of
positives, the classification risk can be written without negative labels (Kiryo et al., 2017):

    prior * E_trusted[loss(+1)] + max(0, E_corpus[loss(-1)] - prior * E_trusted[loss(-1)])

The second term estimates the loss on negatives. Clamping it at 0 prevents overfitting to the
trusted rows. The model is linear in the z-scores of the ``text_style`` features and their absolute
values, and uses the sigmoid loss.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.documents import DOC_KEY, bounded_sample, wrap_with_doc_key
from rostrum.llm.text_style import STYLE_FEATURES, measure_style
from rostrum.operators.joins import lookup_join
from rostrum.session import register_module_by_value
from rostrum.sources.scratch import materialize

register_module_by_value(__name__)

MAX_SAMPLE_ROWS = 20_000
CORPUS_PASSES = 6

_WARM_UP_STEPS = 300
_WARM_UP_RATE = 0.05
_CORPUS_RATE = 0.02
# L2 regularisation strength, relative to the weight of one trusted row.
_PENALTY = 2
_MAX_Z_SCORE = 6
_SCORE_BINS = 1000
_PRIOR_ERROR_RATE = 0.1

# Maps weights to the mean score of a dataset and its gradient with respect to the weights.
MeanScore = Callable[[np.ndarray], tuple[float, np.ndarray]]


def extract_style_features(docs: DataFrame) -> DataFrame:
    """Return the document key, ``doc_id`` and ``style`` per row. Null text is treated as empty."""
    style = F.arrow_udf(measure_style, "array<float>")("text").alias("style")
    return wrap_with_doc_key(docs).select(*DOC_KEY, "doc_id", style)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature corpus mean and standard deviation, model weights and estimated class prior."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def inputs(self, style: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Build the design matrix, with one row per style vector."""
        features = pc.list_flatten(style).to_numpy().reshape(-1, len(STYLE_FEATURES))
        z_scores = np.clip(
            (features - self.mean) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        return np.column_stack([np.ones(len(features)), z_scores, np.abs(z_scores)])

    def score(self, style: Column | str = "style") -> Column:
        """Return a score from 0 to 1, higher for texts that resemble the trusted documents."""

        def score_batch(values: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(self.inputs(values) @ self.weights))

        return F.arrow_udf(score_batch, "double")(style)


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_sample_rows: int = MAX_SAMPLE_ROWS
) -> DataFrame:
    """Train on ``docs`` with the ``doc_id`` values in ``trusted_ids`` as positives, and return
    the document key, ``doc_id`` and ``score`` of every row.

    Null text is scored as empty text. Duplicate rows each get a score, null ids are never
    trusted, and other columns are ignored. With fewer than two trusted documents, every score
    is 0.5.
    """
    corpus = materialize(extract_style_features(docs))
    trusted = lookup_join(
        corpus, trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    model = fit_quality(materialize(trusted), corpus, max_sample_rows)
    return corpus.select(*DOC_KEY, "doc_id", model.score().alias("score"))


def fit_quality(
    trusted: DataFrame,
    corpus: DataFrame,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    passes: int = CORPUS_PASSES,
) -> QualityModel:
    """Fit a model on two materialized outputs of ``extract_style_features``.

    The positives are a sample of at most ``max_sample_rows`` trusted documents. A corpus sample
    with the same limit is used to initialise the weights. Feature scaling, prior estimation and
    the last ``passes`` gradient steps use the full corpus.
    """
    features = [F.col("style")[i] for i in range(len(STYLE_FEATURES))]
    moments = corpus.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    )
    mean, stddev = np.nan_to_num(np.array(moments.first(), float))
    model = QualityModel(
        mean, np.maximum(stddev, 1e-3), np.zeros(1 + 2 * len(STYLE_FEATURES))
    )
    sample_key = F.col("doc_hash")
    samples = (
        bounded_sample(df, sample_key, max_sample_rows) for df in (trusted, corpus)
    )
    positives, unlabelled = (model.inputs(sample["style"]) for sample in samples)
    if len(positives) < 2 or not len(unlabelled):
        return model

    prior = _estimate_prior(model, positives, unlabelled, corpus)

    def score_corpus(weights: np.ndarray) -> tuple[float, np.ndarray]:
        return _mean_corpus_score(replace(model, weights=weights), corpus)

    weights = _fit_logistic_regression(positives, unlabelled)
    weights[0] += np.log(prior / (1 - prior))
    for score_unlabelled, steps, learning_rate in (
        (
            lambda weights: _mean_score(unlabelled, weights),
            _WARM_UP_STEPS,
            _WARM_UP_RATE,
        ),
        (score_corpus, passes, _CORPUS_RATE),
    ):
        weights = _minimise_risk(
            weights, positives, score_unlabelled, prior, steps, learning_rate
        )
    return replace(model, weights=weights, prior=prior)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _mean_score(inputs: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    scores = _sigmoid(inputs @ weights)
    return scores.mean(), scores * (1 - scores) @ inputs / len(inputs)


def _mean_corpus_score(
    model: QualityModel, corpus: DataFrame
) -> tuple[float, np.ndarray]:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + len(model.weights))
        for batch in batches:
            total += (
                len(batch)
                * np.r_[1, *_mean_score(model.inputs(batch[0]), model.weights)]
            )
        yield pa.record_batch({"position": np.arange(len(total)), "part": total})

    partial_sums = corpus.select("style").mapInArrow(
        sum_partition, "position long, part double"
    )
    totals = partial_sums.groupBy("position").agg(F.sum("part")).collect()
    n, score, *gradient = (total for _, total in sorted(totals))
    return score / n, np.array(gradient) / n


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray, steps: int = 12
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive vs. unlabelled rows by Newton's method.
    It ranks documents the same way as the true classifier, which is enough for prior estimation.
    """
    inputs = np.vstack([positives, unlabelled])
    labels = np.r_[np.ones(len(positives)), np.zeros(len(unlabelled))]
    sample_weight = np.where(labels, 1 / len(positives), 1 / len(unlabelled))
    weights = np.zeros(inputs.shape[1])
    ridge = np.eye(len(weights)) / np.sqrt(len(positives))
    for _ in range(steps):
        scores = _sigmoid(inputs @ weights)
        hessian = (inputs.T * (sample_weight * scores * (1 - scores))) @ inputs + ridge
        weights -= np.linalg.solve(
            hessian, sample_weight * (scores - labels) @ inputs + ridge @ weights
        )
    return weights


def _estimate_prior(
    model: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    corpus: DataFrame,
) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    Above a score threshold that only positives reach, the fraction of corpus rows equals the prior
    times the fraction of trusted rows. The chosen threshold minimises the upper confidence bound
    on that ratio. The trusted rows are split into two folds, each scored by a model trained on
    the other.
    """
    folds = positives[::2], positives[1::2]
    rankers = [
        replace(model, weights=_fit_logistic_regression(fold, unlabelled))
        for fold in reversed(folds)
    ]
    scores = corpus.select(
        F.explode(F.array(*(ranker.score() for ranker in rankers))).alias("p")
    )
    bins = F.least(F.floor(F.col("p") * _SCORE_BINS), F.lit(_SCORE_BINS - 1))
    bin_ids, counts = np.array(scores.groupBy(bins).count().collect()).T
    held_out_scores = np.hstack(
        [_sigmoid(fold @ ranker.weights) for fold, ranker in zip(folds, rankers)]
    )
    histograms = (
        np.bincount(bin_ids, counts / len(rankers), _SCORE_BINS),
        np.histogram(held_out_scores, _SCORE_BINS, (0, 1))[0],
    )
    corpus_tail, pos_tail = (np.cumsum(hist[::-1]) / hist.sum() for hist in histograms)
    margin = sum(
        np.sqrt(np.log(4 / _PRIOR_ERROR_RATE) / (2 * hist.sum())) for hist in histograms
    )
    nonzero = pos_tail > 0
    best_bin = ((corpus_tail[nonzero] + margin) / pos_tail[nonzero]).argmin()
    return float(
        np.clip(
            corpus_tail[nonzero][best_bin] / pos_tail[nonzero][best_bin], 0.001, 0.999
        )
    )


def _minimise_risk(
    weights: np.ndarray,
    positives: np.ndarray,
    score_unlabelled: MeanScore,
    prior: float,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam and return the best weights seen.

    When the estimated loss on negatives is below zero, the step increases that loss instead.
    """
    best_weights, best_risk = weights, np.inf
    moment1, moment2 = np.zeros((2, len(weights)))
    penalty = np.r_[0, np.full(len(weights) - 1, _PENALTY / len(positives))]
    for step in range(1, steps + 1):
        pos_score, pos_grad = _mean_score(positives, weights)
        unlabelled_score, unlabelled_grad = score_unlabelled(weights)
        neg_loss = unlabelled_score - prior * pos_score
        neg_grad = unlabelled_grad - prior * pos_grad
        risk = prior * (1 - pos_score) + max(neg_loss, 0) + penalty @ weights**2 / 2
        if risk < best_risk:
            best_weights, best_risk = weights, risk
        grad = (
            neg_grad - prior * pos_grad + penalty * weights
            if neg_loss >= 0
            else -neg_grad
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12
        weights = weights - learning_rate * moment1 / (1 - 0.9**step) / scale
    return best_weights
