"""A quality classifier: regularised quadratic discriminant analysis of text statistics (Friedman 1989).

Good and bad documents are each modelled as a Gaussian over :mod:`rangeledger.llm.text_statistics`. Fitting needs only
the first two moments of each class, so Spark aggregates all labelled rows and collects just two rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeledger.llm.arrays import to_list_array, iter_text_chunks
from rangeledger.llm.corpus import read_table, valid_utf8_text, staged
from rangeledger.llm.text_statistics import DIMENSION, text_statistics
from rangeledger.operators.lookups import lookup_join

KEEP_THRESHOLD = 0.3
FOLDS = 5

# Added to every variance so that a feature that was constant in training cannot dominate the prediction.
_MIN_VARIANCE = 1e-5


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: its log prior, its mean, and the lower Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log of prior times density for each row, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.factor, (statistics - self.mean).T)
        ).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier whose class covariances are factorised once, at fit time."""

    bad: Gaussian
    good: Gaussian

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row, or 0 for a text with no words."""
        posterior = np.exp(
            -np.logaddexp(
                0, self.bad.log_density(statistics) - self.good.log_density(statistics)
            )
        )
        return np.where(statistics[:, 0] > 0, posterior, 0.0)

    def score(self, statistics: Column) -> Column:
        """Apply :meth:`probability` to a column produced by :func:`text_statistics_column`."""

        @F.arrow_udf("double")
        def quality_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(rows.flatten().to_numpy().reshape(-1, DIMENSION))
            )

        return quality_score(statistics)


def text_statistics_column(column: str = "text") -> Column:
    """Return an array column of statistics computed over each full text. Null is treated as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.concatenate(
            [text_statistics(chunk) for chunk in iter_text_chunks(texts)]
        )
        return to_list_array(rows.ravel(), np.arange(len(texts) + 1) * DIMENSION)

    return statistics(valid_utf8_text(column))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``statistics``, so that fitting and scoring read the texts only once."""
    return staged(docs.select("doc_id", text_statistics_column().alias("statistics")))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit a model to the rows of :func:`document_statistics` that have a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards a spherical
    covariance in standardised units by ``shrinkage``. Null ids and null labels are ignored, and an id with several
    labels uses the lowest. If either class has no examples, every text with words scores the smoothed fraction of
    good labels, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    examples = lookup_join(
        statistics.select("doc_id", "statistics"), valid_labels, "doc_id", "inner"
    )
    counts, means, covariances = _class_moments(examples)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(prior, np.zeros(DIMENSION), np.eye(DIMENSION))
                for prior in log_priors
            )
        )

    pooled = np.average(covariances, axis=0, weights=counts)
    between_class_variance = np.square(means[1] - means[0]) * np.prod(
        counts / counts.sum()
    )
    variances = np.diag(pooled) + between_class_variance + _MIN_VARIANCE
    classes = []
    for log_prior, mean, covariance in zip(log_priors, means, covariances):
        blended = (1 - pooling) * covariance + pooling * pooled
        shrinkage_target = np.mean(np.diag(blended) / variances) * variances
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * shrinkage_target + _MIN_VARIANCE
        )
        classes.append(Gaussian(log_prior, mean, np.linalg.cholesky(shrunk)))
    return QualityModel(*classes)


def _class_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of each class, indexed by label (0 is bad, 1 is good)."""
    rows, columns = np.tril_indices(DIMENSION)
    moments = examples.groupBy("quality").agg(
        F.count("*"),
        F.array(*(F.expr(f"avg(statistics[{row}])") for row in range(DIMENSION))),
        F.array(
            *(
                F.expr(f"avg(statistics[{row}] * statistics[{column}])")
                for row, column in zip(rows, columns)
            )
        ),
    )
    counts = np.zeros(2)
    means = np.zeros((2, DIMENSION))
    products = np.zeros((2, DIMENSION, DIMENSION))
    for quality, count, mean, lower_triangle in moments.collect():
        counts[quality], means[quality] = count, mean
        products[quality, rows, columns] = products[quality, columns, rows] = (
            lower_triangle
        )
    return counts, means, products - means[:, :, None] * means[:, None, :]


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, preserving all columns. Requires no shuffle.

    The score depends only on the full text, so null ids have no effect and duplicate rows get the same result. Texts
    that are null, empty or contain no letter or digit score 0. Empty input gives empty output.
    """
    return docs.where(model.score(text_statistics_column()) >= threshold)


def fit_and_filter(
    docs: DataFrame, labels: DataFrame, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Fit a model to the labelled rows of ``docs``, then filter as in :func:`drop_low_quality`.

    Rows are materialized with their statistics, so each text is processed once and never shuffled.
    """
    with_stats = staged(
        docs.select(
            F.struct("*").alias("row"), text_statistics_column().alias("statistics")
        )
    )
    model = fit_quality_model(with_stats.select("row.doc_id", "statistics"), labels)
    return with_stats.where(model.score(F.col("statistics")) >= threshold).select(
        "row.*"
    )


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels. Texts with no words score 0."""
    statistics = document_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(statistics, training_labels(spark, data_dir))
    scored = statistics.select(
        "doc_id",
        held_out().alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int")
    )
