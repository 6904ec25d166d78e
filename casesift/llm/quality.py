"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007), which makes the fit linear. Each partition computes partial sums of the normal equations, and only
the aggregated system is solved on the driver. Isotonic regression then maps ridge scores to probabilities. It is fit
on leave-one-out scores, which ridge regression gives in closed form, so no separate calibration set is needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop, zeroifnull

from casesift.execution import materialize
from casesift.llm.text_statistics import STATISTICS, text_statistics
from casesift.tasks import ship_module_to_executors

# Each partition emits one matrix, which should aggregate many more examples than it has rows.
EXAMPLES_PER_PARTITION = 20_000
# Ridge scores in [0, 1] are quantized to this many steps for calibration.
CALIBRATION_STEPS = 1000
# Lower bound on the scale, so that noise in a low-variance statistic cannot dominate the kernel.
MIN_SCALE = 0.02
LINEAR_KERNEL_WEIGHT = 0.05
ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class FourierMap:
    """A feature map approximating a Gaussian kernel plus a weak linear kernel on standardised statistics.

    Far from the training data, the Gaussian kernel alone reverts to the mean label and would accept unseen kinds of
    low-quality text; the linear term extrapolates the trend there. Statistics are clipped to their training range.
    """

    lowest: np.ndarray
    highest: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + len(self.mean)

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        z_scores = (
            np.clip(values, self.lowest, self.highest) - self.mean
        ) / np.maximum(self.scale, MIN_SCALE)
        angles = z_scores @ self.frequencies
        amplitude = 1 / math.sqrt(self.frequencies.shape[1])
        return np.hstack(
            [
                amplitude * np.cos(angles),
                amplitude * np.sin(angles),
                LINEAR_KERNEL_WEIGHT * z_scores,
            ]
        )

    def blocks(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, features) in small batches, since the features are much wider than the statistics."""
        for start in range(0, len(statistics), ROW_BATCH_SIZE):
            row_slice = slice(start, start + ROW_BATCH_SIZE)
            yield row_slice, self(statistics[row_slice])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: ridge weights on Fourier features, and the knots of the calibration curve."""

    features: FourierMap
    weights: np.ndarray
    prior: float
    curve: tuple[np.ndarray, np.ndarray]

    def probability(self, statistics: Column) -> Column:
        """Return the probability that a text with these `text_statistics` is of good quality."""

        def predict(values: pa.Array) -> pa.Array:
            ridge_scores = np.concatenate(
                [block @ self.weights for _, block in self.features.blocks(values)]
            )
            return pa.array(np.interp(ridge_scores + self.prior, *self.curve).round(6))

        return arrow_udf(predict, "double")(statistics)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the quality probability of each full `text` as `score`, replacing any existing column of that name.

        A null text is scored as an empty string, and identical texts get identical scores.
        """
        return documents.withColumn(
            "score", self.probability(text_statistics(col("text")))
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged and without a shuffle."""
        return documents.filter(
            self.probability(text_statistics(col("text"))) >= threshold
        )


def fit_quality_model(
    examples: DataFrame,
    *,
    waves: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on `statistics`, computed by `text_statistics`, and a `label` of 1 for good or 0 for poor.

    `waves` is the number of random frequencies, each yielding two features, and `bandwidth` is the kernel bandwidth
    in standard deviations. Rows with null statistics or any other label are ignored, as are other columns; duplicate
    rows add weight. If all labels are equal, every text gets that label as its score. With no examples, every text
    scores 0.5.
    """
    labelled = examples.filter(col("label").isin(0, 1)).select(
        "statistics", col("label").cast("double")
    )
    # Drop nulls after materializing; filtering first would compute the statistics twice.
    examples = materialize(labelled).dropna()
    count, prior, *summary = _summarize_examples(examples)
    features = FourierMap(
        *summary,
        np.random.default_rng(seed).standard_normal((len(STATISTICS), waves))
        / bandwidth,
    )
    if not count:
        return QualityModel(
            features, np.zeros(features.width), 0.5, (np.array([0.5]), np.array([0.5]))
        )

    examples = examples.repartition(math.ceil(count / EXAMPLES_PER_PARTITION))
    gram, moments = _normal_equations(examples, features, prior)
    # Avoid `linalg.inv`: some builds of OpenBLAS deadlock in its threaded LU once the process has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments

    def leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        fitted, leverage = np.empty((2, len(labels)))
        for row_slice, block in features.blocks(statistics):
            fitted[row_slice], leverage[row_slice] = block @ weights + prior, np.einsum(
                "ij,ij->i", block @ inverse, block
            )
        return pa.array(
            np.clip((fitted - leverage * labels.to_numpy()) / (1 - leverage), 0, 1)
        )

    score = (
        F.round(
            arrow_udf(leave_one_out, "double")("statistics", "label")
            * CALIBRATION_STEPS
        )
        / CALIBRATION_STEPS
    )
    score_bins = (
        examples.select(score.alias("score"), "label")
        .groupBy("score")
        .agg(F.count("*"), F.sum("label"))
    )
    return QualityModel(
        features, weights, prior, fit_isotonic_curve(sorted(score_bins.collect()))
    )


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending (score, count, positives) bins; return each pool's mean score and label."""
    pools = []
    for score, count, positives in score_bins:
        pool = np.array([count, score * count, positives])
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    count, score_sums, positives = np.transpose(pools)
    return score_sums / count, positives / count


def _summarize_examples(examples: DataFrame) -> tuple:
    """Return the example count, the mean label, and the min, max, mean and standard deviation of each statistic."""
    values = [col("statistics")[index] for index in range(len(STATISTICS))]
    aggregates = F.min, F.max, avg, stddev_pop
    agg_exprs = [
        array(*[zeroifnull(aggregate(value)) for value in values])
        for aggregate in aggregates
    ]
    count, prior, *arrays = examples.agg(F.count("*"), avg("label"), *agg_exprs).first()
    return count, prior, *map(np.array, arrays)


def _normal_equations(
    examples: DataFrame, features: FourierMap, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `Z.T @ Z` and `Z.T @ (y - prior)` per partition, then sum them element-wise across the cluster."""
    width = features.width

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width + 1, width + 1))
        for batch in batches:
            for row_slice, block in features.blocks(batch["statistics"]):
                augmented = np.column_stack(
                    [block, batch["label"][row_slice].to_numpy() - prior]
                )
                products += augmented.T @ augmented
        triangle = products[np.triu_indices(width + 1)]
        yield pa.record_batch(
            {"cell": np.arange(len(triangle), dtype=np.int32), "value": triangle}
        )

    cells = (
        examples.mapInArrow(sum_partition, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    products = np.zeros((width + 1, width + 1))
    upper_indices = np.triu_indices(width + 1)
    products[upper_indices] = products.T[upper_indices] = (
        cells.toArrow().sort_by("cell")[1].to_numpy()
    )
    return products[:width, :width], products[:width, width]


ship_module_to_executors(__name__)
