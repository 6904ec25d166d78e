"""Score calibration by exact isotonic regression, applied as a step function.

MLlib's `IsotonicRegression` runs its final pass on one machine and interpolates between scores. Here the pool adjacent
violators algorithm runs over progressively fewer range partitions, using integer arithmetic. The pools in a partition
have distinct positive rates, so `n` rows produce at most about `n^(2/3)` pools, and usually about `n^(1/3)`.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from casesift.execution import materialize, get_parallelism
from casesift.frames import lookup_join
from casesift.tasks import ship_module_to_executors

POOL_SCHEMA = "from_score double, until_score double, reports long, positives long"
RANGES_PER_MERGE = 32
LOOKUP_BUCKETS = 2000


def fit_calibration(labelled_df: DataFrame) -> DataFrame:
    """Fit the non-decreasing step function of `score` that minimizes the squared error against `label`.

    Each output row is a step that maps scores in [`from_score`, `until_score`) to a `probability`.
    """
    pools = labelled_df.groupBy(col("score").alias("from_score")).agg(
        count("*").alias("reports"), F.sum("label").alias("positives")
    )
    num_partitions = get_parallelism(labelled_df.sparkSession) * RANGES_PER_MERGE
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / RANGES_PER_MERGE)
        sorted_pools = (
            materialize(pools)
            .repartitionByRange(num_partitions, "from_score")
            .sortWithinPartitions("from_score")
        )
        pools = sorted_pools.mapInArrow(_pool_violators, POOL_SCHEMA)
    return pools.withColumn("probability", col("positives") / col("reports"))


def apply_calibration(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the `probability` for each `score`, or null if `steps` is empty. Scores below all steps use the first step."""
    quantiles = [i / LOOKUP_BUCKETS for i in range(LOOKUP_BUCKETS + 1)]
    edges = sorted(
        set(steps.approxQuantile("from_score", quantiles, 0.1 / LOOKUP_BUCKETS))
    )
    if not edges:
        return df.withColumn("probability", lit(None).cast("double"))
    # Bucket edges align with step boundaries, so each step is in one bucket and each row joins to only a few steps.
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="_at", outputCol="_bucket"
    )
    lookup_df = bucketizer.transform(
        steps.selectExpr(
            "from_score AS _at", "from_score", "until_score", "probability"
        )
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_at", greatest("score", lit(edges[0])))
    )
    joined_df = lookup_join(bucketed_df, lookup_df.drop("_at"), "_bucket")
    return joined_df.filter("from_score <= _at AND _at < until_score").select(
        *df.columns, "probability"
    )


def _pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pools = []
    for batch in batches:
        columns = batch.to_pydict()
        for score, reports, positives in zip(
            columns["from_score"], columns["reports"], columns["positives"]
        ):
            while pools and pools[-1][2] * reports >= positives * pools[-1][1]:
                score, prev_reports, prev_positives = pools.pop()
                reports = reports + prev_reports
                positives = positives + prev_positives
            pools.append((score, reports, positives))
    if pools:
        scores, reports, positives = zip(*pools)
        upper_bounds = [*scores[1:], math.inf]
        yield pa.record_batch(
            {
                "from_score": scores,
                "until_score": upper_bounds,
                "reports": reports,
                "positives": positives,
            }
        )


ship_module_to_executors(__name__)
