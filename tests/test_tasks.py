"""Tests for applying Python functions to Spark rows."""

from casesift.tasks import flat_map
from tests.support import assert_rows_equal


def test_flat_map_limits_output_batch_size(spark):
    class SingleBatchDataFrame:
        def mapInArrow(self, func, schema):
            return list(func(spark.range(1).toArrow().to_batches()))

    def generate_rows(_):
        return ((number, bytes(100_000)) for number in range(200))

    assert (
        max(
            batch.nbytes
            for batch in flat_map(
                SingleBatchDataFrame(), generate_rows, "number int, content binary"
            )
        )
        < 4 << 20
    )
    result = flat_map(
        spark.range(1, numPartitions=1), generate_rows, "number int, content binary"
    )
    assert_rows_equal(
        result.selectExpr("number", "length(content)"),
        [(number, 100_000) for number in range(200)],
    )
