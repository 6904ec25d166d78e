"""Tests for the join strategy used to upsert incoming reports into stored tables."""

import pytest
from pyspark.sql.functions import col

from casesift.execution import materialize
from casesift.operators.merge import upsert_tables


@pytest.mark.parametrize(("id_count", "is_broadcast"), [(100, True), (150_000, False)])
def test_incoming_ids_are_broadcast_based_on_row_count_not_compressed_size(
    spark, capsys, id_count, is_broadcast
):
    def make_tables(start, end):
        return {
            "reports": materialize(
                spark.range(start, end).select(
                    col("id").cast("string").alias("report_id")
                )
            )
        }

    merged = upsert_tables(make_tables(-10, 10), make_tables(0, id_count))["reports"]
    assert merged.toArrow().num_rows == id_count + 10
    merged.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
