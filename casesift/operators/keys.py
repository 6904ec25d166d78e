"""Primary and foreign key checks. Parquet does not enforce key constraints, so jobs validate them before writing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from casesift.errors import IntegrityError


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row per null or duplicate key, with its `row_count` and `version_count` (number of distinct rows)."""
    versions = df.groupBy(*df.columns).count()
    key_counts = versions.groupBy(key).agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )
    is_null = col(key).isNull()
    violation = when(is_null, "null").otherwise("repeated")
    return key_counts.filter(is_null | (col("row_count") > 1)).select(
        violation.alias("violation"), "*"
    )


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise `IntegrityError` unless the key is unique and non-null."""
    violations = df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1))
    if examples := violations.take(5):
        raise IntegrityError(
            f"{key} is null or repeated, for example: {[row[key] for row in examples]}"
        )


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return non-null child keys that have no parent, with their `row_count`. Pre-aggregating avoids hot-key skew."""
    key_counts = (
        children.filter(col(key).isNotNull())
        .groupBy(*by, key)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(parents.select(key).distinct(), key, "left_anti").select(
        key_counts.columns
    )
