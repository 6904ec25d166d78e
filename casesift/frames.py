"""Generic DataFrame helpers with no case report logic."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from casesift.execution import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with `union_all`, prepending a `tag_col` column that identifies each row's source."""
    return union_all(df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs.items())


def count_rows_by(key: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per key in a single shuffle, returning one count column per DataFrame."""
    tagged_df = union_with_tag(
        {name: df.select(key) for name, df in dfs.items()}, "frame"
    )
    return tagged_df.groupBy(key).agg(
        *[count_if(col("frame") == name).alias(name) for name in dfs]
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to a computed lookup table with one row per key.

    AQE skew join handling applies only when both sides come directly from a shuffle, which is not the case after an
    aggregation on the join key. Materializing the lookup restores that, and also lets Spark broadcast it if its
    actual size is small enough.
    """
    return df.join(materialize(lookup_df), on, how)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown copies a regular column's expression into every filter on it. Using a generator prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def unpivot_records(*records: Mapping[str, Column]) -> Column:
    """Return a generator column that unpivots a wide row into one row per record, e.g. to report aggregates."""
    structs = [
        struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
