"""Filtering documents by id, using a broadcast join to avoid shuffling text when the id list is small enough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, inline, lit, struct

from casesift.execution import materialize

# Broadcast threshold, in bytes of column values. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: int | Column
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its total `row_bytes` is at most `BROADCAST_BYTES`."""
    total_bytes = (
        materialized_df.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    )
    return (
        broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return _join_on_doc_id(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is null or not in `ids`."""
    return _join_on_doc_id(documents, ids, "left_anti")


def distinct_by_id(df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of `doc_id` and `columns`, partitioned so that a join on the id needs no second shuffle."""
    return df.groupBy("doc_id").agg(inline(collect_set(struct(*columns))))


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    id_lookup = broadcast_if_small(materialize(ids.select("doc_id")), row_bytes=8)
    return documents.join(id_lookup, documents["doc_id"] == id_lookup["doc_id"], how)
