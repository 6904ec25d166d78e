"""Upsert new and revised reports into the stored tables and the tables derived from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from casesift.operators.flatten import filter_valid_ids

# Each broadcast id uses about 100 bytes of memory for each of the five tables.
MAX_BROADCAST_IDS = 100_000


def from_latest_delivery(*columns: Column | str) -> Column:
    """Aggregate to a struct of `columns` from the latest delivery, breaking ties by highest `delivery_id`."""
    return max_by(struct(*columns), struct("arrived_at", "delivery_id"))


def get_latest_by_key(key: str, deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per key. Partial aggregation avoids skew from frequently resent reports."""
    return (
        deliveries.groupBy(key)
        .agg(from_latest_delivery(*deliveries.columns).alias("latest"))
        .select("latest.*")
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each valid report id."""
    return get_latest_by_key("safetyreportid", filter_valid_ids(feed))


def upsert_tables(
    stored: Mapping[str, DataFrame], incoming: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Upsert incoming reports, replacing all stored rows with the same report id. The operation is idempotent.

    Read `incoming` from a materialized table, so that Spark can broadcast a small set of ids without shuffling the
    stored tables, and otherwise split skewed keys. The ids are counted explicitly because Spark estimates their
    size as a fraction of the compressed table, which makes even millions of ids look small enough to broadcast.
    """
    incoming_ids = incoming["reports"].select("report_id")
    if incoming_ids.count() > MAX_BROADCAST_IDS:
        incoming_ids = incoming_ids.hint("merge")
    return {
        name: df.join(incoming_ids, "report_id", "left_anti").unionByName(
            incoming[name]
        )
        for name, df in stored.items()
    }


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Diff two table versions, returning each row's `change` type and new values (old values if 'removed').

    Both versions must have one row per `report_id`. Only `affected_ids` can differ, so other rows are not compared.
    """
    value_columns = [name for name in new_df.columns if name != "report_id"]
    before, after = (
        df.join(affected_ids, "report_id", "left_semi").select(
            "report_id", struct(*value_columns).alias(version)
        )
        for df, version in ((old_df, "old"), (new_df, "new"))
    )
    change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
        .otherwise("unchanged")
    )
    compared = before.join(after, "report_id", "full").withColumns(
        {"change": change, "row": coalesce("new", "old")}
    )
    unaffected = new_df.join(affected_ids, "report_id", "left_anti").withColumn(
        "change", lit("unchanged")
    )
    return compared.select("report_id", "change", "row.*").unionByName(unaffected)
