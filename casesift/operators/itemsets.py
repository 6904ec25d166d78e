"""Mine frequent itemsets of any size, with exact total and severe report counts.

MLlib's FP-growth tracks only one count per itemset, and a frequent itemset's severe count may be below minimum support.
Itemsets are therefore grown here one item at a time, each within its projected database: the *tails* (suffixes) of the
baskets that contain it, pruned to the items known to be frequent extensions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    posexplode,
    size,
    sort_array,
)

from casesift.execution import materialize
from casesift.frames import lookup_join, union_all
from casesift.operators.baskets import Baskets

COUNT_COLUMNS = ("report_count", "severe_count")


def mine_frequent_itemsets(baskets: Baskets, kind: str, min_reports: int) -> DataFrame:
    """Return every sorted set of two or more `items` that occurs in at least `min_reports` baskets.

    The baskets must include a `severe_outcome` column. No full basket is collected into one row: a tail holds only
    items that form a frequent pair with the first item of its prefix.
    """
    pairs = baskets.pairs(kind, kind, min_reports)
    counts = pairs.groupBy("a", "b").agg(*_count_aggregates())
    itemsets = _frequent(
        counts.select(array("a", "b").alias("items"), *COUNT_COLUMNS), min_reports
    )
    levels = [itemsets]
    projected = _build_initial_projection(pairs, itemsets)
    while not itemsets.isEmpty():
        projected = materialize(_extend_prefixes(_prune_tails(projected, itemsets)))
        candidates = projected.select(
            "prefix", explode("tail").alias("item"), *COUNT_COLUMNS
        )
        counts = _sum_counts(candidates, "prefix", "item")
        itemsets = _frequent(
            counts.select(
                array_append("prefix", col("item")).alias("items"), *COUNT_COLUMNS
            ),
            min_reports,
        )
        levels.append(itemsets)
    return union_all(levels)


def _build_initial_projection(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Build each item's projected database, grouping by basket and item so that a large basket spans many tasks."""
    frequent_pairs = itemsets.select(
        col("items")[0].alias("a"), col("items")[1].alias("b")
    )
    grouped_pairs = pairs.join(frequent_pairs, ["a", "b"], "left_semi").groupBy(
        "report_id", "severe_outcome", "a"
    )
    tails = grouped_pairs.agg(sort_array(collect_list("b")).alias("tail")).filter(
        size("tail") > 1
    )
    return tails.groupBy(array("a").alias("prefix"), "tail").agg(*_count_aggregates())


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last; the items after it become the new tail."""
    exploded = projected.select("*", posexplode("tail").alias("place", "item"))
    exploded = exploded.filter(col("place") + 1 < size("tail"))
    prefix = array_append("prefix", col("item"))
    tail = F.slice("tail", col("place") + 2, size("tail"))
    return _sum_counts(
        exploded.select(prefix.alias("prefix"), tail.alias("tail"), *COUNT_COLUMNS),
        "prefix",
        "tail",
    )


def _prune_tails(projected: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep only the tail items that extend their prefix to one of the frequent `itemsets`."""
    prefix = F.slice("items", 1, size("items") - 1).alias("prefix")
    extensions = itemsets.groupBy(prefix).agg(
        collect_list(element_at("items", -1)).alias("extensions")
    )
    pruned = lookup_join(projected, extensions.filter(size("extensions") > 1), "prefix")
    return pruned.select(
        "prefix",
        sort_array(array_intersect("extensions", "tail")).alias("tail"),
        *COUNT_COLUMNS
    )


def _count_aggregates() -> list[Column]:
    return [
        count("*").alias("report_count"),
        F.sum("severe_outcome").alias("severe_count"),
    ]


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])


def _frequent(counts: DataFrame, min_reports: int) -> DataFrame:
    return materialize(counts.filter(col("report_count") >= min_reports))
