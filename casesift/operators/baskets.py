"""Co-occurrence analysis: the sets of drugs and reactions per report, and the item pairs within them.

An *ordinary* report, of at most `MAX_WIDTH` rows, is aggregated into one row of arrays, which is exploded into pairs
without a join. A *wide* report is never aggregated into one row, and its items are never naively cross joined. Its
pairs are still computed exactly:

* An item in fewer than `min_reports` wide reports can only be part of a frequent pair if an ordinary report also
  contains that pair. So the pairs from ordinary reports are looked up in that item's few wide reports.
* The remaining items are joined in tiles of bounded size, distributed across the cluster.

Items below the minimum support overall are pruned before pairing. The cost of a single very large report is linear in
its row count rather than quadratic.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from casesift.execution import materialize, get_parallelism, repartition_if_small
from casesift.frames import lookup_join, union_all
from casesift.functions.codes import is_suspect
from casesift.functions.numbers import set_digest
from casesift.functions.text import normalize_name
from casesift.operators.ranking import get_top_n_per_group

MAX_WIDTH = 512

# Maximum number of reports or items that this module broadcasts.
BROADCAST_ROWS = 100_000

# Below this support nearly every mention is of a frequent item, so pruning is not worth the extra pass.
MIN_PRUNING_SUPPORT = 4


def extract_items(df: DataFrame, column: str, kind: str) -> DataFrame:
    """Select `report_id` and the normalized `column`, aliased to `kind`. Null and blank names are dropped."""
    return df.filter(trim(column) != "").select(
        "report_id", normalize_name(col(column)).alias(kind)
    )


def extract_drug_items(drugs: DataFrame, suspects_only: bool = False) -> DataFrame:
    """Return `report_id` and `drug` for each drug row with a non-blank name."""
    return extract_items(
        drugs.filter(is_suspect(col("role_cod"))) if suspects_only else drugs,
        "drug_name",
        "drug",
    )


def extract_reaction_items(reactions: DataFrame) -> DataFrame:
    """Return `report_id` and `reaction` for each reaction row with a non-blank name."""
    return extract_items(reactions, "pt", "reaction")


@dataclass(frozen=True)
class Baskets:
    """The distinct items of each report. Results carry the report-level columns in `facts`, starting with `report_id`."""

    facts: list[str]
    ordinary: DataFrame
    wide: DataFrame | None

    @classmethod
    def collect(
        cls,
        items: Mapping[str, DataFrame],
        reports: DataFrame | None = None,
        every_kind: bool = False,
    ) -> "Baskets":
        """Build baskets from `items`, which maps each kind to a DataFrame of `report_id` and a column named after it.

        `reports`, with one row per ID, filters the reports and supplies their report-level columns. If `every_kind`
        is set, reports without at least one item of each kind are dropped.
        """
        items_df = union_all(items.values()).filter(col("report_id").isNotNull())
        sizes = items_df.groupBy("report_id").agg(
            *[F.count(kind).alias(kind) for kind in items]
        )
        width = sum(map(col, items))
        wide_sizes = materialize(sizes.filter(width > MAX_WIDTH))

        def filter_and_enrich(
            df: DataFrame, get_size: Callable[[str], Column]
        ) -> DataFrame:
            if every_kind:
                df = df.filter(reduce(and_, [get_size(kind) > 0 for kind in items]))
            return df if reports is None else df.join(reports, "report_id")

        wide_items = None
        if not wide_sizes.isEmpty():
            wide_reports = filter_and_enrich(wide_sizes, col).drop(*items)
            wide_items = materialize(
                _repartition_distinct(lookup_join(items_df, wide_reports, "report_id"))
            )
            # There may be too many wide reports to broadcast, but the widest would skew a shuffle on report_id.
            widest_reports = broadcast(
                wide_sizes.orderBy(width.desc(), "report_id").limit(BROADCAST_ROWS)
            )
            items_df = items_df.join(widest_reports, "report_id", "left_anti").join(
                wide_sizes, "report_id", "left_anti"
            )
        item_sets = items_df.groupBy("report_id").agg(
            *[sort_array(collect_set(kind)).alias(kind) for kind in items]
        )
        report_cols = ["report_id"] if reports is None else reports.columns
        return cls(
            report_cols, materialize(filter_and_enrich(item_sets, size)), wide_items
        )

    def mentions(self, kind: str) -> DataFrame:
        """Return one row per report and distinct item of the given kind."""
        ordinary_mentions = self.ordinary.select(*self.facts, explode(kind).alias(kind))
        return (
            ordinary_mentions
            if self.wide is None
            else ordinary_mentions.unionByName(self._wide_mentions(kind, kind))
        )

    def sizes(self, *kinds: str) -> DataFrame:
        """Return one row per report, with its distinct item count in a column named after each kind."""
        ordinary_sizes = self.ordinary.select(
            *self.facts, *[size(kind).cast("long").alias(kind) for kind in kinds]
        )
        if self.wide is None:
            return ordinary_sizes
        return ordinary_sizes.unionByName(
            self.wide.groupBy(self.facts).agg(
                *[F.count(kind).alias(kind) for kind in kinds]
            )
        )

    def totals(self, *kinds: str) -> DataFrame:
        """Count `reports` per item, with the item in its kind's column. The row with all kinds null is the grand total."""
        dfs = [self.sizes(*kinds).select("report_id"), *map(self.mentions, kinds)]
        return materialize(
            union_all(dfs).groupBy(*kinds).agg(F.count("*").alias("reports"))
        )

    def pairs(self, kind_a: str, kind_b: str, min_reports: int) -> DataFrame:
        """Return one row per report and item pair `a`, `b` of the two kinds. If the kinds are the same, `a` < `b`.

        Every pair that occurs in at least `min_reports` reports is included. Other pairs may be omitted, but any pair
        that is included has a row for each of its reports.
        """
        frequent_items = {
            kind: self._frequent(kind, min_reports) for kind in {kind_a, kind_b}
        }
        ordinary_pairs = self._ordinary_pairs(kind_a, kind_b, frequent_items)
        if self.wide is None:
            return ordinary_pairs

        left = _filter_by_items(
            self._wide_mentions(kind_a, "a"), "a", frequent_items[kind_a]
        )
        right = _filter_by_items(
            self._wide_mentions(kind_b, "b").select("report_id", "b"),
            "b",
            frequent_items[kind_b],
        )
        wide_pairs = _find_wide_report_pairs(
            ordinary_pairs.select("a", "b"), left, right, min_reports
        )
        if kind_a == kind_b:
            wide_pairs = wide_pairs.filter(col("a") < col("b"))
        return ordinary_pairs.unionByName(wide_pairs.select(ordinary_pairs.columns))

    def top_partners(self, kind_a: str, kind_b: str, count: int) -> DataFrame:
        """For each item `a`, return the top `count` items `b` of another kind by shared `reports`, with their `rank`.

        Ties are broken by `b` in ascending byte order. Items that occur in exactly the same wide reports have the same
        co-occurrences there, so these are counted once for a representative item (the `twin` column). An item outside
        the representative's top `count` can only rank if it also co-occurs with `a` in an ordinary report.
        """
        rank_order = [desc("reports"), "b"]
        counts = _count_reports(self._ordinary_pairs(kind_a, kind_b, {}))
        if self.wide is not None:
            mentions = self._wide_mentions(kind_a, "a")
            right = self._wide_mentions(kind_b, "b").select("report_id", "b")
            representatives = materialize(_find_equivalent_items(mentions))
            left = materialize(
                mentions.join(representatives.filter("a = twin"), "a", "left_semi")
            )
            ordinary_counts = materialize(counts.join(representatives, "a", "left"))

            # A pair found in just one wide report can rank only if its `b` is among that report's `count` smallest.
            smallest_items = materialize(
                get_top_n_per_group(right, ["report_id"], ["b"], count, "place")
            )
            candidate_pairs = (
                left.join(smallest_items, "report_id")
                .select("a", "b")
                .union(ordinary_counts.select("twin", "b").dropna())
            )
            wide_counts = materialize(
                _count_reports(
                    _find_wide_report_pairs(candidate_pairs, left, right, 2)
                ).toDF("twin", "b", "reports")
            )
            overlapping_pairs = ordinary_counts.select("a", "twin", "b").join(
                wide_counts, ["twin", "b"]
            )
            top_wide_pairs = lookup_join(
                representatives,
                get_top_n_per_group(wide_counts, ["twin"], rank_order, count, "place"),
                "twin",
            )
            item_wide_counts = (
                union_all([overlapping_pairs, top_wide_pairs])
                .select("a", "b", "reports")
                .distinct()
            )
            counts = (
                union_all([ordinary_counts, item_wide_counts])
                .groupBy("a", "b")
                .agg(F.sum("reports").alias("reports"))
            )
        return get_top_n_per_group(counts, ["a"], rank_order, count, "rank")

    def _ordinary_pairs(
        self, kind_a: str, kind_b: str, frequent_items: Mapping[str, DataFrame | None]
    ) -> DataFrame:
        exploded_df = repartition_if_small(self.ordinary).select(
            *self.facts, kind_b, posexplode(kind_a).alias("place", "a")
        )
        b_items = (
            F.slice(kind_b, col("place") + 2, size(kind_b))
            if kind_a == kind_b
            else col(kind_b)
        )
        pairs = _filter_by_items(exploded_df, "a", frequent_items.get(kind_a)).select(
            *self.facts, "a", explode(b_items).alias("b")
        )
        return _filter_by_items(pairs, "b", frequent_items.get(kind_b))

    def _frequent(self, kind: str, min_reports: int) -> DataFrame | None:
        """Return items with minimum support, or None if pruning is not worthwhile or there are too many to broadcast."""
        if min_reports < MIN_PRUNING_SUPPORT:
            return None
        items = materialize(
            self.mentions(kind)
            .groupBy(kind)
            .count()
            .filter(col("count") >= min_reports)
            .select(kind)
        )
        return items if items.count() <= BROADCAST_ROWS else None

    def _wide_mentions(self, kind: str, output_col: str) -> DataFrame:
        return self.wide.filter(col(kind).isNotNull()).select(
            *self.facts, col(kind).alias(output_col)
        )


def _filter_by_items(df: DataFrame, column: str, items: DataFrame | None) -> DataFrame:
    if items is None:
        return df
    return df.join(broadcast(items.toDF(column)), column, "left_semi").select(
        df.columns
    )


def _repartition_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate with a shuffle on the whole row, even if a join has already partitioned the data by report."""
    return df.select(struct(*df.columns).alias("row")).distinct().select("row.*")


def _count_reports(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("reports"))


def _find_equivalent_items(mentions: DataFrame) -> DataFrame:
    """Map each item `a` to its representative (`twin`): the smallest item that occurs in exactly the same reports."""
    digests = materialize(
        mentions.groupBy("a").agg(set_digest(col("report_id")).alias("reports"))
    )
    return lookup_join(
        digests, digests.groupBy("reports").agg(F.min("a").alias("twin")), "reports"
    ).drop("reports")


def _find_wide_report_pairs(
    candidate_pairs: DataFrame, left: DataFrame, right: DataFrame, min_reports: int
) -> DataFrame:
    """Find the wide reports for each candidate pair, and for any pair whose items each occur in at least `min_reports`."""
    left = _mark_rare(left, "a", min_reports)
    right = _mark_rare(right, "b", min_reports)
    return union_all(
        [
            _lookup_rare_pairs(candidate_pairs, left, right),
            _tiled_pairs(_filter_common(left), _filter_common(right)),
        ]
    )


def _mark_rare(mentions: DataFrame, item_col: str, min_reports: int) -> DataFrame:
    rare_flags = mentions.groupBy(item_col).agg(
        (F.count("*") < min_reports).alias("rare")
    )
    return materialize(lookup_join(mentions, rare_flags, item_col))


def _filter_rare(mentions: DataFrame) -> DataFrame:
    return mentions.filter(col("rare")).drop("rare")


def _filter_common(mentions: DataFrame) -> DataFrame:
    return mentions.filter(~col("rare")).drop("rare")


def _lookup_rare_pairs(
    candidate_pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Find the wide reports for candidate pairs that include a rare item, joining on that item first to limit fan-out."""
    filtered_pairs = lookup_join(
        candidate_pairs.distinct(), left.select("a").distinct(), "a", "left_semi"
    )
    filtered_pairs = materialize(
        lookup_join(filtered_pairs, right.select("b").distinct(), "b", "left_semi")
    )
    rare_left_pairs = filtered_pairs.join(_filter_rare(left), "a").join(
        right, ["report_id", "b"], "left_semi"
    )
    rare_right_pairs = filtered_pairs.join(_filter_rare(right), "b").join(
        _filter_common(left), ["report_id", "a"]
    )
    return rare_left_pairs.unionByName(rare_right_pairs)


def _tiled_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join the items within each report, using a grid of tiles with about `MAX_WIDTH` items per side."""
    all_mentions = union_all([left.select("report_id", "a"), right])
    tile_counts = [
        ceil(F.count(item_col) / MAX_WIDTH).alias(f"{item_col}_tiles")
        for item_col in "ab"
    ]
    grid_sizes = materialize(
        all_mentions.groupBy("report_id")
        .agg(*tile_counts)
        .filter(col("a_tiles") * col("b_tiles") > 0)
    )
    join_keys = ["report_id", "a_tile", "b_tile"]

    def assign_tiles(mentions: DataFrame, item_col: str, other_col: str) -> DataFrame:
        item_tile = pmod(xxhash64(item_col), col(f"{item_col}_tiles"))
        other_tiles = explode(
            sequence(lit(0).cast("long"), col(f"{other_col}_tiles") - 1)
        )
        tiled_df = mentions.join(grid_sizes, "report_id").select(
            *mentions.columns,
            item_tile.alias(f"{item_col}_tile"),
            other_tiles.alias(f"{other_col}_tile"),
        )
        # Use an explicit partition count because the input is small but each row is expensive to process.
        return tiled_df.repartition(get_parallelism(mentions.sparkSession), *join_keys)

    return assign_tiles(left, "a", "b").join(
        assign_tiles(right, "b", "a").hint("merge"), join_keys
    )
