"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

1. Build a profile for each document and deduplicate identical shingle sets to one representative.
2. Put representatives that share a rare shingle in a candidate group, keyed by the smallest id with that shingle.
   Similar documents always share a group. Near-duplicates share dozens of such shingles, but only a few groups.
3. Partition candidate groups into tiles of bounded size. Within each tile, an R-tree over the count vectors bounds
   the overlaps, and the remaining candidate pairs are verified against the full sets.

Text is split into words on ASCII whitespace, with A to Z case-folded. A text shorter than the shingle width yields
one shingle; a null or blank text yields none and matches nothing. Shingles are compared by 54-bit hash and length.
Rows with a null `doc_id` are dropped, rows with the same `doc_id` count as one document with multiple texts, and
other columns are ignored. Empty input produces empty output.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from casesift.execution import materialize, new_scratch_path, temporary_intermediates
from casesift.frames import lookup_join, unpivot_records
from casesift.llm.selection import broadcast_if_small, distinct_by_id, exclude_ids
from casesift.llm.set_profiles import build_set_profiles
from casesift.llm.shingles import LEVEL_SHIFT
from casesift.llm.tiles import find_spanning_edges, find_similar_pairs
from casesift.operators.components import connected_components, relabel
from casesift.sources.tables import write_table

# Target number of shingles per candidate group slice. Each document adds a fixed overhead of `DOCUMENT_WEIGHT`.
SLICE_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 1_000
# Slices used only to connect near-duplicates are smaller, and cheaper per document, by this factor.
CONNECTING_CUTS = 10


class JaccardJoin:
    """Self-join of documents whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`."""

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        slice_weight: int = SLICE_WEIGHT,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._slice_weight = slice_weight
        self._texts = documents.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        self._profiles = materialize(
            build_set_profiles(self._texts, width, self._threshold)
        )
        self._copies = materialize(_copies(self._profiles))

        duplicates = broadcast_if_small(self._copies, row_bytes=32)
        distinct_sets = self._profiles.join(
            duplicates, ["doc_id", "digest"], "left_anti"
        )
        vectors = distinct_by_id(distinct_sets, "size", "counts")
        points = materialize(
            _build_candidate_groups(distinct_sets).join(vectors, "doc_id")
        )
        slice_counts = points.groupBy("leader").agg(
            self._slices_for(lit(True)).alias("slices")
        )
        self._large = materialize(slice_counts.filter("slices > 1"))
        self._points = points.withColumn("label", col("doc_id"))

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        Large candidate groups are first hash-partitioned into slices with two different seeds, which connects big
        near-duplicate clusters in linear time. Only points outside a group's largest component are then compared
        against all of its slices.
        """
        fine_slice_counts = self._large.withColumn(
            "slices", col("slices") * CONNECTING_CUTS
        )
        points = self._points.join(fine_slice_counts, "leader", "left").fillna(
            1, ["slices"]
        )
        seeds = explode(sequence(lit(0), least(col("slices") - 1, lit(1))))
        tiles = points.withColumn("tile_row", seeds).withColumn(
            "tile_column", _slice(col("slices"), col("tile_row"))
        )
        duplicate_edges = self._copies.select(
            col("representative").alias("a"), col("doc_id").alias("b")
        )
        component_mappings = [
            connected_components(self._merge(tiles).union(duplicate_edges))
        ]
        if not self._large.isEmpty():
            component_mappings.append(
                connected_components(
                    self._merge(self._across_slices(component_mappings[0]))
                )
            )

        result = self._profiles.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        for mapping in component_mappings:
            result = relabel(result, "component_id", mapping)
        return result

    def membership(self) -> DataFrame:
        """Return each row's `doc_id` and `representative`, the smallest id with the same shingle set."""
        joined = self._profiles.join(self._copies, ["doc_id", "digest"], "left")
        return joined.select(
            "doc_id", coalesce("representative", "doc_id").alias("representative")
        )

    def links(self) -> DataFrame:
        """Return all matching representative pairs `a` < `b` with their `similarity`. Quadratic for near-duplicates."""
        small_groups = self._points.join(self._large, "leader", "left_anti")
        small_group_tiles = small_groups.withColumns(
            dict.fromkeys(["tile_row", "tile_column"], lit(0).cast("long"))
        )
        tiles = small_group_tiles.unionByName(
            self._across_slices(), allowMissingColumns=True
        )
        pairs = find_similar_pairs(tiles, self._texts, self._width, self._threshold)
        return pairs.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other documents it matches.

        Exact duplicates are counted without enumerating their pairs: an edge between two representatives covers all
        members of both. An id with several distinct texts is counted once under each of its representatives.
        """
        members = materialize(self.membership())
        member_counts = materialize(
            members.distinct().groupBy(col("representative").alias("other")).count()
        )
        directions = [
            {"representative": col(src), "other": col(dst)} for src, dst in ("ab", "ba")
        ]
        edges = (
            materialize(self.links())
            .select(unpivot_records(*directions))
            .join(member_counts, "other")
        )
        match_counts = edges.select("representative", "count").union(
            member_counts.select("other", col("count") - 1)
        )
        totals = match_counts.groupBy("representative").agg(
            F.sum("count").alias("n_links")
        )
        return lookup_join(members, totals, "representative").select(
            "doc_id", "n_links"
        )

    def _merge(self, tiles: DataFrame) -> DataFrame:
        return find_spanning_edges(tiles, self._texts, self._width, self._threshold)

    def _across_slices(self, component_mapping: DataFrame | None = None) -> DataFrame:
        """Build tiles covering all pairs in each large candidate group, except pairs within its largest component."""
        points = self._points.join(self._large, "leader", "left_semi")
        points = materialize(
            points
            if component_mapping is None
            else relabel(points, "label", component_mapping)
        )
        component_sizes = points.groupBy("leader", "label").count()
        core_labels = component_sizes.groupBy("leader").agg(
            F.max(struct("count", "label"))["label"].alias("core")
        )
        points = lookup_join(points, core_labels, "leader")
        is_outer = col("label") != col("core")
        slice_counts = points.groupBy("leader").agg(
            self._slices_for(is_outer).alias("outer_slices"),
            self._slices_for(~is_outer).alias("core_slices"),
        )

        n_outer, n_core, own_slice, other_slice = map(
            col, ("outer_slices", "core_slices", "own", "other")
        )
        sliced = lookup_join(
            points, slice_counts.filter(n_outer > 0), "leader"
        ).withColumn(
            "own", when(is_outer, _slice(n_outer)).otherwise(n_outer + _slice(n_core))
        )
        other_slice_ids = explode(
            sequence(lit(0), when(is_outer, n_outer + n_core).otherwise(n_outer) - 1)
        )
        paired = sliced.withColumn("other", other_slice_ids).filter(
            own_slice != other_slice
        )
        return paired.withColumns(
            {
                "tile_row": least(own_slice, other_slice),
                "tile_column": greatest(own_slice, other_slice),
            }
        )

    def _slices_for(self, condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("size") + DOCUMENT_WEIGHT)) / self._slice_weight
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the rows with the smallest id in each near-duplicate cluster, unchanged. Null ids are also kept."""
    spark = documents.sparkSession
    with temporary_intermediates(spark):
        duplicates = (
            JaccardJoin(documents, width, threshold)
            .components()
            .filter("doc_id != component_id")
        )
        ids_to_drop = write_table(
            duplicates, new_scratch_path(spark, "near-duplicates"), "dropped"
        )
    return exclude_ids(documents, ids_to_drop)


def _copies(profiles: DataFrame) -> DataFrame:
    """Map each exact duplicate to its `representative`, the smallest id with the same shingle set."""
    digests = profiles.filter("size > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.max("doc_id").alias("last")
    )
    duplicate_groups = groups.filter("representative < last").drop("last")
    return (
        lookup_join(digests, duplicate_groups, "digest")
        .filter("doc_id != representative")
        .distinct()
    )


def _build_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Group documents that share a prefix shingle. Return `doc_id` and `leader`, the smallest id with that shingle."""
    postings = profiles.select("doc_id", explode("prefix").alias("key"))
    # One shuffle drops the rare keys that occur only once, the vast majority. Common keys are salted to avoid skew.
    is_common = col("key") >= 1 << LEVEL_SHIFT
    salted_key = when(is_common, xxhash64("key", "doc_id")).otherwise(col("key"))
    counted_postings = postings.withColumn(
        "holders", count("*").over(Window.partitionBy(salted_key))
    )
    shared_postings = materialize(
        counted_postings.filter(is_common | (col("holders") > 1)).drop("holders")
    )

    id_ranges = shared_postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = id_ranges.filter("leader < last").drop("last")
    return (
        lookup_join(shared_postings, leaders, "key")
        .select("leader", "doc_id")
        .distinct()
    )


def _slice(n_slices: Column, *seeds: Column) -> Column:
    return pmod(xxhash64("doc_id", *seeds), n_slices)
