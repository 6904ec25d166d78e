"""Cluster names at edit distance 1 without pairwise comparison.

Two names differ by one substitution iff deleting the same position from both gives the same string, and by one
insertion iff a deletion from one gives the other. Each name emits its deletion variants, which a shuffle then groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    right,
    sequence,
    sha2,
    shiftright,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from casesift.execution import materialize, get_parallelism
from casesift.frames import lookup_join
from casesift.operators.components import connected_components

# Generating deletion variants is quadratic in name length, so names longer than this are prefiltered.
LONG_NAME_THRESHOLD = 64
DIGEST_BYTES = 32


def cluster_spellings(
    name_counts: DataFrame, name_col: str, min_length: int
) -> DataFrame:
    """Add `preferred_name` and `group_size` to distinct names with their `row_count`.

    A group is a connected component of names with at least `min_length` characters, linked by single edits. Its
    preferred name is the most frequent spelling, with ties going to the first in byte order.
    """
    # Node ids only need to be unique; materializing keeps them from changing on recomputation.
    names = materialize(name_counts.withColumn("node", monotonically_increasing_id()))
    edges = find_single_edit_edges(
        names.filter(F.length(name_col) >= min_length).select(
            "node", col(name_col).alias("name")
        )
    )
    members = names.join(connected_components(edges), "node", "left")
    most_frequent = min_by(name_col, struct(-col("row_count"), name_col)).alias(
        "preferred"
    )
    groups = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(most_frequent, count("*").alias("size"))
    )
    # Give each isolated name its own component; a shared null join key would skew them all into one task.
    members = members.withColumn("component", coalesce("component", "node"))
    return lookup_join(members, groups, "component", "left").select(
        *name_counts.columns,
        coalesce("preferred", name_col).alias("preferred_name"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between the `node` ids of distinct `name`s at edit distance 1.

    Names that differ at the same position are linked to their smallest node id rather than to each other, which
    gives the same components with a linear number of edges. Each window partition holds at most one name per
    position and character, regardless of how many rows use those names.
    """
    name, position = col("name"), col("place")
    candidates = _filter_candidate_names(names).repartition(
        get_parallelism(names.sparkSession), "node"
    )
    # Position 0 represents the full name, with nothing deleted.
    positions = candidates.select(
        "*", explode(sequence(lit(0), F.length(name))).alias("place")
    )
    variant = concat(left(name, position - 1), substr(name, position + 1))
    variants = positions.select("node", "place", _fingerprint(variant).alias("rest"))

    variant_window = Window.partitionBy("rest")
    substitution_match = F.min("node").over(Window.partitionBy("rest", "place"))
    deletion_match = F.min(when(position == 0, col("node"))).over(variant_window)
    neighbours = variants.withColumn("shortened", deletion_match).withColumn(
        "replaced", substitution_match
    )
    edges = neighbours.select(
        col("node").alias("a"), explode(array("shortened", "replaced")).alias("b")
    )
    return edges.filter(col("a") != col("b"))


def _filter_candidate_names(names: DataFrame) -> DataFrame:
    """Drop long names that cannot be one edit away from another name.

    A single edit leaves the first or last half of the shorter name intact, so the halves serve as blocking keys. A
    long name that shares no key with another name, as either the shorter or the longer of the pair, has no neighbour.
    """
    name, length = col("name"), F.length("name")
    blocking_keys = [
        xxhash64(
            lit(substring_fn.__name__),
            shorter_length,
            substring_fn(name, shiftright(shorter_length, 1)),
        )
        for shorter_length in (length, length - 1)
        for substring_fn in (left, right)
    ]
    keyed = names.filter(length >= LONG_NAME_THRESHOLD).select(
        "node", explode(array(*blocking_keys)).alias("half")
    )
    shared_keys = keyed.groupBy("half").count().filter(col("count") > 1)
    candidates = lookup_join(keyed, shared_keys, "half", "left_semi")
    long_names = names.filter(length > LONG_NAME_THRESHOLD).join(
        candidates, "node", "left_semi"
    )
    return names.filter(length <= LONG_NAME_THRESHOLD).unionByName(long_names)


def _fingerprint(text: Column) -> Column:
    """Return the bytes of a short string or the SHA-256 digest of a longer one, to keep shuffle keys small."""
    raw_bytes = text.cast("binary")
    return when(F.length(raw_bytes) < DIGEST_BYTES, raw_bytes).otherwise(
        unhex(sha2(raw_bytes, 256))
    )
