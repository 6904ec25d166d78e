"""Detect duplicate reports of the same case filed under different report ids.

Two reports match if they have the same sex and country, a similar age and date, and share most of their drugs and
reactions. Blocking on demographics alone would be quadratic in the block size, and a bulk filing can make a block huge.
Prefix filtering avoids this: each report is indexed by *signatures* built from its rarest items, chosen so that any two
matching reports share one, and only reports with a common signature are compared.

The items of a regular report are dictionary-encoded, shuffled once and collected into a single row. An oversized report
is never collected into a row; it is compared with item-level joins.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    lpad,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from casesift.execution import materialize
from casesift.frames import lookup_join, union_with_tag
from casesift.functions.codes import has_valid_demographics
from casesift.functions.numbers import ceil_div, floor_div, set_digest
from casesift.operators.components import connected_components
from casesift.operators.ranking import with_running_totals, get_top_n

MAX_AGE_GAP, MAX_DAY_GAP = 1, 30
MIN_SHARED_ITEMS = 4
MIN_OVERLAP_RATIO = Fraction(2, 3)

# Reports with up to this many items get (drug, reaction) pair signatures. Larger ones would generate too many pairs.
PAIRED_ITEMS = 30

# Reports with more items than this are treated as oversized.
GATHERED_ITEMS = 1000

# The most frequent names are encoded with this many base-36 digits.
CODE_DIGITS = 3

# Width of the age and date buckets as a multiple of the maximum gap, chosen so that few reports span two buckets.
CELL_GAPS = 4

PATIENT_COLUMNS = ["patient_sex", "reporter_country"]
ITEM_LIST_COLUMNS = {True: "drugs", False: "terms"}


def group_duplicate_reports(
    reports: DataFrame, items: DataFrame, on: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Return `report_id`, `case_id` and `group_size` for every report that matches another. No match is missed.

    `reports` has one row per id with `patient_sex`, `patient_age`, `reporter_country` and `receive_date`; `items` has
    `report_id`, `is_drug` and `name`. `on` lists the join keys between the two: the id and any additional columns.
    The `case_id` is the id of the group's earliest report, with ties broken by the smallest id.
    """
    on = list(on)
    matchable = _prepare_matchable_reports(reports, on)
    items = _encode_items(items.select(*on, "is_drug", "name").dropna())
    maybe_oversized = _find_oversized_reports(items, on)
    deduped_items = materialize(items.join(maybe_oversized, on, "left_semi").distinct())
    oversized = _find_oversized_reports(deduped_items, on)
    regular_items = items.join(maybe_oversized, on, "left_anti").union(
        deduped_items.join(oversized, on, "left_anti")
    )
    regular_reports = materialize(
        matchable.join(_collect_report_items(regular_items, on).hint("merge"), on)
    )

    links = _link_regular_reports(regular_reports)
    if not oversized.isEmpty():
        large = regular_reports.filter(_can_match_more_than(GATHERED_ITEMS))
        exploded = {
            is_drug: large.select(*on, explode(name).alias("name"))
            for is_drug, name in ITEM_LIST_COLUMNS.items()
        }
        oversized_items = deduped_items.join(oversized, on, "left_semi").join(
            matchable.hint("merge"), on, "left_semi"
        )
        links = links.union(
            _link_oversized_reports(
                matchable,
                oversized_items.unionByName(union_with_tag(exploded, "is_drug")),
            )
        )

    members = connected_components(links)
    with_group_size = lookup_join(
        members,
        members.groupBy("component").agg(count("*").alias("group_size")),
        "component",
    )
    return with_group_size.select(
        "node.report_id", col("component.report_id").alias("case_id"), "group_size"
    )


def _prepare_matchable_reports(reports: DataFrame, on: list[str]) -> DataFrame:
    """Return reports with valid demographics and a known country and date, with integer `age` and `day` columns."""
    valid_reports = reports.filter(
        has_valid_demographics(col("patient_sex"), col("patient_age"))
    )
    age = floor("patient_age").alias("age")
    day = unix_date("receive_date").alias("day")
    return valid_reports.select(*on, *PATIENT_COLUMNS, age, day).dropna()


def _encode_items(items: DataFrame) -> DataFrame:
    """Dictionary-encode item names one-to-one, so that frequent names are short and rarer ones sort after them."""
    item_counts = items.groupBy("is_drug", "name").count()
    top_items = get_top_n(
        item_counts, [desc("count"), "is_drug", "name"], 36**CODE_DIGITS - 1, "rank"
    )
    code = lpad(conv(col("rank").cast("string"), 10, 36), CODE_DIGITS, "0")
    codes = materialize(top_items.select("is_drug", "name", code.alias("code")))
    with_codes = items.join(broadcast(codes), ["is_drug", "name"], "left")
    return with_codes.withColumn(
        "name", coalesce("code", concat(lit("~"), "name"))
    ).select(items.columns)


def _find_oversized_reports(items: DataFrame, on: list[str]) -> DataFrame:
    return materialize(
        items.groupBy(on).count().filter(col("count") > GATHERED_ITEMS).select(on)
    )


def _collect_report_items(items: DataFrame, on: list[str]) -> DataFrame:
    """Collect each report's `drugs` and `terms` (rarest first) and total `size`. Drop reports that cannot match."""

    def collect_names(is_drug: bool) -> Column:
        return sort_array(
            collect_set(when(col("is_drug") == is_drug, col("name"))), asc=False
        )

    item_lists = items.groupBy(on).agg(
        *[
            collect_names(is_drug).alias(name)
            for is_drug, name in ITEM_LIST_COLUMNS.items()
        ]
    )
    drug_count = F.size("drugs")
    term_count = F.size("terms")
    has_enough_items = (
        (drug_count > 0)
        & (term_count > 0)
        & (drug_count + term_count >= MIN_SHARED_ITEMS)
    )
    return item_lists.filter(has_enough_items).withColumn(
        "size", drug_count + term_count
    )


def _link_regular_reports(reports: DataFrame) -> DataFrame:
    """Find matching pairs among reports whose items have been collected into arrays.

    With drugs and reactions each sorted rarest first, all items before the first shared drug and the first shared
    reaction are missing from the other report, so the indexes of those two sum to at most `_max_missing_items()`.
    """
    deduped, exact_links = _split_exact_duplicates(reports, ["drugs", "terms"])
    mask = expr(
        "aggregate(concat(drugs, terms), 0L, (bits, name) -> bits | shiftleft(1L, pmod(hash(name), 64)))"
    )
    prefix_drugs = posexplode(
        F.slice("drugs", 1, _max_missing_items().cast("int") + 1)
    ).alias("place", "name")
    prefix_terms = F.slice(
        "terms", 1, (_max_missing_items() - col("place")).cast("int") + 1
    )
    pair_terms = when(col("size") <= PAIRED_ITEMS, prefix_terms).otherwise(array())
    drug_only_marker = when(
        _can_match_more_than(PAIRED_ITEMS), array(lit(""))
    ).otherwise(array())
    prefixes = deduped.withColumn("mask", mask).select("*", prefix_drugs)
    pairs = _generate_candidate_pairs(
        prefixes.withColumn("term", explode(concat(pair_terms, drug_only_marker))),
        deduped,
    )

    shared_counts = [
        F.size(array_intersect(f"a.{name}", f"b.{name}")) for name in ("drugs", "terms")
    ]
    return _filter_matching_pairs(pairs, *shared_counts).union(exact_links)


def _link_oversized_reports(reports: DataFrame, items: DataFrame) -> DataFrame:
    """Find matching report pairs from deduplicated item rows, without collecting the items into arrays."""
    items = materialize(items.select("report_id", "is_drug", "name"))
    digest = set_digest(struct("is_drug", "name"))
    has_both_types = bool_or("is_drug") & ~bool_and("is_drug")
    summaries = items.groupBy("report_id").agg(
        count("*").alias("size"), digest.alias("digest"), has_both_types.alias("mixed")
    )
    summaries = summaries.filter(col("mixed") & (col("size") >= MIN_SHARED_ITEMS))
    deduped, exact_links = _split_exact_duplicates(
        materialize(lookup_join(reports, summaries, "report_id")), ["digest"]
    )

    drugs = materialize(items.filter("is_drug").join(deduped, "report_id"))
    ranked = with_running_totals(
        drugs, [desc("name")], {"rank": lit(1)}, by=["report_id"]
    )
    prefixes = ranked.filter(col("rank") <= _max_missing_items() + 1)
    pairs = _generate_candidate_pairs(
        prefixes.withColumns({"term": lit(""), "mask": lit(0)}), deduped
    )

    left_items = pairs.withColumn("report_id", col("a.report_id")).join(
        items, "report_id"
    )
    shared_items = left_items.withColumn("report_id", col("b.report_id")).join(
        items, items.columns, "left_semi"
    )
    counts = [
        count_if(col("is_drug") == is_drug).alias(name)
        for is_drug, name in ITEM_LIST_COLUMNS.items()
    ]
    return _filter_matching_pairs(
        shared_items.groupBy("a", "b").agg(*counts), col("drugs"), col("terms")
    ).union(exact_links)


def _split_exact_duplicates(
    reports: DataFrame, content: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated reports, keeping the smallest id, and the links from each to its exact duplicates.

    A report with a unique hash has no exact duplicate, so full rows are shuffled only for repeated hashes.
    """
    dedup_keys = ["day", "age", *PATIENT_COLUMNS, "size", *content]
    hashed = reports.select(
        *dedup_keys, "report_id", xxhash64(*dedup_keys).alias("_hash")
    )
    repeated_hashes = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > 1)
    )
    with_counts = materialize(
        hashed.join(repeated_hashes, "_hash", "left").drop("_hash")
    )
    is_unique = col("count").isNull()
    candidates = with_counts.filter(~is_unique)
    canonical = materialize(
        candidates.groupBy(dedup_keys).agg(F.min("report_id").alias("report_id"))
    )
    exact_links = candidates.join(
        canonical.select(*dedup_keys, _node().alias("a")), dedup_keys
    ).select("a", _node().alias("b"))
    return (
        with_counts.filter(is_unique).drop("count").unionByName(canonical),
        exact_links,
    )


def _generate_candidate_pairs(signatures: DataFrame, reports: DataFrame) -> DataFrame:
    """Return report pairs (`a`, `b`) that share a (`name`, `term`) signature and have similar demographics and dates.

    Each item sets one bit of its report's `mask`. The Hamming distance between two masks is therefore a lower bound
    on the number of differing items, which prunes most pairs before they are shuffled.
    """

    def explode_buckets(column: str, max_gap: int) -> Column:
        bucket_bounds = [
            floor_div(bound, CELL_GAPS * max_gap)
            for bound in (col(column), col(column) + max_gap)
        ]
        return explode(sequence(*bucket_bounds))

    def abs_diff(column: str) -> Column:
        return F.abs(col(f"a.{column}") - col(f"b.{column}"))

    # Two reports within the maximum gaps always share the bucket of the greater age and the later day.
    signatures = signatures.withColumn(
        "age_cell", explode_buckets("age", MAX_AGE_GAP)
    ).withColumn("day_cell", explode_buckets("day", MAX_DAY_GAP))
    blocking_key = xxhash64(*PATIENT_COLUMNS, "name", "term", "age_cell", "day_cell")
    signatures = signatures.select(
        blocking_key.alias("cell"), "report_id", "day", "age", "size", "mask"
    )
    within_tolerance = (abs_diff("day") <= MAX_DAY_GAP) & (
        abs_diff("age") <= MAX_AGE_GAP
    )
    min_differences = greatest(
        bit_count(col("a.mask").bitwiseXOR(col("b.mask"))), abs_diff("size")
    )
    can_match = _meets_overlap_threshold(
        floor_div(col("a.size") + col("b.size") - min_differences, 2)
    )
    joined = signatures.alias("a").join(signatures.alias("b").hint("merge"), "cell")
    pairs = joined.filter(
        within_tolerance & can_match & (_node("a.") < _node("b."))
    ).select(_node("a."), _node("b."))

    pairs = materialize(pairs.toDF("a_node", "b_node").distinct())
    ids = pairs.select(
        explode(array("a_node.report_id", "b_node.report_id")).alias("report_id")
    ).distinct()
    candidate_reports = materialize(
        reports.join(ids.hint("merge"), "report_id", "left_semi")
    )
    for side in "ab":
        full_records = candidate_reports.select(
            _node().alias(f"{side}_node"), struct(*reports.columns).alias(side)
        )
        pairs = pairs.join(full_records.hint("merge"), f"{side}_node")
    return pairs.filter(
        " AND ".join(f"a.{name} = b.{name}" for name in PATIENT_COLUMNS)
    ).select("a", "b")


def _filter_matching_pairs(
    pairs: DataFrame, shared_drugs: Column, shared_terms: Column
) -> DataFrame:
    matches = pairs.filter(
        (shared_drugs > 0)
        & (shared_terms > 0)
        & _meets_overlap_threshold(shared_drugs + shared_terms)
    )
    return matches.select(_node("a.").alias("a"), _node("b.").alias("b"))


def _meets_overlap_threshold(shared_count: Column) -> Column:
    union_size = col("a.size") + col("b.size") - shared_count
    min_ratio = MIN_OVERLAP_RATIO
    return (shared_count >= MIN_SHARED_ITEMS) & (
        shared_count * min_ratio.denominator >= union_size * min_ratio.numerator
    )


def _max_missing_items() -> Column:
    """Return the maximum number of a report's items that can be missing from a matching report."""
    size, min_ratio = col("size"), MIN_OVERLAP_RATIO
    return size - greatest(
        ceil_div(size * min_ratio.numerator, min_ratio.denominator),
        lit(MIN_SHARED_ITEMS),
    )


def _can_match_more_than(item_count: int) -> Column:
    return (
        col("size") * MIN_OVERLAP_RATIO.denominator
        > item_count * MIN_OVERLAP_RATIO.numerator
    )


def _node(prefix: str = "") -> Column:
    """Build a report's graph node: a struct that sorts by date, then id."""
    return struct(*[col(prefix + name).alias(name) for name in ("day", "report_id")])
