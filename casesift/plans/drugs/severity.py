"""Jobs that measure the association of drugs and drug combinations with severe outcomes.

Only drug rows with a match in `reports` are used. Names are trimmed and uppercased for comparison, and each report
is counted once per drug.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from casesift.execution import create_literal_df, materialize
from casesift.frames import lookup_join, union_all
from casesift.functions.codes import (
    age_band,
    polypharmacy_band,
    encode_sex,
    indicator,
    is_severe,
    is_suspect,
)
from casesift.functions.numbers import sum_or_zero
from casesift.functions.text import on_watchlist, normalize_watchlist
from casesift.operators.baskets import Baskets, extract_drug_items
from casesift.operators.features import find_watchlist_matches, with_severity
from casesift.operators.itemsets import mine_frequent_itemsets
from casesift.operators.ranking import with_rank
from casesift.operators.summaries import compute_severity_rates
from casesift.plans.inputs import read_feature_matrix
from casesift.sources.tables import read_table, read_tables
from casesift.vocabulary import DEATH_CODE, WATCHLIST


def watchlist_exposure(
    spark: SparkSession, data_dir: str, *, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Count the spellings and reports matching each watchlist term, and compute the severity rate of those reports."""
    reports, drugs, outcomes = read_tables(
        spark, data_dir, "reports", "drugs", "outcomes"
    )
    matches = find_watchlist_matches(drugs, col("drug_name"), watchlist).withColumn(
        "term", explode("terms")
    )
    exposed = lookup_join(
        matches, with_severity(reports.select("report_id"), outcomes), "report_id"
    )
    all_terms = create_literal_df(
        spark, [(term,) for term in normalize_watchlist(watchlist)], "term string"
    )
    report_id = col("report_id")
    counts = (
        union_all([exposed, all_terms])
        .groupBy("term")
        .agg(
            count_distinct("drug_name").alias("spellings"),
            count_distinct(report_id).alias("report_count"),
            count_distinct(when(is_suspect(col("role_cod")), report_id)).alias(
                "suspect_count"
            ),
            count_distinct(when(col("severe_outcome") == 1, report_id)).alias(
                "severe_count"
            ),
        )
    )
    return counts.withColumn("severe_rate", try_divide("severe_count", "report_count"))


def drug_severity_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    min_reports: int = 10,
    watchlist: Sequence[str] = WATCHLIST,
) -> DataFrame:
    """Rank suspect drugs by severity rate, to find candidates missing from the watchlist."""
    reports, drugs, outcomes = read_tables(
        spark, data_dir, "reports", "drugs", "outcomes"
    )
    outcome_code = col("outcome_code")
    severity_flags = (
        outcomes.filter(is_severe(outcome_code))
        .groupBy("report_id")
        .agg(
            lit(1).alias("severe_outcome"),
            F.max(indicator(outcome_code == DEATH_CODE)).alias("died"),
        )
    )
    labelled = (
        reports.select("report_id").join(severity_flags, "report_id", "left").fillna(0)
    )
    mentions = lookup_join(
        extract_drug_items(drugs, suspects_only=True).distinct(), labelled, "report_id"
    )
    rates = compute_severity_rates(
        mentions.groupBy("drug"), F.sum("died").alias("death_count")
    )
    frequent_drugs = rates.filter(col("report_count") >= min_reports)
    flagged = frequent_drugs.withColumn(
        "on_watchlist", on_watchlist(col("drug"), watchlist)
    )
    return with_rank(
        flagged, [desc("severe_rate"), desc("report_count"), "drug"], "severity_rank"
    )


def adjusted_drug_severity(
    spark: SparkSession, data_dir: str, *, min_reports: int = 10
) -> DataFrame:
    """Compute the crude and adjusted odds ratios of a severe outcome for each suspect drug.

    Age and polypharmacy confound the crude ratio. The Mantel-Haenszel odds ratio compares a drug's reports only
    with cohort reports of the same age band, polypharmacy band and sex.
    """
    stratum = struct(
        age_band(col("patient_age")).alias("age"),
        polypharmacy_band(col("polypharmacy_count")).alias("burden"),
        encode_sex(col("patient_sex")).alias("sex"),
    )
    matrix = read_feature_matrix(spark, data_dir)
    cohort = materialize(
        matrix.select("report_id", "severe_outcome", stratum.alias("stratum"))
    )
    # At most 36 strata: 3 age bands x 4 polypharmacy bands x 3 sex codes.
    strata = cohort.groupBy("stratum").agg(
        count("*").alias("size"), F.sum("severe_outcome").alias("severe")
    )
    total_reports, total_severe = cohort.agg(
        count("*"), sum_or_zero("severe_outcome")
    ).first()

    suspect_drugs = extract_drug_items(
        read_table(spark, data_dir, "drugs"), suspects_only=True
    ).distinct()
    stratum_counts = compute_severity_rates(
        suspect_drugs.join(cohort, "report_id").groupBy("drug", "stratum")
    )
    stratum_counts = stratum_counts.join(broadcast(strata), "stratum")
    numerator, denominator = _odds_ratio_terms(col("size"), col("severe"))
    adjusted_ratio = try_divide(
        F.sum(numerator / col("size")), F.sum(denominator / col("size"))
    )
    count_aggs = [F.sum(name).alias(name) for name in ("report_count", "severe_count")]
    drug_stats = stratum_counts.groupBy("drug").agg(
        *count_aggs, adjusted_ratio.alias("adjusted_odds_ratio")
    )
    crude_ratio = try_divide(*_odds_ratio_terms(lit(total_reports), lit(total_severe)))
    return drug_stats.filter(col("report_count") >= min_reports).withColumn(
        "crude_odds_ratio", crude_ratio
    )


def drug_pair_severity(
    spark: SparkSession, data_dir: str, *, min_reports: int = 10
) -> DataFrame:
    """Screen for interactions by comparing each drug pair's severity rate with that of each drug without the other."""
    baskets = _build_drug_baskets(spark, data_dir)
    pairs = compute_severity_rates(
        baskets.pairs("drug", "drug", min_reports).groupBy("a", "b")
    )
    pairs = pairs.filter(col("report_count") >= min_reports)
    drug_totals = materialize(
        compute_severity_rates(baskets.mentions("drug").groupBy("drug")).drop(
            "severe_rate"
        )
    )
    exclusive_rates = []
    for side in "ab":
        pairs = pairs.join(
            drug_totals.toDF(side, f"{side}_reports", f"{side}_severe"), side
        )
        exclusive_severe = col(f"{side}_severe") - col("severe_count")
        exclusive_reports = col(f"{side}_reports") - col("report_count")
        exclusive_rates.append(
            try_divide(exclusive_severe, exclusive_reports).alias(f"{side}_only_rate")
        )
    drug_cols = [col(side).alias(f"drug_{side}") for side in "ab"]
    return pairs.select(
        *drug_cols, "report_count", "severe_count", "severe_rate", *exclusive_rates
    )


def frequent_drug_combinations(
    spark: SparkSession, data_dir: str, *, min_reports: int = 5, one_in: int = 1000
) -> DataFrame:
    """Mine all frequent itemsets of two or more drugs and count the severe reports for each.

    The minimum support is the greater of `min_reports` and `1 / one_in` of all stored reports.
    """
    min_support = max(
        min_reports, math.ceil(read_table(spark, data_dir, "reports").count() / one_in)
    )
    itemsets = mine_frequent_itemsets(
        _build_drug_baskets(spark, data_dir), "drug", min_support
    )
    return itemsets.select(
        col("items").alias("drug_set"),
        F.size("items").alias("set_size"),
        "report_count",
        "severe_count",
    )


def _build_drug_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    reports, drugs, outcomes = read_tables(
        spark, data_dir, "reports", "drugs", "outcomes"
    )
    return Baskets.collect(
        {"drug": extract_drug_items(drugs)},
        with_severity(reports.select("report_id"), outcomes),
    )


def _odds_ratio_terms(size: Column, severe: Column) -> tuple[Column, Column]:
    """Return a drug's odds ratio numerator and denominator, given `size` reports of which `severe` are severe."""
    exposed_severe = col("severe_count").cast("double")
    exposed_non_severe = col("report_count") - exposed_severe
    return exposed_severe * (size - severe - exposed_non_severe), exposed_non_severe * (
        severe - exposed_severe
    )
