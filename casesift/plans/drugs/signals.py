"""Jobs that detect drug-reaction safety signals.

Drug and reaction names are trimmed and uppercased for comparison, and each report is counted once per pair.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from casesift.execution import materialize
from casesift.frames import lookup_join
from casesift.functions.codes import encode_sex
from casesift.functions.dates import quarter_number
from casesift.functions.numbers import sum_or_zero
from casesift.operators.baskets import (
    Baskets,
    extract_drug_items,
    extract_reaction_items,
)
from casesift.operators.features import consolidate_patients
from casesift.sources.tables import read_table, read_tables

# Each HyperLogLog sketch has 2^12 registers, for a standard error of 1.6%.
SKETCH_BITS = 12
# Age band boundaries, used together with the sex code to stratify patients.
AGE_BOUNDARIES = (18, 45, 65)
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def drug_reaction_signals(
    spark: SparkSession, data_dir: str, *, min_reports: int = 3
) -> DataFrame:
    """Detect signals: reactions that are reported disproportionately often with a suspect drug.

    Computes each pair's proportional reporting ratio (PRR) and reporting odds ratio (ROR) over the stored reports that
    have both a suspect drug and a reaction. No continuity correction is applied; division by zero yields null.
    """
    both = col("report_count").cast("double")
    drug_only = col("drug_reports") - both
    reaction_only = col("reaction_reports") - both
    neither = col("all_reports") - both - drug_only - reaction_only
    background_rate = try_divide(reaction_only, reaction_only + neither)
    ratios = {
        "reporting_ratio": try_divide(both / col("drug_reports"), background_rate),
        "odds_ratio": try_divide(both * neither, drug_only * reaction_only),
    }
    return (
        _count_pairs_with_marginals(spark, data_dir, min_reports)
        .withColumns(ratios)
        .drop("all_reports")
    )


def shrunk_signal_scores(
    spark: SparkSession, data_dir: str, *, min_reports: int = 3
) -> DataFrame:
    """Score the pairs from `drug_reaction_signals` with shrinkage, to suppress spurious signals for rare drugs.

    The information component is log2 of observed over expected reports, with 0.5 added to both counts. A pair is a
    signal if the lower bound of its 95% credibility interval is above 0. See Norén, Hopstadius and Bate, "Shrinkage
    observed-to-expected ratios for robust and transparent large-scale pattern discovery" (2013).
    """
    scored = _with_information_component(
        _count_pairs_with_marginals(spark, data_dir, min_reports)
    )
    return scored.withColumn("is_signal", col("lower_bound") > 0)


def adjusted_signal_scores(
    spark: SparkSession, data_dir: str, *, min_reports: int = 3
) -> DataFrame:
    """Score pairs as in `shrunk_signal_scores`, with expected counts stratified by sex and age.

    This controls for confounding, such as a drug and a reaction both being common in older patients. Reports without
    valid demographics form their own stratum. There are few strata, so the per-stratum values for each drug and each
    reaction fit in one small map, and each pair joins to a single drug row and a single reaction row.
    """
    patients = consolidate_patients(read_table(spark, data_dir, "patients"))
    age_band = sum(
        (col("patient_age") >= boundary).cast("int") for boundary in AGE_BOUNDARIES
    )
    stratum = concat_ws("/", encode_sex(col("patient_sex")), age_band).alias("stratum")
    reports = (
        _read_report_ids(spark, data_dir)
        .join(patients, "report_id", "left")
        .select("report_id", stratum)
    )
    baskets = _build_drug_reaction_baskets(spark, data_dir, reports, every_kind=True)

    def to_stratum_map(counts: DataFrame, kind: str, value: Column) -> DataFrame:
        entries = sort_array(collect_list(struct("stratum", value)))
        return counts.groupBy(kind).agg(map_from_entries(entries).alias(f"{kind}s"))

    drugs, reactions = (
        baskets.mentions(kind).groupBy(kind, "stratum").count()
        for kind in ("drug", "reaction")
    )
    strata = (
        baskets.sizes("drug").groupBy("stratum").agg(F.count("*").alias("all_reports"))
    )
    rates = to_stratum_map(
        lookup_join(reactions, strata, "stratum"),
        "reaction",
        col("count") / col("all_reports"),
    )
    pairs = _count_pairs(baskets.pairs("drug", "reaction", min_reports)).filter(
        col("report_count") >= min_reports
    )
    joined = lookup_join(
        lookup_join(pairs, to_stratum_map(drugs, "drug", col("count")), "drug"),
        rates,
        "reaction",
    )

    expected_by_stratum = map_values(
        map_zip_with(
            "drugs", "reactions", lambda _, count, rate: zeroifnull(count * rate)
        )
    )
    expected = aggregate(expected_by_stratum, lit(0.0), lambda acc, x: acc + x)
    scored = joined.withColumns(_information_component_columns(expected)).withColumn(
        "is_signal", col("lower_bound") > 0
    )
    return scored.select(
        *pairs.columns,
        "expected_count",
        "information_component",
        "lower_bound",
        "is_signal",
    )


def sex_specific_reactions(
    spark: SparkSession, data_dir: str, *, min_reports: int = 3
) -> DataFrame:
    """Compare female and male reporting of each reaction to a suspect drug, to find risks masked in pooled data.

    Returns the odds ratio, above 1 where women report the reaction more often, and its 95% confidence interval. A
    continuity correction of 0.5 per cell keeps the ratio defined when only one sex reports a reaction. Includes only
    reports with valid demographics and a known sex, and only drugs reported as suspect for both sexes.
    """
    patients = consolidate_patients(read_table(spark, data_dir, "patients"))
    sexes = patients.select(
        "report_id", encode_sex(col("patient_sex")).alias("sex")
    ).filter("sex IN (0, 1)")
    reports = sexes.join(_read_report_ids(spark, data_dir), "report_id")
    baskets = _build_drug_reaction_baskets(spark, data_dir, reports, every_kind=True)

    def count_by_sex(suffix: str) -> list[Column]:
        is_male = col("sex") == 1
        return [
            count_if(~is_male).alias(f"female_{suffix}"),
            count_if(is_male).alias(f"male_{suffix}"),
        ]

    drug_totals = baskets.mentions("drug").groupBy("drug").agg(*count_by_sex("reports"))
    report_pairs = baskets.pairs("drug", "reaction", min_reports).withColumnsRenamed(
        {"a": "drug", "b": "reaction"}
    )
    n_female = col("female_count")
    n_male = col("male_count")
    pairs = (
        report_pairs.groupBy("drug", "reaction")
        .agg(*count_by_sex("count"))
        .filter(n_female + n_male >= min_reports)
    )

    cells = [
        cell + 0.5
        for cell in (
            n_female,
            col("female_reports") - n_female,
            n_male,
            col("male_reports") - n_male,
        )
    ]
    ratio = cells[0] / cells[1] / (cells[2] / cells[3])
    margin = exp(CONFIDENCE_Z_SCORE * sqrt(sum(1 / cell for cell in cells)))
    joined = lookup_join(
        pairs, drug_totals.filter("female_reports > 0 AND male_reports > 0"), "drug"
    )
    return joined.withColumns(
        {
            "odds_ratio": ratio,
            "lower_bound": ratio / margin,
            "upper_bound": ratio * margin,
        }
    )


def signal_onsets(
    spark: SparkSession, data_dir: str, *, min_reports: int = 3
) -> DataFrame:
    """Find the first quarter in which each signal was detectable, and count the pair's subsequent reports.

    For each quarter in which a pair is reported, it is scored as in `shrunk_signal_scores` on all dated reports up to
    the end of that quarter. Counts are cumulative sums by quarter, so each series has at most one row per quarter.
    """
    baskets = _build_drug_reaction_baskets(
        spark, data_dir, _read_report_quarters(spark, data_dir), every_kind=True
    )

    def accumulate_counts(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("quarter_start")
        return materialize(
            df.groupBy(*keys, "quarter_start").agg(
                F.sum(F.count("*")).over(window).alias(output_col)
            )
        )

    pair_window = Window.partitionBy("drug", "reaction")
    report_pairs = baskets.pairs("drug", "reaction", min_reports).withColumnsRenamed(
        {"a": "drug", "b": "reaction"}
    )
    counts = accumulate_counts(report_pairs, "report_count", "drug", "reaction").filter(
        col("report_count") >= min_reports
    )
    for kind in ("drug", "reaction"):
        counts = counts.join(
            accumulate_counts(baskets.mentions(kind), f"{kind}_reports", kind),
            [kind, "quarter_start"],
        )
    counts = counts.join(
        accumulate_counts(baskets.sizes("drug"), "all_reports"), "quarter_start"
    )

    later_count = F.max("report_count").over(pair_window) - col("report_count")
    onset = F.min(when(col("lower_bound") > 0, col("quarter_start"))).over(pair_window)
    onsets = (
        _with_information_component(counts)
        .withColumns({"later_count": later_count, "onset": onset})
        .filter("quarter_start = onset")
    )
    return onsets.select(
        "drug",
        "reaction",
        "quarter_start",
        "report_count",
        "expected_count",
        "lower_bound",
        "later_count",
    )


def top_reactions_per_drug(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the most reported reactions for each suspect drug, with each reaction's share of the drug's reports."""
    baskets = _build_drug_reaction_baskets(
        spark, data_dir, _read_report_ids(spark, data_dir)
    )
    top_reactions = baskets.top_partners("drug", "reaction", count).toDF(
        "drug", "reaction", "report_count", "reaction_rank"
    )
    share = (col("report_count") / col("drug_reports")).alias("report_share")
    joined = top_reactions.join(
        _select_marginal_totals(baskets.totals("drug"), "drug"), "drug"
    )
    return joined.select("drug", "reaction", "reaction_rank", "report_count", share)


def reaction_spikes(
    spark: SparkSession, data_dir: str, *, min_reports: int = 3
) -> DataFrame:
    """Find quarters in which a suspect drug's reaction has more reports than in the previous four quarters combined."""
    baskets = _build_drug_reaction_baskets(
        spark, data_dir, _read_report_quarters(spark, data_dir), every_kind=True
    )
    counts = _count_pairs(
        baskets.pairs("drug", "reaction", min_reports), "quarter_start"
    )
    window = Window.partitionBy("drug", "reaction").orderBy(
        quarter_number(col("quarter_start"))
    )
    previous_year_count = coalesce(
        F.sum("report_count").over(window.rangeBetween(-4, -1)), lit(0)
    )
    with_baseline = counts.withColumn("previous_year_count", previous_year_count)
    return with_baseline.filter(
        col("report_count")
        >= greatest(lit(min_reports), col("previous_year_count") + 1)
    )


def approx_drug_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report count and approximate distinct reaction count for each drug.

    Each report's reactions are aggregated into a bounded-size HyperLogLog sketch, and the sketches are merged per
    drug, which avoids generating individual drug-reaction pairs. The report count is exact.
    """
    drugs, reactions = (
        df.dropna(subset="report_id")
        for df in read_tables(spark, data_dir, "drugs", "reactions")
    )
    reaction_sketch = hll_sketch_agg("reaction", SKETCH_BITS).alias("seen")
    sketches = (
        extract_reaction_items(reactions).groupBy("report_id").agg(reaction_sketch)
    )
    mentions = lookup_join(
        extract_drug_items(drugs).groupBy("report_id", "drug").count(),
        sketches,
        "report_id",
        "left",
    )
    return mentions.groupBy("drug").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("report_estimate"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("reaction_estimate"),
    )


def approx_frequent_drug_reactions(
    spark: SparkSession, data_dir: str, *, one_in: int = 2000
) -> DataFrame:
    """Find heavy hitters: suspect drug-reaction pairs that account for at least `1 / one_in` of all reported pairs.

    A pair can reach the threshold only if both its drug and its reaction do, which leaves at most `one_in` candidates
    of each. Only candidate pairs are counted, so memory per task is bounded and the resulting counts are exact.
    """
    baskets = _build_drug_reaction_baskets(spark, data_dir, None, every_kind=True)
    total_pairs = (
        baskets.sizes("drug", "reaction")
        .agg(sum_or_zero(col("drug") * col("reaction")))
        .first()[0]
    )
    min_reports = max(1, math.ceil(total_pairs / one_in))
    counts = _count_pairs(baskets.pairs("drug", "reaction", min_reports)).filter(
        col("report_count") >= min_reports
    )
    return counts.withColumnRenamed("report_count", "report_estimate")


def _build_drug_reaction_baskets(
    spark: SparkSession,
    data_dir: str,
    reports: DataFrame | None,
    every_kind: bool = False,
) -> Baskets:
    drugs, reactions = read_tables(spark, data_dir, "drugs", "reactions")
    items = {
        "drug": extract_drug_items(drugs, suspects_only=True),
        "reaction": extract_reaction_items(reactions),
    }
    return Baskets.collect(items, reports, every_kind)


def _read_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reports").select("report_id")


def _read_report_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_reports = read_table(spark, data_dir, "reports").filter(
        col("receive_date").isNotNull()
    )
    return dated_reports.select(
        "report_id", trunc("receive_date", "quarter").alias("quarter_start")
    )


def _count_pairs_with_marginals(
    spark: SparkSession, data_dir: str, min_reports: int
) -> DataFrame:
    """Return each frequent pair's `report_count` with the totals `drug_reports`, `reaction_reports`, `all_reports`."""
    baskets = _build_drug_reaction_baskets(
        spark, data_dir, _read_report_ids(spark, data_dir), every_kind=True
    )
    totals = baskets.totals("drug", "reaction")
    total_reports = sum(
        row.reports
        for row in totals.filter("drug IS NULL AND reaction IS NULL").collect()
    )
    pairs = _count_pairs(baskets.pairs("drug", "reaction", min_reports)).filter(
        col("report_count") >= min_reports
    )
    joined = pairs.join(_select_marginal_totals(totals, "drug"), "drug").join(
        _select_marginal_totals(totals, "reaction"), "reaction"
    )
    return joined.select(
        *pairs.columns,
        "drug_reports",
        "reaction_reports",
        lit(total_reports).alias("all_reports"),
    )


def _with_information_component(pairs: DataFrame) -> DataFrame:
    """Replace the marginal totals with `expected_count`, `information_component` and its `lower_bound`."""
    expected = col("drug_reports") / col("all_reports") * col("reaction_reports")
    return pairs.withColumns(_information_component_columns(expected)).drop(
        "drug_reports", "reaction_reports", "all_reports"
    )


def _information_component_columns(expected: Column) -> dict[str, Column]:
    observed = col("report_count") + 0.5
    information_component = log2(observed / (expected + 0.5))
    lower_bound = information_component - 3.3 * observed**-0.5 - 2 * observed**-1.5
    return {
        "expected_count": expected,
        "information_component": information_component,
        "lower_bound": lower_bound,
    }


def _count_pairs(pairs: DataFrame, *by: str) -> DataFrame:
    renamed = pairs.withColumnsRenamed({"a": "drug", "b": "reaction"})
    return renamed.groupBy("drug", "reaction", *by).agg(
        F.count("*").alias("report_count")
    )


def _select_marginal_totals(totals: DataFrame, kind: str) -> DataFrame:
    return totals.filter(col(kind).isNotNull()).select(
        kind, col("reports").alias(f"{kind}_reports")
    )
