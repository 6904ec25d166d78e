"""Compute per-report risk features and the severity label from the stored tables or from nested reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    upper,
    year,
)

from casesift.frames import with_columns_no_pushdown
from casesift.functions.casts import age_in_years, compact_date, numeric_code
from casesift.functions.codes import (
    drug_role,
    encode_sex,
    has_severe_flag,
    has_valid_demographics,
    indicator,
    is_severe,
    is_suspect,
)
from casesift.functions.documents import non_null_entries
from casesift.functions.text import (
    concat_names,
    matching_substrings,
    contains_any,
    on_watchlist,
    normalize_watchlist,
)
from casesift.operators.flatten import filter_valid_ids
from casesift.vocabulary import MODEL_FEATURES, UNKNOWN_VALUE, WATCHLIST

BURDEN_COLUMNS = ("polypharmacy_count", "primary_suspect_count", "is_high_risk_drug")
MATRIX_COLUMNS = (
    "report_id",
    "patient_age",
    "patient_sex",
    "reporter_type",
    "reporter_country",
    "report_year",
    *BURDEN_COLUMNS,
    "severe_outcome",
)


def consolidate_patients(patients: DataFrame) -> DataFrame:
    """Reduce valid patient rows to one per report, taking the maximum age.

    Reports with conflicting sex values are dropped, because choosing one would bias a demographic feature.
    """
    valid_patients = patients.filter(
        col("report_id").isNotNull()
        & has_valid_demographics(col("patient_sex"), col("patient_age"))
    )
    demographics = valid_patients.groupBy("report_id").agg(
        F.max("patient_age").alias("patient_age"),
        F.max("patient_sex").alias("patient_sex"),
        F.min("patient_sex").alias("least_sex"),
    )
    return demographics.filter(col("patient_sex") == col("least_sex")).drop("least_sex")


def compute_drug_burden(
    drugs: DataFrame, watchlist: Iterable[str] = WATCHLIST
) -> DataFrame:
    """Count distinct raw drug names and suspect rows per report, and flag reports with a watchlist drug.

    Pre-aggregating by report and name distributes even a very large report across the cluster, unlike `collect_set`.
    """
    valid_drugs = drugs.filter(col("report_id").isNotNull())
    per_drug = valid_drugs.groupBy("report_id", "drug_name").agg(
        count_if(is_suspect(col("role_cod"))).alias("suspect_rows")
    )
    return per_drug.groupBy("report_id").agg(
        count("drug_name").alias("polypharmacy_count"),
        F.sum("suspect_rows").alias("primary_suspect_count"),
        F.max(indicator(on_watchlist(col("drug_name"), watchlist))).alias(
            "is_high_risk_drug"
        ),
    )


def find_watchlist_matches(
    df: DataFrame, drug_name: Column, watchlist: Iterable[str] = WATCHLIST
) -> DataFrame:
    """Return rows whose drug name contains a watchlist term, with the matches in a `terms` array."""
    terms = normalize_watchlist(watchlist)
    upper_name = col("_upper")
    matches = with_columns_no_pushdown(df, _upper=upper(drug_name)).filter(
        contains_any(upper_name, terms)
    )
    return matches.select(
        *df.columns, matching_substrings(upper_name, terms).alias("terms")
    )


def get_severe_report_ids(outcomes: DataFrame) -> DataFrame:
    """Return the distinct `report_id` values that have a severe outcome."""
    return (
        outcomes.filter(is_severe(col("outcome_code"))).select("report_id").distinct()
    )


def with_severity(
    df: DataFrame, outcomes: DataFrame, column: str = "severe_outcome"
) -> DataFrame:
    """Add a column that is 1 if the row's report has a severe outcome, else 0. The row count is preserved."""
    return df.join(
        get_severe_report_ids(outcomes).withColumn(column, lit(1)), "report_id", "left"
    ).fillna(0, [column])


def build_feature_matrix(
    reports: DataFrame,
    patients: DataFrame,
    drugs: DataFrame,
    outcomes: DataFrame,
    watchlist: Iterable[str] = WATCHLIST,
) -> DataFrame:
    """Build one labelled feature row per report with valid demographics.

    Each child table is aggregated to one row per report first. The three joins are then one-to-one on `report_id`:
    they cannot be skewed, and they reuse the partitioning of the aggregates.
    """
    cohort = reports.join(consolidate_patients(patients), "report_id")
    features = cohort.join(
        compute_drug_burden(drugs, watchlist), "report_id", "left"
    ).fillna(0, BURDEN_COLUMNS)
    labelled = with_severity(features, outcomes)
    return labelled.withColumn("report_year", year("receive_date").cast("long")).select(
        *MATRIX_COLUMNS
    )


def extract_report_features(
    nested: DataFrame,
    keep_columns: Sequence[str] = (),
    watchlist: Iterable[str] = WATCHLIST,
) -> DataFrame:
    """Compute the feature matrix columns row by row for nested reports with a valid id, without a shuffle.

    `eligible` indicates whether `build_feature_matrix` would include the report.
    """
    drugs = non_null_entries(col("patient.drug"))
    drug_names = array_distinct(array_compact(drugs["medicinalproduct"]))
    suspect_drugs = F.filter(
        drugs, lambda drug: is_suspect(drug_role(drug["drugcharacterization"]))
    )
    features = filter_valid_ids(nested).select(
        *keep_columns,
        col("safetyreportid").alias("report_id"),
        age_in_years(col("patient.patientonsetage")).alias("patient_age"),
        col("patient.patientsex").alias("patient_sex"),
        col("primarysource.qualification").alias("reporter_type"),
        col("primarysource.reportercountry").alias("reporter_country"),
        year(compact_date(col("receivedate"))).cast("long").alias("report_year"),
        size(drug_names).cast("long").alias("polypharmacy_count"),
        size(suspect_drugs).cast("long").alias("primary_suspect_count"),
        indicator(on_watchlist(concat_names(drug_names), watchlist)).alias(
            "is_high_risk_drug"
        ),
        indicator(has_severe_flag()).alias("severe_outcome"),
    )
    return features.withColumn(
        "eligible", has_valid_demographics(col("patient_sex"), col("patient_age"))
    )


def encode_features(
    features: DataFrame, keep_columns: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Encode the seven model inputs as non-null doubles and add the `label`. `reporter_type` stays ordinal."""
    encoded = features.withColumns(
        {
            "is_male": encode_sex(col("patient_sex")),
            "reporter_type": numeric_code(col("reporter_type")),
        }
    )
    inputs = [
        coalesce(col(name).cast("double"), lit(UNKNOWN_VALUE)).alias(name)
        for name in MODEL_FEATURES
    ]
    return encoded.select(*keep_columns, *inputs, col("severe_outcome").alias("label"))
