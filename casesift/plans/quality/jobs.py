"""Data quality jobs for the staged lines before loading and the stored tables before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    exists,
    lit,
    size,
    sort_array,
    when,
)

from casesift.execution import bounded_tasks, repartition_if_small
from casesift.frames import unpivot_records, union_with_tag, union_all
from casesift.functions.codes import has_valid_demographics, indicator, is_severe
from casesift.functions.documents import array_or_empty
from casesift.functions.numbers import nan_to_null
from casesift.operators.baskets import extract_items
from casesift.operators.duplicates import group_duplicate_reports
from casesift.operators.features import consolidate_patients, with_severity
from casesift.operators.flatten import find_failed_casts, normalize_filings
from casesift.operators.keys import find_key_violations, find_orphan_keys
from casesift.operators.load import CheckedLines
from casesift.operators.summaries import profile_columns, compute_severity_rates
from casesift.schemas import CHILD_TABLES, TEXT_RELATION_SCHEMAS
from casesift.sources.relations import (
    filter_relation_lines,
    parse_lines,
    read_staged_lines,
)
from casesift.sources.tables import read_case_tables, read_filings, read_tables
from casesift.vocabulary import OUTCOME_CODES

# Fields whose completeness is compared between severe and non-severe reports, by table.
AUDITED_FIELDS = {
    "reports": ("reporter_type", "reporter_country"),
    "patients": ("patient_sex", "patient_age"),
    "drugs": ("drug_name",),
    "reactions": ("pt",),
}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staged report ids that a load would reject as null or duplicate.

    A `version_count` of 1 means exact duplicates; a higher count means conflicting lines, such as revisions.
    """
    fields = TEXT_RELATION_SCHEMAS["reports"].names
    reports = _read_well_formed_lines(spark, data_dir, ["reports"], fields).select(
        fields
    )
    return find_key_violations(reports, "report_id").withColumnRenamed(
        "row_count", "line_count"
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staged child lines with no matching well-formed `reports` line. Null ids do not count as orphans."""
    parents = _read_well_formed_lines(spark, data_dir, ["reports"], ["report_id"])
    children = _read_well_formed_lines(spark, data_dir, CHILD_TABLES, ["report_id"])
    return find_orphan_keys(
        children, parents, "report_id", by=["table_name"]
    ).withColumnRenamed("row_count", "line_count")


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date and age values that a load would silently cast to null, with their line counts."""
    failures = {
        field: find_failed_casts(
            _read_well_formed_lines(spark, data_dir, [table], [field]), field
        )
        .select(field)
        .toDF("raw_value")
        for table, field in (("reports", "receive_date"), ("patients", "patient_age"))
    }
    return (
        union_with_tag(failures, "field_name")
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("line_count"))
    )


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and count the accepted and rejected lines of each relation, by rejection reason."""
    verdicts = (
        CheckedLines.of(read_staged_lines(spark, data_dir))
        .verdicts()
        .fillna({"reason": "accepted"})
    )
    return verdicts.groupBy("table_name", col("reason").alias("verdict")).agg(
        count("*").alias("line_count")
    )


def data_dictionary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values of every stored column. NaN counts as missing; an empty string does not."""
    return union_with_tag(
        {
            name: profile_columns(df)
            for name, df in read_case_tables(spark, data_dir).items()
        },
        "table_name",
    )


def duplicate_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that were filed under several ids, which inflate signals and leak from training into test data.

    The stored reports are combined with the `case_filings` whose id is not stored. Two reports are linked if sex and
    country match, their ages in whole years differ by at most 1 and their dates by at most 30 days, and they share at
    least four items, including a drug and a reaction, that make up two thirds of their combined items. Each connected
    component forms a group, identified by its earliest report.
    """
    reports, patients, drugs, reactions = read_tables(
        spark, data_dir, "reports", "patients", "drugs", "reactions"
    )
    stored_reports = reports.hint("merge").join(
        consolidate_patients(patients), "report_id"
    )
    filings = read_filings(spark, data_dir)
    new_filings = filings.join(reports.hint("merge"), "report_id", "left_anti")

    def build_items(drugs_df: DataFrame, reactions_df: DataFrame) -> DataFrame:
        items_by_type = {
            True: extract_items(drugs_df, "drug_name", "name"),
            False: extract_items(reactions_df, "pt", "name"),
        }
        return union_with_tag(items_by_type, "is_drug")

    filing_tables = normalize_filings(filings)
    all_reports = union_with_tag(
        {False: stored_reports, True: new_filings}, "is_filing"
    )
    all_items = union_with_tag(
        {
            False: build_items(drugs, reactions),
            True: build_items(filing_tables["drugs"], filing_tables["reactions"]),
        },
        "is_filing",
    )
    with bounded_tasks(drugs, reactions, filings):
        return group_duplicate_reports(
            all_reports, all_items, ["report_id", "is_filing"]
        )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that each demographic rule excludes from the model, with their severity rates.

    Each report is counted under the first rule that it fails; the 'included' reports make up the feature matrix.
    """
    reports, patients, outcomes = read_tables(
        spark, data_dir, "reports", "patients", "outcomes"
    )
    sex = col("patient_sex")
    age = nan_to_null(col("patient_age"))
    valid_sex = when(has_valid_demographics(sex, age), sex)
    reason = (
        when(~bool_or(sex.isNotNull() & age.isNotNull()), "missing_values")
        .when(F.max(valid_sex).isNull(), "age_out_of_range")
        .when(F.min(valid_sex) != F.max(valid_sex), "sex_conflict")
        .otherwise("included")
    )
    reasons = patients.groupBy("report_id").agg(reason.alias("reason"))
    reports_with_reason = reports.join(reasons, "report_id", "left").fillna(
        {"reason": "no_patient"}
    )
    return compute_severity_rates(
        with_severity(reports_with_reason, outcomes).groupBy("reason")
    )


def missingness_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing-value rates of severe and non-severe reports, since a difference would bias the cohort.

    A field is missing for a report if none of the report's rows has a value for it.
    """
    tables = read_case_tables(spark, data_dir)
    tables["patients"] = tables["patients"].withColumn(
        "patient_age", nan_to_null(col("patient_age"))
    )
    fields = [field for names in AUDITED_FIELDS.values() for field in names]
    not_null_flags = union_all(
        tables[table].select(
            "report_id", *[col(field).isNotNull().alias(field) for field in names]
        )
        for table, names in AUDITED_FIELDS.items()
    )
    report_flags = not_null_flags.groupBy("report_id").agg(
        *[bool_or(field).alias(field) for field in fields]
    )
    reports = with_severity(
        tables["reports"].select("report_id").join(report_flags, "report_id"),
        tables["outcomes"],
    )

    report_count = count("*")
    missing_counts = [
        {"field_name": lit(field), "missing_count": report_count - count_if(field)}
        for field in fields
    ]
    counts = reports.groupBy("severe_outcome").agg(
        report_count.alias("report_count"), unpivot_records(*missing_counts)
    )
    missing_pct = (100 * col("missing_count") / col("report_count")).alias(
        "missing_pct"
    )
    return counts.select(
        "field_name", "severe_outcome", "report_count", "missing_count", missing_pct
    )


def serious_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the label by cross-tabulating each report's stated seriousness against its outcome codes.

    The two contradict each other if a serious report has no outcome code, or a non-serious report has any.
    """
    reports, outcomes = read_tables(spark, data_dir, "reports", "outcomes")
    valid_outcomes = outcomes.filter(col("outcome_code").isin(*OUTCOME_CODES.values()))
    code_sets = valid_outcomes.groupBy("report_id").agg(
        sort_array(collect_set("outcome_code")).alias("codes")
    )
    stated_seriousness = when(col("serious") == "1", "serious").when(
        col("serious") == "2", "not_serious"
    )
    groups = reports.join(code_sets, "report_id", "left").groupBy(
        stated_seriousness.otherwise("unknown").alias("stated"),
        array_or_empty(col("codes")).alias("codes"),
    )
    contradicting_label = when(size("codes") > 0, "not_serious").otherwise("serious")
    return groups.count().select(
        "stated",
        array_join("codes", "+").alias("codes"),
        col("count").alias("report_count"),
        indicator(exists("codes", is_severe)).alias("severe_outcome"),
        (col("stated") == contradicting_label).alias("contradicts"),
    )


def _read_well_formed_lines(
    spark: SparkSession, data_dir: str, tables: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    return parse_lines(
        repartition_if_small(
            filter_relation_lines(read_staged_lines(spark, data_dir), *tables)
        ),
        *fields
    ).filter("well_formed")
