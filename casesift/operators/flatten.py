"""Flatten nested reports into five relations and cast their string columns. None of these operations shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline, lit

from casesift.functions.casts import age_in_years, compact_date
from casesift.functions.codes import drug_role, flagged_outcomes, is_usable_id
from casesift.functions.documents import non_null_entries
from casesift.schemas import CASE_TABLE_SCHEMAS

# The only columns of the five tables that are not stored as strings.
CASTS = {"receive_date": compact_date, "patient_age": age_in_years}


def filter_valid_ids(nested: DataFrame) -> DataFrame:
    """Return the nested reports that have a valid id."""
    return nested.filter(is_usable_id(col("safetyreportid")))


def flatten_reports(
    nested: DataFrame, keep_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Flatten nested reports into five string-typed relations, each starting with `keep_columns`.

    A report without a valid id is dropped with all its child rows. Every other report produces one `reports` row, one
    `patients` row even if it has no patient, a row per non-null array element and a row per seriousness flag.
    """
    reports = filter_valid_ids(nested).withColumnRenamed("safetyreportid", "report_id")
    keys = [*keep_columns, "report_id"]

    def explode_entries(path: str) -> DataFrame:
        return reports.select(*keys, inline(non_null_entries(col(path))))

    return {
        "reports": reports.select(
            *keys,
            col("receivedate").alias("receive_date"),
            "serious",
            col("primarysource.qualification").alias("reporter_type"),
            col("primarysource.reportercountry").alias("reporter_country"),
        ),
        "patients": reports.select(
            *keys,
            col("patient.patientsex").alias("patient_sex"),
            col("patient.patientonsetage").alias("patient_age"),
        ),
        "drugs": explode_entries("patient.drug").select(
            *keys,
            col("medicinalproduct").alias("drug_name"),
            drug_role(col("drugcharacterization")).alias("role_cod"),
        ),
        "reactions": explode_entries("patient.reaction").withColumnRenamed(
            "reactionmeddrapt", "pt"
        ),
        "outcomes": reports.select(
            *keys, explode(flagged_outcomes()).alias("outcome_code")
        ),
    }


def cast_relation(relation: DataFrame) -> DataFrame:
    """Cast the date and age columns, if present. Unparseable values become null."""
    return relation.withColumns(
        {
            name: cast(col(name))
            for name, cast in CASTS.items()
            if name in relation.columns
        }
    )


def normalize_reports(
    nested: DataFrame, keep_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Normalize nested reports into the five typed tables."""
    return {
        name: cast_relation(df)
        for name, df in flatten_reports(nested, keep_columns).items()
    }


def normalize_filings(filings: DataFrame) -> dict[str, DataFrame]:
    """Normalize case filings with an assigned `report_id` into the five typed tables. Filings have no `serious` value."""

    def get_entries(column: str) -> Column:
        return non_null_entries(col(column))

    tables = {
        "reports": filings.withColumn("serious", lit(None).cast("string")),
        "patients": filings,
        "drugs": filings.select("report_id", inline(get_entries("drugs"))),
        "reactions": filings.withColumn("pt", explode(get_entries("reactions"))),
        "outcomes": filings.withColumn(
            "outcome_code", explode(get_entries("outcomes"))
        ),
    }
    return {
        name: df.select(CASE_TABLE_SCHEMAS[name].names) for name, df in tables.items()
    }


def find_failed_casts(relation: DataFrame, field: str) -> DataFrame:
    """Return the rows of a string-typed relation where `field` is non-null but casts to null."""
    return relation.filter(col(field).isNotNull() & CASTS[field](col(field)).isNull())
