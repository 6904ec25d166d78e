"""Explicit schemas for every input, which avoid an extra pass for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from casesift.vocabulary import OUTCOME_CODES

TEXT = StringType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


DRUG_ENTRY_SCHEMA = nullable_struct(medicinalproduct=TEXT, drugcharacterization=TEXT)
REACTION_ENTRY_SCHEMA = nullable_struct(reactionmeddrapt=TEXT)


def _report_fields(drug_type: DataType, reaction_type: DataType) -> dict[str, DataType]:
    return {
        **dict.fromkeys(
            ["safetyreportid", "receivedate", "serious", *OUTCOME_CODES], TEXT
        ),
        "primarysource": nullable_struct(qualification=TEXT, reportercountry=TEXT),
        "patient": nullable_struct(
            patientsex=TEXT,
            patientonsetage=TEXT,
            drug=drug_type,
            reaction=reaction_type,
        ),
    }


# In a file, `drug` and `reaction` may be an array or a single object, so they are first read as JSON strings.
FILE_REPORT_SCHEMA = nullable_struct(**_report_fields(TEXT, TEXT))
FILE_REPORT_ID_SCHEMA = nullable_struct(safetyreportid=TEXT)

MANIFEST_ENTRY_SCHEMA = nullable_struct(display_name=TEXT, size_mb=TEXT, file=TEXT)

# The five normalised tables. `report_id` is the primary key of `reports` and a foreign key in the others.
CASE_TABLE_SCHEMAS = {
    "reports": nullable_struct(
        report_id=TEXT,
        receive_date=DateType(),
        serious=TEXT,
        reporter_type=TEXT,
        reporter_country=TEXT,
    ),
    "patients": nullable_struct(
        report_id=TEXT, patient_sex=TEXT, patient_age=FloatType()
    ),
    "drugs": nullable_struct(report_id=TEXT, drug_name=TEXT, role_cod=TEXT),
    "reactions": nullable_struct(report_id=TEXT, pt=TEXT),
    "outcomes": nullable_struct(report_id=TEXT, outcome_code=TEXT),
}
CHILD_TABLES = tuple(name for name in CASE_TABLE_SCHEMAS if name != "reports")

# Staging schemas for the same five tables, with every column typed as a string.
TEXT_RELATION_SCHEMAS = {
    name: nullable_struct(**dict.fromkeys(schema.names, TEXT))
    for name, schema in CASE_TABLE_SCHEMAS.items()
}

TABLE_SCHEMAS = {
    **CASE_TABLE_SCHEMAS,
    "manifests": nullable_struct(manifest_name=TEXT, body=TEXT),
    "archives": nullable_struct(url=TEXT, content=BinaryType()),
    "raw_files": nullable_struct(
        path=TEXT, is_link=BooleanType(), modified_at=TimestampType(), content=TEXT
    ),
    "staged_lines": nullable_struct(table_name=TEXT, line=TEXT),
    "report_feed": nullable_struct(
        delivery_id=LongType(),
        arrived_at=TimestampType(),
        **_report_fields(
            ArrayType(DRUG_ENTRY_SCHEMA), ArrayType(REACTION_ENTRY_SCHEMA)
        ),
    ),
    "risk_scores": nullable_struct(
        report_id=TEXT, scored_at=TimestampType(), score=DoubleType()
    ),
    "case_filings": nullable_struct(
        filing_id=LongType(),
        receive_date=DateType(),
        **dict.fromkeys(["reporter_type", "reporter_country", "patient_sex"], TEXT),
        patient_age=FloatType(),
        drugs=ArrayType(nullable_struct(drug_name=TEXT, role_cod=TEXT)),
        reactions=ArrayType(TEXT),
        outcomes=ArrayType(TEXT),
    ),
}


def row_count_column(table: str) -> str:
    """Return the name of a case table's row count column, e.g. `drug_rows` for `drugs`."""
    return f"{table.removesuffix('s')}_rows"
