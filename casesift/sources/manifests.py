"""Download manifests: JSON catalogues that list the published archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from casesift import paths
from casesift.functions.casts import parse_decimal
from casesift.functions.documents import parse_json_array_at
from casesift.functions.text import contains_any
from casesift.schemas import MANIFEST_ENTRY_SCHEMA
from casesift.sources import folders
from casesift.sources.tables import read_table

DRUG_EVENT_JSON_PATH = ("results", "drug", "event", "partitions")


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `manifest_name` and `body` from the JSON files in `manifests/`, falling back to the `manifests` table."""
    folder = f"{data_dir}/manifests"
    if not paths.exists(spark, folder):
        return read_table(spark, data_dir, "manifests")
    return folders.decode_content(folders.read_files(spark, folder, "*.json")).toDF(
        "manifest_name", "body"
    )


def parse_drug_event_entries(manifests: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per listed drug-event archive, flagged `selected` if its display name contains one of `years`."""
    entries = parse_json_array_at(
        col("body"), DRUG_EVENT_JSON_PATH, MANIFEST_ENTRY_SCHEMA
    )
    return manifests.select(
        "manifest_name", posexplode(entries).alias("entry_index", "entry")
    ).select(
        "manifest_name",
        "entry_index",
        "entry.display_name",
        col("entry.file").alias("url"),
        parse_decimal(col("entry.size_mb")).alias("size_mb"),
        contains_any(col("entry.display_name"), map(str, years)).alias("selected"),
    )
