"""Read and write the five text relations staged as line-delimited JSON between flattening and loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casesift import paths
from casesift.errors import MissingInputError
from casesift.execution import run_concurrently
from casesift.frames import union_with_tag, with_columns_no_pushdown
from casesift.functions.documents import parse_json_object
from casesift.schemas import TEXT, TEXT_RELATION_SCHEMAS, nullable_struct
from casesift.sources.tables import read_table

KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


def relation_path(folder: str, name: str) -> str:
    """Return a text relation's path in a data folder: either a JSON Lines file or a folder of them."""
    return f"{folder}/staged_lines/{name}.json"


def write_relations(
    spark: SparkSession, relations: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each relation, keeping null fields, and return DataFrames that read the written files."""

    def write_relation(name: str) -> DataFrame:
        path = relation_path(output_dir, name)
        relations[name].write.mode("overwrite").options(**KEEP_NULL_FIELDS).json(path)
        return spark.read.schema(relations[name].schema).json(path)

    return dict(zip(relations, run_concurrently(spark, write_relation, relations)))


def read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `table_name` and raw `line` from the relations in `staged_lines/`, falling back to the `staged_lines` table."""
    if not paths.exists(spark, f"{data_dir}/staged_lines"):
        return read_table(spark, data_dir, "staged_lines")
    relation_paths = {
        name: relation_path(data_dir, name) for name in TEXT_RELATION_SCHEMAS
    }
    if missing := [
        path for path in relation_paths.values() if not paths.exists(spark, path)
    ]:
        raise MissingInputError(f"missing text relations: {', '.join(missing)}")
    lines = {
        name: spark.read.text(path, recursiveFileLookup=True).toDF("line")
        for name, path in relation_paths.items()
    }
    return union_with_tag(lines, "table_name")


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Add the named string fields and `well_formed`. All fields are null unless the line is one complete JSON object."""
    parsed = with_columns_no_pushdown(
        lines,
        row=parse_json_object(
            col("line"), nullable_struct(**dict.fromkeys(fields, TEXT))
        ),
    )
    return parsed.select(
        *lines.columns, col("row").isNotNull().alias("well_formed"), "row.*"
    )


def parse_relation(lines: DataFrame, name: str) -> DataFrame:
    """Parse the lines of one relation, using all fields in its schema."""
    return parse_lines(
        filter_relation_lines(lines, name), *TEXT_RELATION_SCHEMAS[name].names
    )


def filter_relation_lines(lines: DataFrame, *names: str) -> DataFrame:
    """Return the lines that belong to the named relations."""
    return lines.filter(col("table_name").isin(*names))
