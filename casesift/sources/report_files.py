"""Report files: whole-file JSON documents whose `results` array holds nested case reports."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import StructType

from casesift import paths
from casesift.errors import MissingInputError
from casesift.execution import materialize, get_parallelism, repartition_if_small
from casesift.frames import with_columns_no_pushdown
from casesift.functions.documents import parse_json_array, parse_json_array_at
from casesift.functions.numbers import sum_or_zero
from casesift.schemas import (
    DRUG_ENTRY_SCHEMA,
    FILE_REPORT_SCHEMA,
    REACTION_ENTRY_SCHEMA,
    TABLE_SCHEMAS,
)
from casesift.sources.folders import Folder, decode_content, list_entries
from casesift.sources.report_parts import split_report_file
from casesift.sources.tables import has_table, read_if_present
from casesift.tasks import flat_map, ship_module_to_executors

# Target number of bytes per task when reading loose files.
BYTES_PER_TASK = 128 << 20
# Maximum number of paths to broadcast in a join.
MAX_BROADCAST_PATHS = 100_000

REPORT_SUFFIX = ".json"


@dataclass(frozen=True)
class StagingArea:
    """Files staged for ingestion: loose files in `folder`, and files packed into the `raw_files` table.

    Either source may be absent. A loose file shadows a packed file with the same path.
    """

    spark: SparkSession
    data_dir: str
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, staging_dir: str | None = None
    ) -> "StagingArea":
        """Open an existing staging area. `staging_dir` holds the loose files and defaults to `<data_dir>/raw_files/`."""
        folder = staging_dir or staging_folder(data_dir)
        if not paths.exists(spark, folder) and not has_table(
            spark, data_dir, "raw_files"
        ):
            raise MissingInputError(
                f"no staged files: neither {folder} nor raw_files.parquet in {data_dir} exists"
            )
        return cls(spark, data_dir, folder)

    def inventory(self, with_folders: bool = False) -> DataFrame:
        """List every file's `path`, `is_link`, `size` in bytes, `modified_ns` and `is_folder` (last two null if packed)."""
        entries = list_entries(self.spark, self.folder)
        loose = entries.filter(~col("is_folder"))
        packed = self._packed().select(
            "path", "is_link", octet_length("content").cast("long").alias("size")
        )
        packed_only = packed.join(loose, "path", "left_anti")
        return (entries if with_folders else loose).unionByName(
            packed_only, allowMissingColumns=True
        )

    def loose_report_files(self) -> DataFrame:
        """Return `path` and `size` of the loose files to ingest, without listing subfolders."""
        entries = list_entries(self.spark, self.folder, deep=False)
        return entries.filter(~col("is_folder") & is_report_file(col("path"))).select(
            "path", "size"
        )

    def report_files(self) -> DataFrame:
        """Read the files to ingest as one row per file part: `path`, `content` and the `first_index` of its reports.

        Only very large files are split into several parts. The content is null if it is unreadable or not valid UTF-8.
        """
        packed = (
            self._packed().filter(is_report_file(col("path"))).select("path", "content")
        )
        if not paths.exists(self.spark, self.folder):
            return self.read(packed)
        loose = self.loose_report_files()
        return self.read(packed, loose, hiding=loose)

    def read(
        self,
        packed: DataFrame,
        loose: DataFrame | None = None,
        hiding: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given `packed` and `loose` files like `report_files`, excluding packed files with a path in `hiding`.

        Loose files are opened directly by their listed paths, because Spark scans skip some file names and fail
        on others. Shadowed packed files are identified from the path column alone.
        """
        files = repartition_if_small(packed).withColumn("first_index", lit(0))
        if loose is None:
            return files
        shadowed = materialize(packed.select("path").join(hiding, "path", "left_semi"))
        if shadowed_count := shadowed.count():
            files = files.join(
                (
                    broadcast(shadowed)
                    if shadowed_count <= MAX_BROADCAST_PATHS
                    else shadowed
                ),
                "path",
                "left_anti",
            )

        num_partitions = max(
            get_parallelism(self.spark),
            math.ceil(loose.agg(sum_or_zero("size")).first()[0] / BYTES_PER_TASK),
        )
        read_parts = partial(
            _read_file_parts, Folder(paths.qualify_path(self.spark, self.folder))
        )
        listing = loose.select("path", "size").repartition(num_partitions, "path")
        return files.unionByName(
            decode_content(
                flat_map(
                    listing, read_parts, "path string, first_index int, content binary"
                )
            )
        )

    def _packed(self) -> DataFrame:
        return read_if_present(
            self.spark, self.data_dir, "raw_files", TABLE_SCHEMAS["raw_files"]
        )


def staging_folder(data_dir: str) -> str:
    """Return the path of the loose report files in a data folder."""
    return f"{data_dir}/raw_files"


def is_report_file(path: Column) -> Column:
    """Return whether a staged file should be ingested: it is at the top level and ends in lower-case '.json'."""
    return path.endswith(REPORT_SUFFIX) & ~path.contains("/")


def parse_files(
    files: DataFrame, report_schema: StructType = FILE_REPORT_SCHEMA
) -> DataFrame:
    """Replace `content` with the parsed `results` array and a `status`: 'corrupt', 'empty' or 'ok'.

    A file that is not one complete JSON object is treated as entirely corrupt, even if it begins with valid reports.
    """
    parsed = with_columns_no_pushdown(
        files, results=parse_json_array_at(col("content"), ["results"], report_schema)
    )
    status = (
        when(col("results").isNull(), "corrupt")
        .when(F.size("results") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.drop("content").withColumn("status", status)


def scan_reports(files: DataFrame, keep_barren: bool = False) -> DataFrame:
    """Return one row per report: the file's other columns, its `status`, `report_index` and the nested report fields.

    Single drug and reaction objects are wrapped in arrays to match the report feed schema. With `keep_barren`,
    an empty or corrupt file produces one row whose index and report fields are null.
    """
    parsed = parse_files(files)
    file_columns = parsed.drop("results", "first_index").columns
    explode = posexplode_outer if keep_barren else posexplode
    reports = parsed.select(
        *file_columns, "first_index", explode("results").alias("place", "report")
    )
    report_index = (col("first_index") + col("place")).alias("report_index")
    patient = struct(
        "patient.patientsex",
        "patient.patientonsetage",
        parse_json_array(col("patient.drug"), DRUG_ENTRY_SCHEMA).alias("drug"),
        parse_json_array(col("patient.reaction"), REACTION_ENTRY_SCHEMA).alias(
            "reaction"
        ),
    )
    return reports.select(*file_columns, report_index, "report.*").withColumn(
        "patient", patient
    )


def get_file_statuses(scanned_reports: DataFrame) -> DataFrame:
    """Return each file's `path` and `status` without a shuffle. Expects `scan_reports` output with `keep_barren` set."""
    return scanned_reports.filter(coalesce("report_index", lit(0)) == 0).select(
        "path", "status"
    )


def _read_file_parts(folder: Folder, path: str, size: int | None) -> Iterator[tuple]:
    try:
        for first_index, content in split_report_file(
            partial(folder.open, path), size or 0
        ):
            yield path, first_index, content
    except (FileNotFoundError, PermissionError):
        yield path, 0, None


ship_module_to_executors(__name__)
