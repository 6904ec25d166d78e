"""File system helpers for reading and listing folders, and for writing named files from tasks."""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, try_validate_utf8

from casesift import paths
from casesift.execution import create_literal_df, materialize, repartition_if_small
from casesift.tasks import flat_map, ship_module_to_executors

LISTING_SCHEMA = (
    "path string, is_link boolean, modified_ns long, size long, is_folder boolean"
)

# Internal working subfolder of any folder that tasks write to. Spark scans and `list_entries` both skip it.
WORK_FOLDER = "_casesift"

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder that tasks read and write by file name, through PyArrow. `root` is its fully qualified path."""

    def __init__(self, root: str):
        self.scheme, self._location = root.split(":", 1)
        self._opened = None

    def open(self, path: str) -> pa.NativeFile:
        """Open a file as a binary input stream."""
        file_system, base = self._open()
        return file_system.open_input_stream(f"{base}/{path}", compression=None)

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write chunks to a file. Its parent folder must already exist."""
        file_system, base = self._open()
        with file_system.open_output_stream(f"{base}/{path}", compression=None) as sink:
            for chunk in chunks:
                sink.write(chunk)

    def move(self, temp_path: str, path: str) -> None:
        """Move a temp file to its final path. A missing source is skipped, so task retries are idempotent."""
        file_system, base = self._open()
        if file_system.get_file_info(f"{base}/{temp_path}").is_file:
            file_system.create_dir(posixpath.dirname(f"{base}/{path}"))
            file_system.move(f"{base}/{temp_path}", f"{base}/{path}")

    def entries(self, subfolder: str, deep: bool) -> Iterator[tuple]:
        """Yield a `LISTING_SCHEMA` row for each entry in a subfolder, recursively if `deep` is set."""
        file_system, base = self._open()
        pending_folders = [posixpath.join(base, subfolder)]
        while pending_folders:
            for entry in file_system.get_file_info(
                fs.FileSelector(pending_folders.pop())
            ):
                is_link = self.scheme == "file" and os.path.islink(entry.path)
                is_folder = entry.type == fs.FileType.Directory
                yield posixpath.relpath(
                    entry.path, base
                ), is_link, entry.mtime_ns, entry.size, is_folder
                if deep and is_folder and not is_link:
                    pending_folders.append(entry.path)

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self._opened is None:
            scheme = ARROW_SCHEMES.get(self.scheme, self.scheme)
            self._opened = fs.FileSystem.from_uri(
                f"{scheme}:{quote(self._location, safe='/:@')}"
            )
        return self._opened


def read_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Recursively read the matching files as `path` (relative) and `content` (bytes).

    Like every Spark scan, this skips empty files and names that begin with '_' or '.'; `list_entries` includes them.
    """
    root = paths.qualify_path(spark, folder)
    files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return files.select(substr("path", lit(len(root) + 2)).alias("path"), "content")


def decode_content(files: DataFrame) -> DataFrame:
    """Decode `content` as UTF-8, setting it to null where the bytes are invalid."""
    return files.withColumn("content", try_validate_utf8(col("content").cast("string")))


def list_entries(spark: SparkSession, folder: str, deep: bool = True) -> DataFrame:
    """Return a snapshot listing of files and subfolders, including empty ones and symlinks, without reading contents.

    With `deep`, each subfolder is listed recursively by its own task. A missing folder gives an empty listing.
    """
    if not paths.exists(spark, folder):
        return create_literal_df(spark, [], LISTING_SCHEMA)
    iter_entries = Folder(paths.qualify_path(spark, folder)).entries
    listing = materialize(
        flat_map(
            create_literal_df(spark, [("",)], "path string"),
            partial(iter_entries, deep=False),
            LISTING_SCHEMA,
        )
    )
    listing = listing.filter(col("path") != WORK_FOLDER)
    subfolders = listing.filter(col("is_folder") & ~col("is_link")).select("path")
    if deep and not subfolders.isEmpty():
        return listing.unionByName(
            materialize(
                flat_map(
                    repartition_if_small(subfolders),
                    partial(iter_entries, deep=True),
                    LISTING_SCHEMA,
                )
            )
        )
    return listing


@contextmanager
def draft_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a subfolder for temp files, yield its relative path, and delete it on exit."""
    temp_dir = f"{WORK_FOLDER}/drafts-{uuid.uuid4().hex}"
    file_system, hadoop_path = paths.get_fs_and_path(spark, f"{folder}/{temp_dir}")
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


ship_module_to_executors(__name__)
