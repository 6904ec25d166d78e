"""ZIP archives as rows of `url` and `content`. Each is opened on an executor and never collected to the driver."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casesift import paths
from casesift.sources import folders
from casesift.sources.folders import Folder
from casesift.sources.report_parts import split_report_file
from casesift.sources.tables import read_table
from casesift.tasks import flat_map, ship_module_to_executors

READ_CHUNK_BYTES = 1 << 20
MEMBER_PART_SCHEMA = (
    "member_name string, member_bytes long, first_index int, content binary"
)


class DamagedArchiveError(Exception):
    """Raised when an archive is incomplete or a member fails its checksum."""


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ZIP files in `archives/` with their relative paths as URLs, falling back to the `archives` table."""
    folder = f"{data_dir}/archives"
    if not paths.exists(spark, folder):
        return read_table(spark, data_dir, "archives")
    return folders.read_files(spark, folder, "*.zip").toDF("url", "content")


def unpack_to_temp_files(archives: DataFrame, folder: Folder, drafts: str) -> DataFrame:
    """Validate and extract each archive in a single pass, into randomly named temp files in the subfolder `drafts`.

    Returns one row per valid archive: `url`, `member_count`, `unpacked_bytes` and `members` (member path to temp path).
    """
    schema = "url string, member_count long, unpacked_bytes long, members map<string, string>"
    return flat_map(
        archives.select("url", "content"),
        partial(_unpack_archive, folder, drafts),
        schema,
    )


def read_members(archives: DataFrame, suffix: str) -> DataFrame:
    """Return one row per file member; `content` holds its text if its name ends in `suffix` and it is valid UTF-8.

    A very large report file yields one row per part, each with the `first_index` of its reports. An archive that is not
    `intact`, or has no members, yields one row whose member columns are null.
    """
    schema = f"url string, archive_bytes long, intact boolean, {MEMBER_PART_SCHEMA}"
    return folders.decode_content(
        flat_map(
            archives.select("url", "content"),
            partial(_iter_member_contents, suffix),
            schema,
        )
    )


def sanitize_member_path(name: str) -> str:
    """Return a safe relative path for a member, dropping empty, '.' and '..' segments to prevent path traversal."""
    return (
        "/".join(
            segment for segment in name.split("/") if segment not in ("", ".", "..")
        )
        or "unnamed"
    )


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except MemoryError:
        raise
    except Exception as error:
        # Corruption surfaces as errors from zipfile, zlib, bz2, lzma, struct or a text codec, with no common base class.
        raise DamagedArchiveError from error


def _open(content: bytes) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]:
    with _wrap_archive_errors():
        archive = zipfile.ZipFile(io.BytesIO(content))
        return archive, [member for member in archive.infolist() if not member.is_dir()]


def _read_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield a member's bytes in chunks. Caller errors, such as a failed write, are never reported as corruption."""
    with _wrap_archive_errors(), archive.open(member) as stream:
        while chunk := stream.read(READ_CHUNK_BYTES):
            yield chunk


def _unpack_archive(
    folder: Folder, drafts: str, url: str, content: bytes
) -> Iterator[tuple]:
    temp_paths = {}
    try:
        archive, members = _open(content)
        for member in members:
            temp_path = temp_paths[sanitize_member_path(member.filename)] = (
                f"{drafts}/{uuid.uuid4().hex}"
            )
            folder.write(temp_path, _read_member_chunks(archive, member))
    except DamagedArchiveError:
        return
    yield url, len(members), sum(member.file_size for member in members), list(
        temp_paths.items()
    )


def _iter_member_contents(suffix: str, url: str, content: bytes) -> Iterator[tuple]:
    try:
        archive, members = _open(content)
        intact = all(
            chunk
            for member in members
            for chunk in _read_member_chunks(archive, member)
        )
    except DamagedArchiveError:
        intact, members = False, []
    if not members:
        yield url, len(content), intact, None, None, None, None
    for member in members:
        matches_suffix = member.filename.endswith(suffix)
        for part in (
            split_report_file(partial(archive.open, member), member.file_size)
            if matches_suffix
            else [(0, None)]
        ):
            yield url, len(content), True, member.filename, member.file_size, *part


ship_module_to_executors(__name__)
