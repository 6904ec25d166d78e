"""Path utilities backed by the same Hadoop file systems that Spark uses to read and write."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write options that `has_success_marker` depends on. Some clusters disable the marker globally.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker left by a completed write with `SUCCESS_MARKER_OPTIONS`."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as reported by Spark's file scans."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a small folder's direct children, or return an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
