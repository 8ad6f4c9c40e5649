"""File system utilities for any storage that Spark reads from: local, HDFS or an object store."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer options that force the success marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_temporary_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join_path(folder: str, name: str) -> str:
    """Join a folder path and an entry name."""
    return f"{folder.rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output folder already exists: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(scan_df: DataFrame) -> int:
    """Return the input size of a plain file scan, using Spark's existing file listing."""
    return int(str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded URI, with a trailing slash, of the nearest folder at or above a path or glob."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    while not (hadoop_path.isRoot() or file_system.isDirectory(hadoop_path)):
        hadoop_path = hadoop_path.getParent()
    _, normalized_path = _get_filesystem_and_path(spark, hadoop_path.toString())
    return normalized_path.toUri().toString().removesuffix("/") + "/"


def list_completed_folders(
    spark: SparkSession, parent: str, name_pattern: str
) -> list[str]:
    """Return the sorted names of the subfolders that match a glob and contain a success marker."""
    file_system, marker_glob = _get_filesystem_and_path(
        spark, join_path(parent, f"{name_pattern}/{SUCCESS_MARKER}")
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or ()
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")
    file_system.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a subfolder of a temporary folder created by this process. Raise ``ValueError`` for any other path."""
    parent, _, name = path.rpartition("/")
    if parent not in _temporary_folders or not name.strip("."):
        raise ValueError(f"Not a temporary folder of this run: {path}")
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the non-empty part files that Spark has just written to a folder."""
    file_system, part_glob = _get_filesystem_and_path(
        spark, join_path(folder, f"part-*{old_ext}")
    )

    def rename(status) -> None:
        _, target_path = _get_filesystem_and_path(
            spark, status.getPath().toString().removesuffix(old_ext) + new_ext
        )
        if not file_system.rename(status.getPath(), target_path):
            raise OSError(f"Cannot create {target_path.toString()}")

    with ThreadPoolExecutor(32) as pool:
        list(
            pool.map(
                rename,
                (
                    status
                    for status in file_system.globStatus(part_glob) or ()
                    if status.getLen()
                ),
            )
        )
