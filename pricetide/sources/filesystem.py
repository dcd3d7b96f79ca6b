"""File operations missing from the DataFrame API, for any Hadoop-compatible file system.

Deletion is limited to a `NewFolder`, and only by the run that created it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def join(folder: str, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the path resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch the paths as a single string to avoid a JVM round trip per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = _to_scala_seq(spark, paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's file count and total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return the modification time. A folder's changes when an entry is added or removed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    mtime_ms = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(mtime_ms / 1000, UTC)


def listed_files(df: DataFrame) -> DataFrame:
    """Return a `file_name` row per input file, including empty files that the scan skips."""
    spark = df.sparkSession
    file_names = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = _get_java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    jdf = spark._jsparkSession.createDataset(file_names, encoder).toDF()
    return DataFrame(jdf, spark).toDF("file_name")


def input_bytes(df: DataFrame, max_samples: int = 16) -> int:
    """Estimate the total size of the input files in bytes from an evenly spaced sample."""
    files = sorted(df.inputFiles())
    sample = files[:: len(files) // max_samples + 1]
    sample_bytes = sum(
        folder_size(df.sparkSession, unquote(file))[1] for file in sample
    )
    return sample_bytes * len(files) // max(len(sample), 1)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(path, "_SUCCESS"))


def has_complete_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty folder with no unfinished Spark write."""
    if not exists(spark, path) or exists(spark, join(path, "_temporary")):
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return len(fs.listStatus(hadoop_path)) > 0


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the folder contains anything other than Spark output files."""
    if not all(
        name.startswith(("part-", "_", ".")) for name in list_folder(spark, path)
    ):
        raise FileExistsError(f"{path} holds files that are not an export")


def read_parquet(
    spark: SparkSession, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read Parquet files from zero or more folders. A missing folder raises an error."""
    if not (folders := sorted(folders)):
        return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return _get_java_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def copy_files(spark: SparkSession, path: str, dest_folder: str) -> None:
    """Copy a small file, or the top-level files of a small folder, into `dest_folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    copy = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy
    conf = fs.getConf()
    for file in (
        status.getPath() for status in fs.listStatus(hadoop_path) if status.isFile()
    ):
        copy(
            fs,
            file,
            *_get_fs_and_path(spark, join(dest_folder, file.getName())),
            False,
            True,
            conf,
        )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. A non-empty folder at the destination is not overwritten."""
    (fs, src_path), (_, dest_path) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(dest_path.getParent())
    if not fs.rename(src_path, dest_path):
        raise OSError(f"Could not rename {path} to {new_path}")


class NewFolder:
    """A newly created folder that its creator can safely delete. The path must not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _get_fs_and_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[str]:
        """Yield the folder's path, and delete the folder if the `with` block raises."""
        try:
            yield self.path
        except Exception:
            self.remove()
            raise


class TemporaryFolder(NewFolder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now and cancel its deletion on exit."""
        super().remove()
        self._filesystem.cancelDeleteOnExit(self._location)


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _to_scala_seq(spark: SparkSession, java_array):
    return _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(java_array)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
