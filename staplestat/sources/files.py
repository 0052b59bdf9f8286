"""Helpers for small control files and existence checks on any Hadoop file system available to the session."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which can be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.isDirectory(path)


def get_size_and_mtime(spark: SparkSession, location: str) -> list[int]:
    """Return a file's size in bytes and its modification time."""
    file_system, path = resolve(spark, location)
    status = file_system.getFileStatus(path)
    return [status.getLen(), status.getModificationTime()]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` with its scheme and absolute path, as Spark's file sources report it."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def allows_any_name(spark: SparkSession) -> bool:
    """Return whether the JVM was started with a UTF-8 locale, which it needs to create non-ASCII file names."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"


@contextmanager
def created(spark: SparkSession, location: str) -> Iterator[JavaObject]:
    """Create or overwrite a file and yield its binary output stream."""
    file_system, path = resolve(spark, location)
    with closing(file_system.create(path, True)) as stream:
        yield stream


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a UTF-8 text file."""
    with created(spark, location) as stream:
        stream.write(text.encode("utf-8"))


def copy_parts(
    spark: SparkSession, folder: str, stream: JavaObject, skip: int = 0
) -> None:
    """Append a Spark job's non-empty part files to `stream` in partition order, skipping `skip` bytes of the first."""
    file_system, pattern = resolve(spark, join(folder, "part-*"))
    part_paths = [
        status.getPath()
        for status in file_system.globStatus(pattern)
        if status.getLen()
    ]
    for i, part_path in enumerate(
        sorted(part_paths, key=lambda path: (len(path.getName()), path.getName()))
    ):
        with closing(file_system.open(part_path)) as source:
            source.seek(0 if i else skip)
            source.transferTo(stream)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, or return an empty string if it does not exist."""
    file_system, path = resolve(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def is_parquet(location: str) -> bool:
    """Return whether `location` ends in '.parquet', which marks an input as a packed table rather than raw files."""
    return str(location).rstrip("/").endswith(".parquet")
