"""List and hash the zip archives in the landing folder, and match them against the registry."""

import hashlib
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staplestat.operators.joins import attach, materialize_lookup, union_all
from staplestat.session import MAX_WHOLE_FILE_BYTES, get_size_limit
from staplestat.sources import failures, files, seekable, tables
from staplestat.sources.scratch import materialize

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

MISSING_ARCHIVE_REASON = "no archive at this path"

# All ingest jobs log one table with this schema as their run event input, rather than listing each archive.
LOADED_ARCHIVES_SCHEMA = "dataset_id bigint, path string, sha256 string"

logger = logging.getLogger(__name__)


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per landed file: `path`, `modified_at`, `size_bytes`, and `content` (or `location` if large).

    The `location` argument is either the base folder for the registry's relative paths, or a table of packed
    files whose name ends in '.parquet'.
    """
    if files.is_parquet(location):
        packed_df = tables.spread(
            tables.read(spark, location, tables.LANDED_ARCHIVES), "path"
        )
        return packed_df.withColumn("size_bytes", F.length("content").cast("long"))
    return union_all(
        [
            normalize_binary_files(_scan(spark, location), location),
            list_empty_files(spark, location),
        ]
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return `scan_df.inputFiles()` as a `value` column. Paths go from the JVM to the executors, bypassing Python."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_rdd = spark.sparkContext._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(paths)
    ).rdd()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, `content` and `size_bytes` for the zero-byte files under a folder.

    Scans skip empty files, but a failed download must be reported as unreadable rather than missing. They are
    found by anti-joining Spark's file index for the folder against the scan results.
    """
    scan_df = _scan(spark, folder)
    # A plus sign in a URI path is literal, so escape it to keep it from being decoded as a space.
    absolute_path = F.url_decode(
        F.replace(F.parse_url("value", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    root = files.resolve(spark, files.qualify_path(spark, folder))[1].toUri().getPath()
    listed = _list_input_files(scan_df).select(
        F.substr(absolute_path, F.lit(len(root.rstrip("/")) + 2)).alias("path")
    )
    return _add_empty_file_columns(
        listed.join(scan_df.select(_relative_path(spark, folder)), "path", "left_anti")
    )


def find_empty_files_by_path(paths_df: DataFrame, folder: str) -> DataFrame:
    """Like `list_empty_files`, but only for the given paths. Avoids listing the folder where possible."""
    spark = paths_df.sparkSession
    paths_df = paths_df.select("path").distinct()
    if not seekable.is_reachable(spark, folder):
        return list_empty_files(spark, folder).join(paths_df, "path", "left_semi")
    root = files.qualify_path(spark, folder)

    @F.arrow_udf("boolean")
    def is_empty(paths: pa.Array) -> pa.Array:
        file_infos = (
            seekable.info(files.join(root, path)) for path in paths.to_pylist()
        )
        return pa.array(
            [file_info.is_file and not file_info.size for file_info in file_infos],
            pa.bool_(),
        )

    # Materialize first so that Spark does not run the UDF on paths that a later step of their plan would drop.
    return _add_empty_file_columns(materialize(paths_df).filter(is_empty("path")))


def _add_empty_file_columns(paths_df: DataFrame) -> DataFrame:
    return paths_df.withColumns(
        {"content": F.lit(b""), "size_bytes": F.lit(0).cast("long")}
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    return F.substr("path", F.lit(len(files.qualify_path(spark, folder)) + 2)).alias(
        "path"
    )


def normalize_binary_files(scan_df: DataFrame, folder: str) -> DataFrame:
    """Convert a batch or streaming `binaryFile` scan to the `read_landing` schema.

    The scan filters on file size before reading, so it never loads large files. Tasks read those in chunks instead.
    """
    spark = scan_df.sparkSession
    column_renames = {"modificationTime": "modified_at", "length": "size_bytes"}
    with_paths_df = scan_df.withColumns(
        {"location": F.col("path"), "path": _relative_path(spark, folder)}
    )
    landed_df = with_paths_df.withColumnsRenamed(column_renames)
    if not seekable.is_reachable(spark, folder):
        logger.warning(
            "Only Hadoop can open %s, so each archive is read whole and must be under 2 GB",
            folder,
        )
        return landed_df.drop("location")
    is_large = F.col("size_bytes") > get_size_limit(spark, MAX_WHOLE_FILE_BYTES)
    return union_all(
        [
            landed_df.filter(~is_large).drop("location"),
            landed_df.filter(is_large).drop("content"),
        ]
    )


def _sha256(archives: DataFrame) -> Column:
    """Return the SHA-256 digest of each landed file. Large files are hashed in chunks."""

    @F.arrow_udf("string")
    def hash_in_chunks(locations: pa.Array) -> pa.Array:
        return pa.array(
            [location and _hash_file(location) for location in locations.to_pylist()],
            pa.string(),
        )

    content_hash = F.sha2("content", 256)
    return (
        F.coalesce(content_hash, hash_in_chunks("location"))
        if "location" in archives.columns
        else content_hash
    )


def _hash_file(location: str) -> str:
    with seekable.open_file(location) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def match_sources(
    registry: DataFrame, archives: DataFrame, strict: bool = False
) -> DataFrame:
    """Label each dataset as 'matched' or 'missing', and each archive not in the registry as 'unregistered'.

    With `strict`, missing archives raise `RejectedInputError`, whose report lists them all.
    """
    status = (
        F.when(F.isnull("dataset_id"), "unregistered")
        .when(F.isnull("size_bytes"), "missing")
        .otherwise("matched")
    )
    matches_df = (
        registry.withColumnRenamed("zip_path", "path")
        .join(archives.select("path", "size_bytes"), "path", "full")
        .select("path", "dataset_id", "commodity", status.alias("status"), "size_bytes")
    )
    if strict:
        missing_df = matches_df.filter("status = 'missing'").withColumn(
            "reason", F.lit(MISSING_ARCHIVE_REASON)
        )
        failures.raise_on_failures(
            "matching", [failures.from_archive_problems(missing_df)]
        )
    return matches_df


def file_digests(archives: DataFrame) -> DataFrame:
    """Return the SHA-256 of each landed file and the number of files with that digest (`copies`)."""
    digests = materialize(
        archives.select("path", "size_bytes", _sha256(archives).alias("sha256"))
    )
    return attach(
        digests, digests.groupBy("sha256").agg(F.count("*").alias("copies")), ["sha256"]
    )


def get_registered_archives(registry: DataFrame, archives: DataFrame) -> DataFrame:
    """Return `dataset_id`, `sha256`, `content` and `location` for each dataset whose archive has landed."""
    datasets = registry.select("dataset_id", F.col("zip_path").alias("path"))
    location = (
        F.col("location")
        if "location" in archives.columns
        else F.lit(None).cast("string")
    )
    matched_df = archives.join(materialize_lookup(datasets), "path")
    return matched_df.select(
        "dataset_id",
        _sha256(archives).alias("sha256"),
        "content",
        location.alias("location"),
    )


def archive_problems(statuses: DataFrame) -> DataFrame:
    """Return the missing and unreadable archives in `Delivery.statuses`, with their failure reasons."""
    failed_df = statuses.filter(F.col("status").isin("missing", "unreadable"))
    return failed_df.select("dataset_id", "path", "sha256", "status", "reason")


def loaded_archives(statuses: DataFrame) -> DataFrame:
    """Return the readable archives in `Delivery.statuses`."""
    return statuses.filter("status = 'ok'").select(
        *tables.column_names(LOADED_ARCHIVES_SCHEMA)
    )
