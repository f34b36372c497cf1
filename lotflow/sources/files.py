"""Helpers for inspecting paths and managing small marker files on any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, uri: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` from the start of the file at an encoded URI, decompressing based on its extension."""
    file_system, hadoop_path = resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def sizes(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the data file count, total bytes and largest file size under a path or glob. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return tuple(
        stat or 0
        for stat in files_df.selectExpr(
            "count(*)", "sum(length)", "max(length)"
        ).first()
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the configured maximum input split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the names, sizes and modification times of the data files under `paths`.

    The digest changes when any file is added, removed or rewritten. Reads only metadata.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count}:{digest}"
