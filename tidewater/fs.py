"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object-store URIs alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names directly under ``path`` (only folders, only files, or both)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if dirs is None or bool(status.isDirectory()) == dirs:
            out.append(status.getPath().getName())
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by a failed attempt)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this code created itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time; file streams take new files in that order."""
    fs, hpath = _fs(spark, path)
    fs.setTimes(hpath, int(millis), -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
