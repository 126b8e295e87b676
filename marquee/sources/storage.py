"""File-system helpers on the Hadoop FileSystem of the session.

Paths may be local, HDFS or object-store URIs; everything goes through the
Hadoop FileSystem the session is configured with, never a local temp folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder."""
    fs, hpath = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file, or a file in a folder, is replaced."""
    fs, hpath = _fs_path(spark, path)
    files = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath)]
    return hashlib.sha256(repr((path, sorted(files))).encode()).hexdigest()[:12]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, hpath = _fs_path(spark, path)
    opened = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
    finally:
        opened.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
