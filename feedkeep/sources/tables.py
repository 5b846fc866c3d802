"""Opening existing target tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Beside a table's data: its schema, which no single file or partition need have in full.
SCHEMA_FILE = "_feedkeep_table"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """URIs of all data files under a path, however deep; none if there is no such path."""
    fs, hpath = _fs_and_path(spark, path)
    found = []
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            file = files.next().getPath()
            if not file.getName().startswith(("_", ".")):
                found.append(file.toUri().toString())
    return sorted(found)


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table written by this library (a committed Spark write)."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(hpath)) and bool(
        fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS"))
        or fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SCHEMA_FILE)))


def store_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Keep the whole schema of the table at ``path``, partition columns included."""
    fs, file = _fs_and_path(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    out = fs.create(file, True)
    try:
        out.write(bytearray(schema.json().encode()))
    finally:
        out.close()


def table_schema(spark: SparkSession, path: str) -> StructType:
    """The stored schema of a table, or for a table without one that of all its files."""
    fs, file = _fs_and_path(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if not fs.exists(file):
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    stream = fs.open(file)
    try:
        return StructType.fromJson(json.loads(
            spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def table_scan(spark: SparkSession, path: str, schema: StructType | None = None
               ) -> DataFrame | None:
    """The current rows of the table at ``path``, or None when there is no table.

    The table's stored schema is used unless ``schema`` is given, so no file
    footers are read; older files that lack newer columns read as NULL.
    """
    if not is_table(spark, path):
        return None
    return spark.read.schema(schema or table_schema(spark, path)).parquet(path)
