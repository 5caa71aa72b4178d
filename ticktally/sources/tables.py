"""Batch and streaming readers of the raw inputs with their fixed schemas.

An input is either a folder of parquet files or one parquet file. The batch
reader hands both to ``spark.read``; the file stream source only lists
folders, so a single file is streamed as its folder with a glob filter.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ticktally.sources.schemas import SCHEMAS
from ticktally.session import table_path


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stored(spark: SparkSession, path: str, schema, file_format: str = "parquet") -> DataFrame:
    """The rows that jobs have stored under ``path``; none if nothing was written there yet."""
    none = spark.createDataFrame([], schema)
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return none
    return spark.read.schema(none.schema).format(file_format).load(path).select(*none.columns)


def stream_input(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the input table ``name`` from ``folder`` in file order."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return reader.parquet(path)
