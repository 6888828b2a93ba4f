"""The warehouse's source tables, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read source table ``name`` as a stream of Parquet files.

    A table may be a folder that receives new files or a single file; a
    single file is matched through a one-file pattern so the file source can
    track it.
    """
    if schema is None:
        schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("basePath", folder.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pattern = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(pattern)
