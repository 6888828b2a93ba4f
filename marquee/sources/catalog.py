"""Warehouse tables in the session catalog."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "published_loads"
WRITES_AT_ONCE = 6


def qualified(name: str, database: str | None = None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a warehouse table by (optionally qualified) name."""
    return spark.table(qualified(name, database))


def save_table(df: DataFrame, name: str, database: str | None = None, fmt: str = "parquet") -> None:
    """Create or replace a table, schema included."""
    df.write.mode("overwrite").format(fmt).saveAsTable(qualified(name, database))


def overwrite_table(df: DataFrame, name: str, database: str | None = None, fmt: str = "parquet") -> None:
    """Replace the rows of a table, binding columns by position.

    The table is created from ``df`` the first time; afterwards its schema is
    kept and ``df``'s columns are bound to it in order.
    """
    spark = df.sparkSession
    target = qualified(name, database)
    if not spark.catalog.tableExists(f"{database}.{name}" if database else name):
        df.write.mode("overwrite").format(fmt).saveAsTable(target)
        return
    df.write.insertInto(target, overwrite=True)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int, database: str | None = None) -> None:
    """Create a table whose rows lie in ``buckets`` by ``key``, or append to it.

    Joins and groupings by ``key`` then read it without a shuffle.
    """
    df.repartition(buckets, key).write.mode("append").bucketBy(buckets, key).sortBy(key).saveAsTable(qualified(name, database))


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> None:
    """Replace the rows of several tables at once, binding columns by position.

    Readers use ``database.name``, a view. The rows of every load lie in
    partitions of their own in ``name_loads``, and the view shows the newest load that
    ``published_loads`` names. All names of a load are added there by one
    commit, after all rows are written. So readers get all old or all new
    tables; a load that stopped before leaves partitions that nobody reads.
    Older loads stay until their owner drops them.
    """
    load = time.time_ns()

    def write(table: tuple[str, DataFrame]) -> None:
        name, rows = table
        target, rows = qualified(f"{name}_loads", database), rows.withColumn("load", F.lit(load))
        if spark.catalog.tableExists(f"{database}.{name}_loads"):
            rows.write.insertInto(target)
        else:
            rows.write.partitionBy("load").saveAsTable(target)

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:  # most tables are too small to keep a cluster busy
        list(pool.map(write, tables.items()))
    names = spark.createDataFrame([(name, load) for name in tables], "table_name string, load long").coalesce(1)
    names.write.mode("append").saveAsTable(qualified(PUBLISHED, database))
    for name, rows in tables.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{c}`" for c in rows.columns)
            newest = f"SELECT max(load) FROM {qualified(PUBLISHED, database)} WHERE table_name = '{name}'"
            spark.sql(f"CREATE VIEW {qualified(name, database)} AS SELECT {columns} FROM {qualified(f'{name}_loads', database)} WHERE load = ({newest})")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when the catalog does not know it.

    With a persistent metastore the database normally exists already. A new
    one is placed at ``location`` when given (for example a fresh folder in
    shared storage), so it never collides with files of an earlier session.
    """
    if spark.catalog.databaseExists(database):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
