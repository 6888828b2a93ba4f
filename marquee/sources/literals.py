"""Tables built from constants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from constant rows."""
    return spark.createDataFrame(rows, schema)


def month_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per month from ``start`` to ``end`` (``yyyy-MM``), both included.

    Columns: ``month`` INT, ``year`` INT. The spine is generated on executors
    from a single seed row, so no list of dates passes through the driver.
    """
    seed = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start + "-01")), F.to_date(F.lit(end + "-01")),
                             F.expr("INTERVAL 1 MONTH"))).alias("d"))
    return seed.select(F.month("d").alias("month"), F.year("d").alias("year"))
