"""Loading raw text dumps into typed source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import RAW_NULL
from marquee.operators.frames import cast_lenient
from marquee.plans.enrichment import BASE_PERSON_COLUMNS, BASE_TITLE_COLUMNS
from marquee.sources.catalog import ensure_database, overwrite_table
from marquee.sources.files import scan_csv, scan_dump
from marquee.session import fresh_dir

# The columns of each dump, in order.
DUMPS = {
    "title_basics": [*BASE_TITLE_COLUMNS, "languages"],
    "ratings": ["tconst", "averageRating", "numVotes"],
    "name_basics": BASE_PERSON_COLUMNS,
    "catalog_entries": ["platform", "title_spanish", "tconst", "actors", "director", "writer"],
}
COMMA_SEPARATED = {"catalog_entries"}
# Columns that aren't text, with the way they are read.
READ_AS = {"isAdult": "boolean01", "averageRating": "float",
           **dict.fromkeys(["startYear", "endYear", "runtimeMinutes", "numVotes", "birthYear", "deathYear"], "int")}


def load_dumps(spark: SparkSession, paths: dict[str, str], database: str = "film_sources") -> DataFrame:
    """Replace the tables named in ``paths`` by what their dumps hold, and report on every column.

    Empty values and ``\\N`` are missing. Values that can't be read as the
    column's type become NULL too; their rows stay. Per table and column:
    data_type, row_count, filled and distinct_values after loading, and
    unreadable, the values lost to their type.
    """
    ensure_database(spark, database, fresh_dir(spark, database))
    report = None
    for name, path in paths.items():
        columns = DUMPS[name]
        rows = scan_csv(spark, path, columns) if name in COMMA_SEPARATED else scan_dump(spark, path, columns)
        known = rows.select(*[F.when(~F.col(c).isin("", RAW_NULL), F.col(c)).alias(c) for c in columns])
        typed = cast_lenient(known, {c: READ_AS[c] for c in columns if c in READ_AS})
        overwrite_table(typed, name, database)
        profile = column_profile(known, typed, columns).select(F.lit(name).alias("table_name"), "*")
        report = profile if report is None else report.unionByName(profile)
    return report


def column_profile(known: DataFrame, typed: DataFrame, columns: list[str]) -> DataFrame:
    """Counts per column of ``known`` texts and what they are in ``typed``, a projection of the same rows.

    Equal values are counted before they are shuffled, so neither a frequent
    value nor a long table burdens one task.
    """
    read = cast_lenient(known.select("*", *[F.col(c).alias(f"__{c}") for c in columns]), {c: READ_AS[c] for c in columns if c in READ_AS})
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                               (F.col(c).isNull() & F.col(f"__{c}").isNotNull()).alias("lost")) for c in columns])
    counted = read.select(F.inline(cells)).groupBy("column_name", "value", "lost").agg(F.count("*").alias("n"))
    types = known.sparkSession.createDataFrame([(f.name, f.dataType.simpleString().upper()) for f in typed.schema],
                                               "column_name string, data_type string")
    sums = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.sum(F.when(F.col("lost"), F.col("n"))).alias("unreadable"), F.count("value").alias("distinct_values"))
    return types.join(sums, "column_name", "left").na.fill(0).select(
        "column_name", "data_type", "row_count", "filled", "unreadable", "distinct_values")
