"""Values over time: how long each one held, and which one held at a given moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_periods(seen: DataFrame, keys: list[str], value: str, at: str) -> DataFrame:
    """(keys, value, valid_from, valid_to) for each longest run of sightings of one value.

    ``seen`` has a value, never NULL, per key and time. A period lasts until
    the first sighting of another value; the latest one has no end. Only
    the sightings that begin a period are kept before the ends are looked up.
    """
    order = Window.partitionBy(*keys).orderBy(at)
    begins = seen.select(*keys, value, at, F.lag(value).over(order).alias("__before")).where(~F.col("__before").eqNullSafe(F.col(value)))
    return begins.select(*keys, value, F.col(at).alias("valid_from"), F.lead(at).over(order).alias("valid_to"))


def as_of_join(asked: DataFrame, seen: DataFrame, key: str, asked_at: str, seen_at: str, tie: str, value: Column) -> DataFrame:
    """``asked`` with column ``found``: ``value`` of the key's latest row in ``seen`` at or before ``asked_at``.

    Of rows seen at the same time the largest ``tie`` counts. ``found`` is NULL
    without such a row, or without a key. Both sides are put in order of time
    once per key, so the work doesn't grow with the pairs of moments;
    equal questions are asked once.
    """
    asked = asked.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(asked_at).alias("at"))
    no_value = F.lit(None).cast(seen.select(value.alias("v")).schema["v"].dataType)
    no_tie = F.lit(None).cast(seen.schema[tie].dataType)
    moments = asked.where("key is not null").select("key", "at").distinct()
    events = seen.select(F.col(key).alias("key"), F.col(seen_at).alias("at"), F.lit(0).alias("side"), F.col(tie).alias("tie"), value.alias("v"))
    events = events.unionByName(moments.select("key", "at", F.lit(1).alias("side"), no_tie.alias("tie"), no_value.alias("v")))
    so_far = Window.partitionBy("key").orderBy("at", "side", "tie").rowsBetween(Window.unboundedPreceding, 0)
    answers = events.withColumn("found", F.last("v", ignorenulls=True).over(so_far)).where("side = 1").select("key", "at", "found")
    known = asked.where("key is not null").join(answers, ["key", "at"], "left").select("row.*", "found")
    return known.unionByName(asked.where("key is null").select("row.*", no_value.alias("found")))
