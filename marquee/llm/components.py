"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import stored

HOT_PARTS = 200  # keys with more than this part of all rows are joined apart


def join_counted(rows: DataFrame, values: DataFrame, key: str, total: int, how: str = "inner") -> DataFrame:
    """``rows`` joined on ``key`` to ``values``, whose column ``n`` says how many of the ``total`` rows have each key.

    The values of keys with more than 1/200 of all rows, fewer than 200, are
    sent to the rows. So no task gets all rows of a frequent key. ``how``:
    inner or left. Null keys match nothing.
    """
    hot = F.col("n") * HOT_PARTS > total
    few = F.broadcast(values.where(hot))
    rest = rows.join(few, key, "left_anti").join(values.where(~hot), key, how)
    return rows.join(few, key).unionByName(rest).drop("n")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); component: its smallest node.

    Alternates two steps that tie every node to its smallest neighbour, first
    for larger neighbours, then for smaller ones, until nothing changes. The
    number of edges never grows, and each step is stored. Edges with a null
    end and loops are left out; repeated edges and an empty table are fine.
    """
    links = _tidy(edges.select("a", "b"))
    links, before = stored(links, "links"), None
    while before != (state := _state(links)) and state[0]:
        larger = stored(_large_star(links, state[0]), "links")
        links, before = stored(_small_star(larger, larger.count()), "links"), state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("a", "m"))
    return _tidy(join_counted(both, least, "a", 2 * total).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    tied = join_counted(links, least, "a", total).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(tied.unionByName(least.select("a", F.col("m").alias("b"))))
