"""Best-ranked labels and canonical spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import fold_text, match_key
from marquee.operators.keys import dedupe_by_key
from marquee.operators.lookups import spread_missing

# Rankings up to this many entries are applied as a literal map in every row
# (no join, no shuffle); a count proves the bound first.
RANKING_LITERAL_MAX = 10_000


def top_priority_label(df: DataFrame, id_col: str, labels: Column, ranking: DataFrame,
                       label_col: str = "award", rank_col: str = "rank", out_col: str = "best") -> DataFrame:
    """Each row's label with the smallest rank; NULL when none is ranked.

    Labels match the ranking exactly. A small ranking is applied as a map
    literal inside the row's own expression; a large one is joined after
    exploding the labels and folded back with ``min_by`` per id.
    """
    pairs = ranking.select(label_col, rank_col).limit(RANKING_LITERAL_MAX + 1).collect()
    if len(pairs) <= RANKING_LITERAL_MAX:
        table = F.create_map(*[x for r in pairs for x in (F.lit(r[label_col]), F.lit(r[rank_col]))]) \
            if pairs else F.create_map().cast("map<string,int>")
        scored = F.transform(labels, lambda x: F.struct(F.try_element_at(table, x).alias("r"), x.alias("a")))
        ranked = F.filter(scored, lambda s: s["r"].isNotNull())
        best = F.array_min(ranked)["a"]
        return df.withColumn(out_col, best)
    exploded = df.select(F.col(id_col).alias("__id"), F.explode_outer(labels).alias("__l"))
    r = ranking.select(F.col(label_col).alias("__l"), F.col(rank_col).alias("__r"))
    best = (exploded.join(r, "__l", "inner").groupBy("__id")
            .agg(F.min_by("__l", "__r").alias(out_col)))
    return df.join(best, df[id_col] == best["__id"], "left").drop("__id")


def canonical_spelling(members: DataFrame, col: str) -> DataFrame:
    """Group spellings by a folded match key and pick the shortest member.

    Output: ``col``, ``match_key``, ``canonical``. A member with an empty match
    key (no Latin letter or digit) is its own canonical spelling. Members must
    be distinct; folding runs once per member.
    """
    keyed = members.select(F.col(col), match_key(fold_text(F.col(col))).alias("match_key"))
    choice = (keyed.where(F.col("match_key") != "")
              .groupBy("match_key")
              .agg(F.min(F.struct(F.length(col).alias("len"), F.col(col).alias("name"))).alias("__c"))
              .select("match_key", F.col("__c.name").alias("canonical")))
    # Members without a match key are spread over all tasks instead of meeting in one.
    probe = spread_missing(keyed, F.nullif(F.col("match_key"), F.lit("")))
    out = keyed.withColumn("__probe", probe).join(choice.withColumnRenamed("match_key", "__probe"), "__probe", "left")
    return out.select(col, "match_key", F.coalesce(F.col("canonical"), F.col(col)).alias("canonical"))


__all__ = ["canonical_spelling", "dedupe_by_key", "top_priority_label"]
