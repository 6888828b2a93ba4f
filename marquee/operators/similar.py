"""Texts within a few edits of each other, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

GRAM = 3
# Longer texts have too many variants with two letters missing; they are found by their grams.
LONGEST_VARIED = 40


def near_texts(texts: DataFrame, col: str, min_length: dict[int, int], longest_varied: int = LONGEST_VARIED) -> DataFrame:
    """(left, right, distance) for all pairs of different texts in ``col`` within the allowed edit distance.

    ``min_length`` gives, for each distance, how long the longer text of a pair
    must be. ``left`` is the lesser in binary order. NULL and empty texts match nothing.
    """
    most = max(min_length)
    words = materialize(texts.select(F.col(col).alias("text")).where(F.col(col) != "").distinct())
    words = words.withColumn("size", F.length("text"))
    # Texts that can only be part of pairs one edit apart need fewer variants and grams.
    edits = F.lit(1)
    for distance, longer in sorted(min_length.items()):
        edits = F.when(F.col("size") >= longer - distance, distance).otherwise(edits)
    words = words.withColumn("edits", edits)
    if most > 2:
        longest_varied = 0  # variants with more letters missing would be too many
    candidates = sharing_variants(words.where(F.col("size") <= longest_varied))
    candidates = candidates.unionByName(sharing_grams(words.where(F.col("size") > longest_varied - most), most))
    measured = candidates.withColumn("distance", F.levenshtein("left", "right", most))
    longest = F.greatest(F.length("left"), F.length("right"))
    allowed = F.lit(False)
    for distance, longer in min_length.items():
        allowed |= (F.col("distance") == distance) & (longest >= longer)
    return measured.where(allowed).distinct()


def pairs_by(keyed: DataFrame, key: str) -> DataFrame:
    """(left, right) for the texts that share a ``key``, once for each key."""
    left, right = (keyed.select(key, F.col("text").alias(side)) for side in ("left", "right"))
    # Few texts have many keys, so neither side is broadcast.
    return left.join(right.hint("merge"), key).where(F.col("left") < F.col("right")).select("left", "right")


def sharing_variants(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` that become equal when each loses at most ``edits`` letters.

    Texts within as many edits always do, and few others. So the work grows
    with the number of texts, even if all are made of the same syllables.
    """
    # The letters at i and j go: none if both are 0, one if they are equal.
    first = words.select("*", F.explode(F.sequence(F.lit(0), "size")).alias("i"))
    one = (F.col("i") == 0) | (F.col("edits") == 1)
    both = first.select("text", "i", F.explode(F.when(one, F.array("i")).otherwise(F.sequence("i", "size"))).alias("j"))
    variant = F.expr("concat(substr(text, 1, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))")
    return pairs_by(both.select("text", F.xxhash64(variant).alias("variant")), "variant")


def sharing_grams(words: DataFrame, most: int) -> DataFrame:
    """Pairs of ``words`` of similar length that share one of their rarest three-letter grams.

    An edit changes at most three of a text's grams. So with the grams of all
    texts in one order, two texts within ``d`` edits share one of their first
    ``3 d + 1``. Rare grams come first in that order, which keeps a word that
    most texts hold out of the join.
    """
    padded = F.concat(F.lit("^" * (GRAM - 1)), F.col("text"), F.lit("$" * (GRAM - 1)))
    grams = F.transform(F.sequence(F.lit(1), F.length(padded) - GRAM + 1), lambda at: padded.substr(at, F.lit(GRAM)))
    # A gram that a text repeats counts as another one each time.
    numbered = F.transform(grams, lambda g, at: F.concat(g, F.size(F.filter(F.slice(grams, 1, at + 1), lambda x: x == g)).cast("string")))
    exploded = words.select("text", "edits", F.explode(numbered).alias("gram"))
    counts = exploded.groupBy("gram").agg(F.count("*").alias("n"))
    ordered = exploded.join(counts, "gram").groupBy("text", "edits").agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    prefix = materialize(ordered.select("text", F.explode(F.slice("grams", F.lit(1), GRAM * F.col("edits") + 1)["gram"]).alias("gram")))
    return pairs_by(prefix, "gram").where(F.abs(F.length("left") - F.length("right")) <= most)
