"""Sample a corpus so that its tokens meet target shares of several attributes.

Iterative proportional fitting: documents are counted into cells of equal
attributes, and the cells' weights are scaled to one attribute's target shares
after the other until all of them fit. A document is then drawn with a chance
in proportion to its cell's weight.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import stored

NONE = "(none)"  # the value of a missing attribute


def smoothed_shares(cells: DataFrame, name: str, exponent: float) -> DataFrame:
    """Targets for ``name``: its token shares raised to ``exponent``. 1 keeps them, 0 makes them equal."""
    shares = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    return shares.where("share > 0")


def given_shares(cells: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Targets in proportion to ``weights``, by value. A value without a weight gets nothing."""
    return cells.sparkSession.createDataFrame([(value, float(weight)) for value, weight in weights.items()], "value string, share double")


def count_cells(docs: DataFrame, names: list[str], tokens: str) -> DataFrame:
    return docs.groupBy(*names).agg(F.sum(tokens).cast("double").alias("tokens")).where("tokens > 0")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, rounds: int = 50) -> DataFrame:
    """Add ``weight`` to ``cells`` so that weighted tokens meet all ``targets``.

    ``targets``: by column name, a table (value, share). Shares are scaled to
    sum to 1 over the values that occur; values without a share get weight 0.
    The weighted tokens sum to the tokens there are. Stops when every value is
    within ``tolerance`` of its target, or after ``rounds``; targets that
    contradict each other end in a compromise, and a warning tells the gap.
    """
    if not targets:
        return cells.withColumn("weight", F.lit(1.0))
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    names = cells.columns
    goals = {}
    for name, shares in targets.items():
        present = shares.select(F.col("value").alias(name), "share").join(cells.select(name).distinct(), name)
        whole = present.agg(F.sum("share").alias("whole"))
        goals[name] = stored(present.join(F.broadcast(whole)).select(name, (F.col("share") / F.col("whole") * total).alias("goal")), "goals")
    cells = stored(cells.withColumns({"weight": F.lit(1.0), "off": F.lit(0.0)}), "cells")
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for name, goal in goals.items():
            mass = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("mass")).join(goal, name, "left")
            factor = mass.select(name, F.when(F.col("mass") > 0, F.coalesce("goal", F.lit(0.0)) / F.col("mass")).otherwise(0.0).alias("factor"))
            cells = cells.join(factor, name).select(*names, (F.col("weight") * F.col("factor")).alias("weight"), F.greatest(
                "off", F.when(F.col("factor") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0)).alias("off"))
        cells = stored(cells, "cells")
        off = cells.agg(F.max("off")).first()[0] or 0
        if off <= tolerance:
            break
    else:
        warnings.warn(f"after {rounds} rounds a target is still off by {off:.1%}", stacklevel=2)
    return cells.drop("off")


def sample(docs: DataFrame, names: dict[str, Column], tokens: Column, targets: dict[str, float | dict[str, float]], share: float,
           id_col: str = "doc_id", seed: int = 0, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Draw documents so that about ``share`` of all tokens remain, in the target mix.

    ``names``: the attributes and how they are computed; ``targets``: for each
    one the weights of its values, or how far its token shares are evened out
    (1 keeps them, 0 makes them equal). Returns the drawn rows of
    ``docs``, or their columns ``keep``, with the attributes, ``n_tokens``,
    ``chance`` and ``repeats``. Attributes and tokens are computed once and
    stored with these columns.
    Where the mix asks for more tokens of a cell than there are, all its
    documents stay, and ``repeats`` above 1 says how often to train on them.
    Weighted by ``repeats``, the expected tokens meet the targets. A missing
    attribute counts as a value of its own. The draw depends on id and seed
    only, so repeated rows stay or go together; where the id is missing, the
    text takes its place if ``docs`` has one. Rows without tokens go.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    digest = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    if text_col in docs.columns:
        digest = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), F.col(text_col))).otherwise(digest)
    new = {name: F.coalesce(value.cast("string"), F.lit(NONE)) for name, value in names.items()}
    new |= {"n_tokens": F.coalesce(tokens, F.lit(0)).cast("long"), "chance": F.shiftrightunsigned(digest, 11) / F.lit(float(1 << 53))}
    kept = [name for name in (docs.columns if keep is None else keep) if name.lower() not in {*map(str.lower, new), "repeats"}]
    rows = stored(docs.withColumns(new).select(*kept, *new).where("n_tokens > 0"), "attributes")
    cells = stored(count_cells(rows, list(names), "n_tokens"), "counts")
    weights = rake(cells, {name: given_shares(cells, targets[name]) if isinstance(targets[name], dict) else smoothed_shares(cells, name, targets[name])
                           for name in names})
    # Up to here ``chance`` is the draw, from 0 to 1, and ``repeats`` how much of a cell the mix asks for.
    drawn = rows.join(weights.select(*names, (F.col("weight") * share).alias("repeats")), list(names)).where("chance < repeats")
    return drawn.withColumns({"chance": F.least("repeats", F.lit(1.0)), "repeats": F.greatest("repeats", F.lit(1.0))})
