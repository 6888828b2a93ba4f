"""Left lookups that swap natural values for dimension keys.

Dimension sides are never hinted blindly: ``checked_broadcast`` counts a
side and broadcasts it only below a row limit. Sides that grow with the
titles or people are joined by sorting (``joined_by_sorting``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sides up to this many rows may be broadcast after a count proves the bound.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count shows at most ``max_rows`` rows.

    Costs one small job; use it where the planner cannot estimate the size
    of the side (a derived plan). For a side read straight from files the
    planner's own size check (``spark.sql.autoBroadcastJoinThreshold``, then
    adaptive execution's run-time statistics) already decides.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def joined_by_sorting(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that is never broadcast.

    Columns of ids and numbers take little room in files and shuffles. So
    Spark may broadcast a million rows, which fill hundreds of MB in the driver.
    """
    return df.hint("merge")


def membership_flags(df: DataFrame, key: str, members: DataFrame, member_key: str, label_col: str,
                     labels: dict[str, str]) -> DataFrame:
    """Add one BOOLEAN column per label: does ``members`` list the key under it.

    ``labels`` maps a label value (such as a platform) to the output column.
    Members are first reduced to one row per key with a conditional ``max``
    (a partial aggregate, so repeats collapse before the shuffle), then
    joined once. Rows with a NULL key or another label are ignored.
    """
    flags = [F.max(F.when(F.col(label_col) == F.lit(v), F.lit(True))).alias(name)
             for v, name in labels.items()]
    per_key = (members.where(F.col(member_key).isNotNull() & F.col(label_col).isin(*labels.keys()))
               .groupBy(F.col(member_key).alias("__mk")).agg(*flags))
    joined = df.join(joined_by_sorting(per_key), df[key] == per_key["__mk"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         *[F.coalesce(per_key[name], F.lit(False)).alias(name) for name in labels.values()])


def spread_missing(df: DataFrame, value: Column) -> Column:
    """``value``, or where it is NULL a text that matches nothing and differs by row.

    In a left join all NULL keys would meet in one task. The text begins with
    a character that no stored value starts with.
    """
    return F.coalesce(value.cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*[df[c] for c in df.columns]).cast("string")))


def lookup_key(df: DataFrame, value: Column, dim: DataFrame, dim_value: str, dim_key: str,
               out_col: str, default: int | None = 1, is_missing: Column | None = None) -> DataFrame:
    """Swap a natural value for a dimension key.

    ``value`` is the expression matched exactly against ``dim[dim_value]``;
    unmatched rows get ``default``; rows where ``is_missing`` holds get
    ``default`` without a match. Missing values are spread over all tasks.
    """
    probe = value if is_missing is None else F.when(~is_missing, value)
    tmp = f"__lk_{out_col}"
    d = dim.select(F.col(dim_value).alias(f"{tmp}_v"), F.col(dim_key).alias(f"{tmp}_k"))
    joined = df.join(d, spread_missing(df, probe) == d[f"{tmp}_v"].cast("string"), "left")
    key = d[f"{tmp}_k"]
    if default is not None:
        key = F.coalesce(key, F.lit(default))
    return joined.select(*[df[c] for c in df.columns if c != out_col], key.cast("int").alias(out_col))


def lookup_null_safe(df: DataFrame, on: dict[str, str], dim: DataFrame, dim_key: str, out_col: str,
                     default: int | None = 1) -> DataFrame:
    """Match several columns with NULL equal to NULL (``<=>``).

    ``on`` maps the row's columns to the dimension's columns. A small dimension
    is broadcast, as rows without any value would meet in one task otherwise.
    """
    ren = {v: f"__ns_{v}" for v in on.values()}
    d = dim.select(*[F.col(v).alias(ren[v]) for v in on.values()], F.col(dim_key).alias("__ns_key"))
    d = checked_broadcast(d)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(d[ren[v]]) for k, v in on.items()])
    joined = df.join(d, cond, "left")
    key = d["__ns_key"] if default is None else F.coalesce(d["__ns_key"], F.lit(default))
    return joined.select(*[df[c] for c in df.columns if c != out_col], key.cast("int").alias(out_col))


def lookup_with_overrides(df: DataFrame, value: Column, dim: DataFrame, dim_value: str, dim_key: str,
                          out_col: str, rules: list[tuple[Column, int]]) -> DataFrame:
    """Rules win over the lookup; otherwise the matched key, with no default
    (an unmatched value stays NULL)."""
    fired = reduce(lambda a, b: a | b, [cond for cond, _ in rules])
    d = dim.select(F.col(dim_value).alias("__ov_v"), F.col(dim_key).alias("__ov_k"))
    joined = df.join(d, spread_missing(df, F.when(~fired, value)) == d["__ov_v"], "left")
    expr = None
    for cond, key in rules:
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return joined.select(*[df[c] for c in df.columns if c != out_col],
                         expr.otherwise(d["__ov_k"]).cast("int").alias(out_col))


# A key holding at least this share of the sampled rows is treated as hot.
HOT_KEY_SHARE = 0.01
# Sampled rows used to find hot keys.
HOT_KEY_SAMPLE_ROWS = 100_000


def hot_keys(df: DataFrame, cols: list[str], share: float = HOT_KEY_SHARE,
             sample_rows: int = HOT_KEY_SAMPLE_ROWS, seed: int = 7) -> list[tuple]:
    """Key values holding at least ``share`` of the rows, from a bounded sample.

    At most ``1 / share`` keys can qualify, so the list that reaches the
    driver is bounded; NULL keys are left out (callers route them around
    the join).
    """
    n = df.count()
    if n == 0:
        return []
    fraction = min(1.0, sample_rows / n)
    sample = df.select(*cols).sample(withReplacement=False, fraction=fraction, seed=seed)
    sample = sample.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    counts = sample.groupBy(*cols).count()
    total = max(1.0, fraction * n)
    hot = counts.where(F.col("count") >= F.lit(share * total)).limit(int(1 / share) + 1).collect()
    return [tuple(r[c] for c in cols) for r in hot]


def hot_values(df: DataFrame, cols: list[str], share: float = HOT_KEY_SHARE,
               sample_rows: int = HOT_KEY_SAMPLE_ROWS, seed: int = 7) -> dict[str, list[tuple]]:
    """Hot values of several single columns, found in one sampled pass.

    Returns, per column, the values holding at least ``share`` of the rows
    (at most ``1 / share`` each), as one-element key tuples.
    """
    if not cols:
        return {}
    n = df.count()
    if n == 0:
        return {c: [] for c in cols}
    fraction = min(1.0, sample_rows / n)
    sample = df.select(*cols).sample(withReplacement=False, fraction=fraction, seed=seed)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols]))
    counts = sample.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull()).groupBy("c", "v").count()
    total = max(1.0, fraction * n)
    hot = counts.where(F.col("count") >= F.lit(share * total)).limit(len(cols) * (int(1 / share) + 1)).collect()
    out: dict[str, list[tuple]] = {c: [] for c in cols}
    for r in hot:
        out[r["c"]].append((r["v"],))
    return out


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when a count shows at most ``max_rows`` rows (broadcastable)."""
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return df.count() <= limit


def split_hot_join(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str],
                   how: str = "inner", hot: list[tuple] | None = None, right_small: bool | None = None) -> DataFrame:
    """Equi-join that sends hot keys of ``left`` through a broadcast.

    Rows whose key is hot (see ``hot_keys``) are joined against only the
    right rows of those keys, which are few and broadcast; the other rows
    take the ordinary shuffle join, where no key is large any more. When a
    count shows ``right`` is small, it is simply broadcast (a broadcast join
    has no skewed partition). The column names of ``right`` must not occur
    in ``left``. ``hot`` and ``right_small`` may be passed
    when the caller has already computed them. The result equals
    ``left.join(right, keys, how)`` for inner and left joins.
    """

    def cond(l_df: DataFrame, r_df: DataFrame):
        return reduce(lambda a, b: a & b, [l_df[lc] == r_df[rc] for lc, rc in zip(left_cols, right_cols)])

    small = is_small(right) if right_small is None else right_small
    if small:
        return left.join(F.broadcast(right), cond(left, right), how)
    large = joined_by_sorting(right)
    keys = hot_keys(left, left_cols) if hot is None else hot
    types = dict(left.dtypes)
    salt_col = next((c for c in left_cols if types[c] == "string"), None)
    if salt_col is None or not keys and how != "left":
        return left.join(large, cond(left, right), how)
    if not keys:
        spread_left = left.withColumn("__salted", spread_missing(left, F.col(salt_col)))
        return spread_left.join(large, reduce(lambda a, b: a & b, [
            spread_left["__salted" if lc == salt_col else lc] == right[rc] for lc, rc in zip(left_cols, right_cols)]), "left").drop("__salted")

    def is_hot(cols: list[str]):
        return reduce(lambda a, b: a | b, [reduce(lambda x, y: x & y, [F.col(c) == F.lit(v) for c, v in zip(cols, k)])
                                           for k in keys])

    # Hot rows find their match in a broadcast of the few right rows of the
    # hot keys. For the shuffle join their key is replaced by a value that
    # matches nothing and spreads them over all partitions (a hash of the
    # row behind a character no stored key starts with), so no partition
    # receives a hot key. One side matches at most, so coalescing is exact.
    names = right.columns
    hot_right = right.where(is_hot(right_cols)).select(*[F.col(c).alias(f"__h_{c}") for c in names])
    first = left.join(F.broadcast(hot_right), reduce(lambda a, b: a & b, [
        left[lc] == hot_right[f"__h_{rc}"] for lc, rc in zip(left_cols, right_cols)]), "left")
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    salted = F.when(F.coalesce(is_hot(left_cols), F.lit(False)), spread).otherwise(spread_missing(left, F.col(salt_col)))
    first = first.withColumn("__salted", salted)
    cold_cond = reduce(lambda a, b: a & b, [
        (first["__salted"] if lc == salt_col else first[lc]) == F.col(rc) for lc, rc in zip(left_cols, right_cols)])
    second = first.join(large, cold_cond, "left")
    matched = F.col(f"__h_{right_cols[0]}").isNotNull() | F.col(right_cols[0]).isNotNull()
    if how == "inner":
        second = second.where(matched)
    return second.select(*[first[c] for c in left.columns],
                         *[F.coalesce(F.col(c), F.col(f"__h_{c}")).alias(c) for c in names])
