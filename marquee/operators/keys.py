"""Ordered numbering that scales: gap-free keys, positions within groups, ranks.

A global ``row_number()`` over an unpartitioned window moves every row into a
single task. Instead the rows are cut into ordered buckets whose boundaries
come from a bounded random sample of the ordering key:

1. ``bucket`` is found for every row by a binary search over the boundaries,
   written as a tree of native comparisons (no Python per row).
2. Row counts per bucket (and per group) are aggregated; their running totals
   give each bucket's offset. Buckets follow the order of the groups, so that
   table has at most ``buckets + groups`` rows. It is joined back.
3. Inside a bucket, ``row_number`` (or a running sum) over a window
   partitioned by the bucket finishes the job.

The result equals a global window, does not depend on the partitioning of
the input, and no task holds more than one bucket of rows. The ordering key
must be unique (a total order); callers add tie-breaking columns otherwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cmp_to_key, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.lookups import BROADCAST_MAX_ROWS, joined_by_sorting
from marquee.session import materialize

# Inputs up to this many rows are numbered in one bucket; a count proves the
# bound before that choice is made.
SINGLE_BUCKET_ROWS = 1000
# Upper bound on rows per bucket for very large inputs.
MAX_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096
# Sampled keys per bucket when choosing boundaries.
SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class Order:
    """One sort key: a column, its direction and where NULLs go."""

    col: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        if self.nulls_first is None:
            return self.ascending
        return self.nulls_first

    def sort_expr(self) -> Column:
        c = F.col(self.col)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()


def asc(col: str, nulls_first: bool = True) -> Order:
    return Order(col, True, nulls_first)


def desc(col: str, nulls_first: bool = False) -> Order:
    return Order(col, False, nulls_first)


def _as_orders(order_by) -> list[Order]:
    if isinstance(order_by, (str, Order)):
        order_by = [order_by]
    return [o if isinstance(o, Order) else asc(o) for o in order_by]


def _before(o: Order, value) -> Column:
    """True when the row's value sorts strictly before ``value`` under ``o``."""
    c = F.col(o.col)
    if value is None:
        return F.lit(False) if o.nulls_go_first else c.isNotNull()
    cmp = (c < F.lit(value)) if o.ascending else (c > F.lit(value))
    if o.nulls_go_first:
        return c.isNull() | cmp
    return c.isNotNull() & cmp


def _same(o: Order, value) -> Column:
    c = F.col(o.col)
    return c.isNull() if value is None else (c.isNotNull() & (c == F.lit(value)))


def _key_before(orders: list[Order], boundary: tuple) -> Column:
    """Lexicographic 'row key < boundary' as one native boolean expression."""
    terms = []
    for i, o in enumerate(orders):
        prefix = [_same(orders[j], boundary[j]) for j in range(i)]
        terms.append(reduce(lambda a, b: a & b, prefix + [_before(o, boundary[i])]))
    return reduce(lambda a, b: a | b, terms)


def _bucket_expr(orders: list[Order], boundaries: list[tuple]) -> Column:
    """Index of the bucket holding each row: the number of boundaries <= key."""

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_key_before(orders, boundaries[mid]), node(lo, mid)).otherwise(node(mid + 1, hi))

    return node(0, len(boundaries))


def _bucket_count(n: int, parallelism: int) -> int:
    if n <= SINGLE_BUCKET_ROWS:
        return 1
    wanted = max(math.ceil(n / MAX_ROWS_PER_BUCKET), min(parallelism, math.ceil(n / SINGLE_BUCKET_ROWS)))
    return max(1, min(MAX_BUCKETS, wanted))


def _compare(orders: list[Order], a: tuple, b: tuple) -> int:
    """Compare two key tuples the way the Spark sort does (binary text order,
    NULL placement and direction per key)."""
    for o, x, y in zip(orders, a, b):
        if x == y:
            continue
        if x is None or y is None:
            first_is_null = x is None
            return -1 if first_is_null == o.nulls_go_first else 1
        less = x < y
        if not o.ascending:
            less = not less
        return -1 if less else 1
    return 0


def _choose_boundaries(df: DataFrame, orders: list[Order], buckets: int, n: int, seed: int) -> list[tuple]:
    """Pick ``buckets - 1`` ordered boundaries from a bounded random sample.

    About ``2 * SAMPLES_PER_BUCKET * buckets`` keys are sampled (the fraction
    comes from the exact row count, and a limit caps the rare overshoot);
    only they reach the driver, where they are sorted with the same rules as
    the numbering itself.
    """
    if buckets <= 1:
        return []
    wanted = SAMPLES_PER_BUCKET * buckets
    fraction = min(1.0, 2.0 * wanted / max(n, 1))
    cols = [o.col for o in orders]
    picked = df.select(*cols).sample(withReplacement=False, fraction=fraction, seed=seed).limit(8 * wanted)
    rows = sorted((tuple(r) for r in picked.collect()), key=cmp_to_key(lambda a, b: _compare(orders, a, b)))
    if not rows:
        return []
    picks = []
    for i in range(1, buckets):
        t = rows[min(len(rows) - 1, (i * len(rows)) // buckets)]
        if not picks or picks[-1] != t:
            picks.append(t)
    return picks


def ordered_prefix(df: DataFrame, order_by, out_col: str, partition_by: list[str] | None = None,
                   weight: str | None = None, start: int = 1, seed: int = 17) -> DataFrame:
    """Add ``out_col``: the running position (or running total) in sort order.

    Without ``weight``: ``start`` for the first row of each ``partition_by``
    group, then ``start + 1``... (a gap-free ``row_number``). With ``weight``:
    ``start`` plus the sum of ``weight`` over the rows strictly before.
    Groups may be heavily skewed: a hot group is spread over many buckets.
    The input is read three times (count, sample, numbering), so it is
    computed once into the shared checkpoint folder.
    """
    df = materialize(df)
    orders = _as_orders(order_by)
    groups = list(partition_by or [])
    all_orders = [asc(g) for g in groups] + orders
    spark = df.sparkSession
    n, n_groups = (df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
                   .agg(F.coalesce(F.sum("__n"), F.lit(0)), F.count(F.lit(1))).first())
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = _bucket_count(n, parallelism)
    boundaries = _choose_boundaries(df, all_orders, buckets, n, seed)
    bucket_col = "__bucket"
    bucketed = df.withColumn(bucket_col, _bucket_expr(all_orders, boundaries) if boundaries else F.lit(0))

    w_amount = F.lit(1).cast("long") if weight is None else F.coalesce(F.col(weight).cast("long"), F.lit(0))
    totals = bucketed.groupBy(bucket_col, *groups).agg(F.sum(w_amount).alias("__total"))
    before = Window.partitionBy(*groups).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(bucket_col, *groups,
                            F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    # At most buckets + groups rows: a proven bound, so broadcasting is safe.
    # Without a hint Spark may broadcast the rows to number instead.
    offsets = F.broadcast(offsets) if n_groups <= BROADCAST_MAX_ROWS else joined_by_sorting(offsets)
    if groups:
        cond = [bucketed[bucket_col] == offsets[bucket_col]] + [bucketed[g].eqNullSafe(offsets[g]) for g in groups]
        joined = bucketed.join(offsets, cond, "inner").select(bucketed["*"], offsets["__offset"])
    else:
        joined = bucketed.join(offsets, bucket_col, "inner")

    inner = Window.partitionBy(bucket_col, *groups).orderBy(*[o.sort_expr() for o in orders])
    if weight is None:
        local = F.row_number().over(inner) - 1
    else:
        running = inner.rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum(w_amount).over(running), F.lit(0))
    out = joined.withColumn(out_col, (F.col("__offset") + local + F.lit(start)))
    return out.drop(bucket_col, "__offset")


def assign_keys(df: DataFrame, order_by, key_col: str, start: int = 1) -> DataFrame:
    """Gap-free INT keys ``start, start+1, ...`` in sort order (NULLs first).

    The order must be total; numbering is then independent of input order,
    partitioning and cluster size.
    """
    out = ordered_prefix(df, order_by, key_col, start=start)
    return out.withColumn(key_col, F.col(key_col).cast("int"))


def competition_rank(df: DataFrame, order_by, rank_col: str) -> DataFrame:
    """``1 + number of rows that sort strictly before``: equal values share a
    rank and the next rank skips. Ties are collapsed first, so a value shared
    by many rows costs one row in the numbering."""
    orders = _as_orders(order_by)
    cols = [o.col for o in orders]
    df = materialize(df)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    ranked = ordered_prefix(distinct, orders, rank_col, weight="__n", start=1).drop("__n")
    # Join back on the ranked values; NULL is encoded as a flag so that a
    # widely shared value (NULL included) can be split off as a hot key.
    from marquee.operators.lookups import split_hot_join

    def keyed(d: DataFrame, prefix: str) -> DataFrame:
        return d.select("*", *[F.col(c).isNull().alias(f"{prefix}n_{c}") for c in cols],
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"{prefix}v_{c}") for c in cols])

    lk = keyed(df, "__l")
    rk = keyed(ranked.select(*cols, rank_col), "__r").drop(*cols)
    lcols = [f"__ln_{c}" for c in cols] + [f"__lv_{c}" for c in cols]
    rcols = [f"__rn_{c}" for c in cols] + [f"__rv_{c}" for c in cols]
    out = split_hot_join(lk, rk, lcols, rcols, "inner")
    return out.select(*df.columns, F.col(rank_col).cast("int").alias(rank_col))


def dedupe_by_key(df: DataFrame, key: list[str] | str, order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the least row by ``order_by`` (default: all other
    columns in table order), binary text order, NULL first, false before true.

    A struct ``min`` is a partial aggregate, so repeated keys are reduced on
    the map side before the shuffle and a hot key costs nothing extra.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = order_by or [c for c in df.columns if c not in keys]
    others = [c for c in df.columns if c not in keys and c not in rest]
    best = F.min(F.struct(*[F.col(c) for c in rest + others])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("__best")[c].alias(c) for c in rest + others]).select(*df.columns)
