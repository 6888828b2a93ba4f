"""Plan shape of the default fact: no Python step, no single task over all titles."""

import re

from marquee.plans.star import Star


def formatted_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_fact_has_no_python_and_no_unbounded_single_partition(spark, small_dir, monkeypatch):
    from marquee.operators import keys

    # Inputs at or below the threshold are numbered in a single bucket; lower
    # it so the small tables take the bucketed path checked here.
    monkeypatch.setattr(keys, "SINGLE_BUCKET_ROWS", 50)
    fact = Star.from_folder(spark, small_dir).fact
    plan = formatted_plan(fact)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    # A single-partition exchange may only carry the per-bucket totals.
    blocks = re.split(r"\n\(\d+\) ", plan)
    for block in blocks:
        if block.startswith("Exchange") and "SinglePartition" in block:
            assert "__total" in block


def test_fact_with_hot_key_split_matches_sql(spark, odd_dir, monkeypatch):
    from marquee.operators import lookups
    from marquee.plans.reference_sql import LOAD_FACT_TITLE
    from tests.compare import diff, duck_rows

    # Treat every dimension as too large to broadcast, so hot values take
    # the split path.
    monkeypatch.setattr(lookups, "BROADCAST_MAX_ROWS", 5)
    fact = Star.from_folder(spark, odd_dir).fact
    cols, expected = duck_rows(odd_dir, LOAD_FACT_TITLE)
    assert fact.columns == cols
    assert diff(fact.collect(), expected) == []
