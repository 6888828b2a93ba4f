"""What each filter removes, for every order in which the filters can run.

Documents are counted by part and by the set of filters that they fail. A part's
counts form a tensor with one axis of length two (pass, fail) per filter. What
a filter does at a step follows by selecting pass, fail or all along each axis
and adding up, so no order needs another look at the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema, stored, utf8

CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
PARTS_AT_ONCE = 200


def short(text: bytes, words: list[bytes]) -> bool:
    return len(words) < 200


def repetitive(text: bytes, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 50 * len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    upper = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return 100 * upper > 2 * len(text.translate(None, CONTINUATION))


def symbols(text: bytes, words: list[bytes]) -> bool:
    return len(text) != len(text.translate(None, b"#$%&*|"))


# Filters on single texts by name. Each gets the text in UTF-8 and its words, and tells whether it fails.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {"A": short, "B": repetitive, "C": shouting, "D": symbols}


def failures(docs: DataFrame, filters: dict[str, Callable[[bytes, list[bytes]], bool]] = TEXT_FILTERS,
             part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, fails) per row. Bit k of ``fails`` is set if the text fails filter k.

    The bit after the last filter's tells copies: a row with a smaller id has
    the same text. So rows that share text and id are not copies of each
    other, and a row without an id is never one. Null texts and parts are empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    columns = f"id {id_type}, part string, digest binary, fails int"
    schema = arrow_schema(columns)

    def judge(batches):
        for batch in batches:
            fails = []
            for content in utf8(batch["text"]):
                words = content.split()
                fails.append(sum(fail(content, words) << bit for bit, fail in enumerate(filters.values())))
            own = [batch[name].cast(schema.field(name).type) for name in ("id", "part", "digest")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(fails, pa.int32())], schema=schema)

    judged = stored(rows.mapInArrow(judge, columns), "failures")
    # Each text's first id meets the rows by id and text, so a text with many copies is spread over all tasks.
    first = judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    copy = F.when(F.col("id").isNotNull() & F.col("is_first").isNull(), 1 << len(filters)).otherwise(0)
    known = judged.where("id is not null").join(first, ["id", "digest"], "left").select("id", "part", (F.col("fails") + copy).alias("fails"))
    return known.unionByName(judged.where("id is null").select("id", "part", "fails"))


def tally(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(part, fails, n, good, toxic): documents by part and failed filters, and how many are labelled good or toxic.

    A document with several labels has each of them; without a label it counts in n alone.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = failed.where("id is not null").join(marks, "id", "left").select("part", "fails", "good", "toxic")
    unknown = failed.where("id is null").select("part", "fails", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return known.unionByName(unknown).groupBy("part", "fails").agg(F.count("*").alias("n"), total("good"), total("toxic"))


def interactions(counts: DataFrame, names: str) -> DataFrame:
    """What every filter does at every step of every order, per part of ``counts`` (from ``tally``).

    ``names`` has one letter per filter, in the order of the bits. Returns
    part, filter_order, step and the numbers of documents kept, removed,
    redundant (failing, but gone before), unique_fails (failing this filter
    alone), good_lost, toxic_lost and shapley (removed by the step's filter,
    summed over all orders). Without documents there are no rows.
    """
    n = len(names)
    orders = list(permutations(range(n)))
    steps = [(order, k) for order in orders for k in range(n)]
    choose = lambda pick: np.array([[pick(order.index(axis), k) for axis in range(n)] for order, k in steps], np.int64)
    selections = {
        "kept": choose(lambda at, k: PASS if at <= k else ALL),
        "removed": choose(lambda at, k: FAIL if at == k else PASS if at < k else ALL),
        "failing": choose(lambda at, k: FAIL if at == k else ALL),
        "unique_fails": choose(lambda at, k: FAIL if at == k else PASS),
    }
    own = np.array([order[k] for order, k in steps])
    labels = pa.array(["".join(names[axis] for axis in order) for order, _ in steps]), pa.array([k + 1 for _, k in steps], pa.int32())
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    columns = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in numbers)}"

    def contract(tensors: np.ndarray, selection: np.ndarray) -> np.ndarray:
        """(part, n/good/toxic, step): sums over the selected half, or all, of each axis."""
        axes = list(range(2, n + 2))
        picks = [x for axis in range(n) for x in (selection[:, axis], [n + 2, axes[axis]])]
        return np.einsum(tensors, [0, 1, *axes], *picks, [0, 1, n + 2])

    def audit(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(begin, PARTS_AT_ONCE)
                tensors = np.zeros((some.num_rows, 3, 2 ** n), np.int64)
                for row, cells in enumerate(some["cells"].to_pylist()):
                    for cell in cells:
                        tensors[row, :, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
                # The first axis of the reshaped tensor is the highest bit, so the axes are turned round.
                tensors = tensors.reshape(-1, 3, *[2] * n).transpose(0, 1, *range(n + 1, 1, -1))
                found = {name: contract(tensors, selection) for name, selection in selections.items()}
                removed = found["removed"][:, 0]
                shapley = np.stack([removed[:, own == axis].sum(axis=1) for axis in range(n)], axis=1)[:, own]
                values = [found["kept"][:, 0], removed, found["failing"][:, 0] - removed, found["unique_fails"][:, 0],
                          found["removed"][:, 1], found["removed"][:, 2], shapley]
                for row, part in enumerate(some["part"].to_pylist()):
                    yield pa.RecordBatch.from_arrays([pa.array([part] * len(steps), pa.string()), *labels, *(pa.array(v[row]) for v in values)],
                                                     names=["part", "filter_order", "step", *numbers])

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(audit, columns)
