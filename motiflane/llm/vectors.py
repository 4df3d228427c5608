"""Whole-number vectors in blocks, and tasks that meet each block of queries with each block of rows.

A set of queries that grows with the table is neither broadcast nor joined row by row. Both
sides are packed into blocks of bounded size, and one task at a time gets one block of each.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motiflane.operators.scoring import default_partitions
from motiflane.session import save_table

# Scaled components beyond this count as this, so that every inner product fits 64 bits.
LIMIT = 1 << 20


def scale_vectors(table: DataFrame, scale: int, *others: str) -> DataFrame:
    """Saved rows ``vec_id, values, ...``: each component ``x`` as ``floor(scale * x)``.

    Rows without ``vec_id`` or ``embedding``, and those with a NULL or non-finite component,
    are left out, as are rows in which one of the ``others`` is NULL. Of rows that repeat a
    ``vec_id`` the one with the greatest values stays.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * F.lit(float(scale)))
    # NaN ranks above infinity, so one comparison finds both.
    usable = F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    values = F.transform("scaled", lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x))).cast("int"))
    rows = table.select(F.col("vec_id").cast("long"), scaled.alias("scaled"), *others).dropna(subset=["vec_id", "scaled", *others]).where(usable)
    one = rows.groupBy("vec_id").agg(F.max(F.struct(values.alias("values"), *others)).alias("row"))
    return save_table(one.select("vec_id", "row.*"), "scaled_vectors")


def matrix(table: pa.Table) -> np.ndarray:
    """The ``values`` of a block, one row each; shorter vectors end in zeros."""
    column = table.column("values").combine_chunks()
    flat, starts = column.flatten().to_numpy(), column.offsets.to_numpy()
    sizes = np.diff(starts)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def pack_blocks(rows: DataFrame, size: int, make: Callable[[pa.Table], object]) -> tuple[DataFrame, int]:
    """Saved blocks ``block, data`` of about ``size`` rows, and their number.

    ``make`` turns the rows of a block, in order of ``vec_id``, into the object that tasks get.
    """
    count = max(1, math.ceil(rows.count() / size))

    def pack(block: pa.Table) -> pa.Table:
        made = pickle.dumps(make(block.sort_by("vec_id")))
        return pa.table({"block": block.column("block").slice(0, 1), "data": pa.array([made], pa.binary())})

    numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long")))
    return save_table(numbered.groupBy("block").applyInArrow(pack, "block long, data binary"), "vector_blocks"), count


def meet_blocks(
    queries: tuple[DataFrame, int], rows: tuple[DataFrame, int], answer: Callable[[object, object], dict[str, np.ndarray]], schema: str
) -> DataFrame:
    """What ``answer`` gives for each pair of a query block and a row block, as arrays by column."""
    (asking, n_asking), (asked, n_asked) = queries, rows
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    pairs = asking.select(F.col("block").alias("q"), every(n_asked).alias("r"), F.lit(0).alias("side"), "data").union(
        asked.select(every(n_asking).alias("q"), F.col("block").alias("r"), F.lit(1).alias("side"), "data")
    )

    def run(pair: pa.Table) -> pa.Table:
        sides = {side: pickle.loads(data) for side, data in zip(pair.column("side").to_pylist(), pair.column("data").to_pylist())}
        columns = answer(sides[0], sides[1]) if len(sides) == 2 else {}
        return pa.table({name: pa.array(columns.get(name, []), pa.int64()) for name in schema.replace(" long", "").split(", ")})

    # A stated number keeps these small but slow groups from being put together in few tasks.
    return pairs.repartition(default_partitions(pairs), "q", "r").groupBy("q", "r").applyInArrow(run, schema)
