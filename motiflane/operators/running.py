"""Running sums and dense numbers over ordered rows, without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motiflane.session import save_table


def ordered_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Save ``df`` cut into consecutive ranges of ``order``, numbered by ``_block``.

    Range boundaries come from a sample, so they are saved with the rows: every
    later step sees the same blocks.
    """
    cut = df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
    return save_table(cut, "ordered_blocks")


def add_running_sum(df: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = (), name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the rows that come earlier in ``order`` within ``by``.

    The rows are cut into ranges; each range adds up its own rows, and the ranges'
    totals (one row per range and group) give the offsets. A group holding a third
    of all rows is therefore summed by many tasks. ``by`` columns must not be NULL,
    and ``order`` must tell the rows of a group apart for a repeatable result.
    """
    by = list(by)
    blocks = ordered_blocks(df, [*by, *order])
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocks.groupBy(*by, "_block")
        .agg(F.sum(value).alias("_total"))
        .select(*by, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(*by, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, [*by, "_block"])
        .withColumn(name, (F.col("_offset") + F.col("_inside")).cast("long"))
        .drop("_block", "_offset", "_inside")
    )


def add_row_number(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "row_number") -> DataFrame:
    """Add the 0-based dense position of each row in ``order`` within ``by``."""
    return add_running_sum(df.withColumn("_one", F.lit(1)), "_one", order, by, name).drop("_one")
