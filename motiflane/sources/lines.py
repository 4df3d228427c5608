"""Reading the line tables a search runs on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def distinct_lines(dna_lines: DataFrame, keep_null: bool = False) -> DataFrame:
    """One row per (source_file, line_no): the lines a search counts.

    A file part delivered again repeats its rows exactly (equal in every
    column), so a plain ``distinct`` over the selected columns removes the
    copies. It is a hash aggregate that runs partially before its shuffle,
    which collapses even a huge group of copies inside the map tasks without
    sorting. NULL sequences are dropped unless ``keep_null``.
    """
    rows = dna_lines if keep_null else dna_lines.where(F.col("sequence").isNotNull())
    return rows.distinct()


def search_lines(spark: SparkSession, base: str, columns: tuple[str, ...] = ("source_file", "line_no", "collection", "sequence")) -> DataFrame:
    """The distinct, non-NULL lines of ``dna_lines`` under ``base``, pruned to ``columns``."""
    df = read_table(spark, base, "dna_lines").select(*columns)
    return distinct_lines(df)
