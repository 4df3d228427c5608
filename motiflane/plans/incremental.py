"""Merging new sequence files into a stored table of per-collection totals."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.functions.expressions import motif_from_code
from motiflane.operators.scoring import partial_scores
from motiflane.plans.collections import utc_month
from motiflane.session import scratch_path
from motiflane.sources.lines import distinct_lines, read_table
from motiflane.streaming.line_stream import committed_versions, write_snapshot


def committed(spark: SparkSession, store: str) -> list[int]:
    """Versions whose keys and totals are both complete."""
    return committed_versions(spark, posixpath.join(store, "commits"))


def merged_lines(spark: SparkSession, store: str, versions: list[int]) -> DataFrame | None:
    """Keys of all lines merged by ``versions``."""
    return spark.read.parquet(*[posixpath.join(store, "merged_lines", f"v={v}") for v in versions]) if versions else None


def merge_batch(batch: DataFrame, store: str, version: int, k: int = 4) -> None:
    """Merge one batch of lines into the store, idempotently.

    Each version adds the keys of its new lines (``merged_lines``) and a full copy of the
    ``totals`` (collection, code, total_distance). Both count only once a third write, to
    ``commits``, names the version; a merge that stops before is simply done again. Lines
    already merged are removed with an anti join before scoring.
    """
    spark = batch.sparkSession
    done = [v for v in committed(spark, store) if v < version]
    merged = merged_lines(spark, store, done)
    fresh = distinct_lines(batch.select("source_file", "line_no", "collection", "sequence"))
    if merged is not None:
        fresh = fresh.join(merged, ["source_file", "line_no"], "left_anti")
    totals = partial_scores(fresh, k, by=["collection"]).withColumnRenamed("partial", "total_distance")
    if done:
        totals = totals.unionByName(spark.read.parquet(posixpath.join(store, "totals", f"v={done[-1]}")))
    write_snapshot(fresh.select("source_file", "line_no"), posixpath.join(store, "merged_lines"), version)
    write_snapshot(totals.groupBy("collection", "code").agg(F.sum("total_distance").alias("total_distance")), posixpath.join(store, "totals"), version)
    write_snapshot(spark.range(1), posixpath.join(store, "commits"), version)


def merge_collection_scores(spark: SparkSession, base: str, store: str | None = None, k: int = 4) -> DataFrame:
    """Merge the lines of dna_lines that the store lacks, month by month, and return the totals.

    Lines are told apart by file and number, so late files are merged whatever month they
    belong to, and a rerun neither counts twice nor does the work again.
    """
    store = store or scratch_path(spark, "collection_scores")
    rows = read_table(spark, base, "dna_lines").select("source_file", "line_no", "collection", "sequence", "file_time")
    rows = rows.withColumn("month", utc_month("file_time"))
    done = committed(spark, store)
    merged = merged_lines(spark, store, done)
    # Lines without a sequence are never merged, so they don't call for a batch either.
    fresh = rows.where("sequence is not null")
    fresh = fresh if merged is None else fresh.join(merged, ["source_file", "line_no"], "left_anti")
    months = [r.month for r in fresh.select("month").distinct().orderBy("month").collect()]
    for version, month in enumerate(months, max(done, default=0) + 1):
        merge_batch(rows.where(F.col("month") == F.lit(month)), store, version, k)
    done = committed(spark, store)
    if not done:
        return spark.createDataFrame([], "collection string, motif string, total_distance bigint")
    totals = spark.read.parquet(posixpath.join(store, "totals", f"v={done[-1]}"))
    return totals.select("collection", motif_from_code("code", k).alias("motif"), "total_distance")
