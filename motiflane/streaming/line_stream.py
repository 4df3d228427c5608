"""Keeping scores and counts up to date while sequence lines arrive as a stream.

Lines are read with Structured Streaming. A streaming ``dropDuplicates`` on
(source_file, line_no) keeps every line key seen so far in the checkpointed
state store, so a copy of a line adds nothing however late it arrives. Each
micro-batch of new lines is scored and merged into a stored table; merges
write a new snapshot per batch id (overwritten if the batch is replayed after
a failure), which makes them idempotent. Re-running with the same ``root``
resumes from the checkpoint.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.functions.expressions import motif_from_code
from motiflane.operators.scoring import consensus, partial_scores
from motiflane.plans.collections import utc_day
from motiflane.session import scratch_path
from motiflane.sources.lines import read_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the complete snapshots of a table (those with a success marker)."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (optionally older than batch ``before``), or None."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(posixpath.join(table, f"v={versions[-1]}"))


def write_snapshot(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(table, f"v={batch_id}"))


def line_stream(spark: SparkSession, base: str, max_files_per_trigger: int = 64) -> DataFrame:
    """``dna_lines`` read as a stream of new rows, without repeated (source_file, line_no).

    Reads every file named like the table, and all files of folders named so.
    """
    schema = read_table(spark, base, "dna_lines").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{base.rstrip('/')}/dna_lines*.parquet")
    return stream.dropDuplicates(["source_file", "line_no"])


def _run(stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _merge_totals(batch: DataFrame, table: str, batch_id: int, k: int) -> DataFrame:
    spark = batch.sparkSession
    parts = partial_scores(batch.where(F.col("sequence").isNotNull()), k, by=["collection"])
    new = parts.groupBy("collection", "code").agg(F.sum("partial").alias("total_distance"))
    prev = latest_snapshot(spark, table, before=batch_id)
    merged = new if prev is None else prev.unionByName(new).groupBy("collection", "code").agg(F.sum("total_distance").alias("total_distance"))
    write_snapshot(merged, table, batch_id)
    return spark.read.parquet(posixpath.join(table, f"v={batch_id}"))


def _merge_counts(batch: DataFrame, table: str, batch_id: int) -> None:
    spark = batch.sparkSession
    new = batch.where(F.col("sequence").isNotNull()).groupBy("collection").agg(F.count(F.lit(1)).alias("n_lines"))
    prev = latest_snapshot(spark, table, before=batch_id)
    merged = new if prev is None else prev.unionByName(new).groupBy("collection").agg(F.sum("n_lines").alias("n_lines"))
    write_snapshot(merged, table, batch_id)


def incremental_scores(spark: SparkSession, base: str, root: str | None = None, k: int = 4) -> DataFrame:
    """Per-collection totals of every k-letter candidate, kept up to date from the line stream.

    Returns the scores table after all available lines are processed.
    """
    root = root or scratch_path(spark, "stream_scores")
    table = posixpath.join(root, "scores")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_totals(batch, table, batch_id, k)

    _run(line_stream(spark, base), root, handle)
    scores = latest_snapshot(spark, table)
    if scores is None:
        return spark.createDataFrame([], "collection string, motif string, total_distance bigint")
    return scores.select("collection", motif_from_code("code", k).alias("motif"), "total_distance")


def streaming_consensus_by_collection(spark: SparkSession, base: str, root: str | None = None, k: int = 6) -> DataFrame:
    """Each collection's consensus, maintained as lines stream in.

    After every batch the current consensus of each collection is written as
    its own snapshot; the final one is returned with line counts.
    """
    root = root or scratch_path(spark, "stream_consensus")
    scores_table = posixpath.join(root, "scores")
    counts_table = posixpath.join(root, "line_counts")
    consensus_table = posixpath.join(root, "consensus")

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = _merge_totals(batch, scores_table, batch_id, k)
        _merge_counts(batch, counts_table, batch_id)
        best = consensus(totals, ["collection"]).select("collection", motif_from_code("code", k).alias("motif"), "total_distance")
        write_snapshot(best, consensus_table, batch_id)

    _run(line_stream(spark, base), root, handle)
    best = latest_snapshot(spark, consensus_table)
    counts = latest_snapshot(spark, counts_table)
    if best is None or counts is None:
        return spark.createDataFrame([], "collection string, motif string, total_distance bigint, n_lines bigint")
    return best.join(counts, "collection").select("collection", "motif", "total_distance", "n_lines")


def streaming_daily_arrivals(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Lines, files and NULL lines per collection and UTC day of file time, from the line stream.

    Late files are simply merged into their day; nothing is dropped for lateness.
    """
    root = root or scratch_path(spark, "stream_arrivals")
    counts_table = posixpath.join(root, "day_counts")
    files_table = posixpath.join(root, "day_files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_day("file_time"))
        new = rows.groupBy("collection", "day").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("sequence").isNull().cast("long")).alias("n_null")
        )
        prev = latest_snapshot(spark, counts_table, before=batch_id)
        merged = new if prev is None else prev.unionByName(new).groupBy("collection", "day").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("n_null").alias("n_null")
        )
        write_snapshot(merged, counts_table, batch_id)
        files = rows.select("collection", "day", "source_file").distinct()
        prev_f = latest_snapshot(spark, files_table, before=batch_id)
        write_snapshot(files if prev_f is None else prev_f.unionByName(files).distinct(), files_table, batch_id)

    _run(line_stream(spark, base), root, handle)
    counts = latest_snapshot(spark, counts_table)
    files = latest_snapshot(spark, files_table)
    if counts is None or files is None:
        return spark.createDataFrame([], "collection string, day date, n_lines bigint, n_files bigint, n_null bigint")
    n_files = files.groupBy("collection", "day").agg(F.count(F.lit(1)).alias("n_files"))
    return counts.join(n_files, ["collection", "day"]).select("collection", "day", "n_lines", "n_files", F.col("n_null").cast("long").alias("n_null"))
