"""Searches run separately for each collection (or file, or month)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motiflane.functions.kernels import ALPHABET
from motiflane.operators.scoring import score_motifs
from motiflane.plans.common import group_consensus, report_lines
from motiflane.session import save_table
from motiflane.sources.lines import search_lines

COLLECTION_LINE = ("source_file", "line_no", "collection", "sequence")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of all collections, saved without their copies, as a search reads them several times."""
    return save_table(search_lines(spark, base, COLLECTION_LINE), "lines")


def _n_lines(lines: DataFrame, by: list[str]) -> DataFrame:
    return lines.groupBy(*by).agg(F.count(F.lit(1)).alias("n_lines"))


def motif_scores_by_collection(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Total distance of every k-letter candidate within each collection (4^k rows per collection)."""
    scores = score_motifs(_lines(spark, base), k, by=["collection"])
    return scores.select("collection", "motif", "total_distance")


def top_motifs_by_collection(spark: SparkSession, base: str, k: int = 6, top: int = 5) -> DataFrame:
    """The ``top`` best candidates of each collection, ranked by total then byte order.

    The ranking window holds exactly 4^k rows per collection, however many
    lines the collection has.
    """
    scores = score_motifs(_lines(spark, base), k, by=["collection"])
    w = Window.partitionBy("collection").orderBy("total_distance", "code")
    ranked = scores.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("collection", "rank", "motif", "total_distance")


def tied_consensus_by_collection(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Every motif sharing its collection's least total, with the size of the tie."""
    scores = score_motifs(_lines(spark, base), k, by=["collection"])
    w = Window.partitionBy("collection")
    best = scores.withColumn("_min", F.min("total_distance").over(w)).where(F.col("total_distance") == F.col("_min"))
    return best.select("collection", "motif", "total_distance", F.count(F.lit(1)).over(w).cast("int").alias("n_tied"))


def consensus_by_collection(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Consensus of every collection on its own lines, with its total and line count."""
    lines = _lines(spark, base)
    best = group_consensus(lines, k, ["collection"])
    return best.join(_n_lines(lines, ["collection"]), "collection").select("collection", "motif", "total_distance", "n_lines")


def collection_report(lines: DataFrame, k: int = 8, include_last_window: bool = False) -> DataFrame:
    """Each line aligned with its own collection's consensus."""
    best = group_consensus(lines, k, ["collection"], include_last_window)
    return report_lines(lines, best, ["collection"], include_last_window)


def consensus_distance_histogram(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """How many lines fit their collection's consensus at each distance."""
    rep = collection_report(_lines(spark, base), k)
    return rep.groupBy("collection", "min_distance").agg(F.count(F.lit(1)).alias("n_lines"))


def consensus_site_histogram(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """How many lines place their best fit to the collection consensus at each offset (-1: none)."""
    rep = collection_report(_lines(spark, base), k)
    return rep.groupBy("collection", "alignment_index").agg(F.count(F.lit(1)).alias("n_lines"))


def consensus_profile(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Letter counts at each position of the windows that best match each collection's consensus."""
    lines = _lines(spark, base)
    best = group_consensus(lines, k, ["collection"])
    rep = report_lines(lines, best, ["collection"])
    chars = F.regexp_extract_all(F.col("matched"), F.lit("(?s)."), 0)
    cells = rep.where(F.col("alignment_index") >= 0).select("collection", F.posexplode(chars).alias("position", "ch"))
    counts = cells.groupBy("collection", F.col("position").cast("int").alias("position")).agg(
        *[F.sum((F.col("ch") == c).cast("long")).alias(c) for c in ALPHABET],
        F.sum((~F.col("ch").isin(*ALPHABET)).cast("long")).alias("other"),
    )
    grid = best.select("collection", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("position"))
    out = grid.join(counts, ["collection", "position"], "left")
    return out.select("collection", "position", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*ALPHABET, "other")])


def exact_consensus_hits(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Per collection, how many lines contain the collection's consensus exactly."""
    rep = collection_report(_lines(spark, base), k)
    agg = rep.groupBy("collection", "motif").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum((F.col("min_distance") == 0).cast("long")).alias("n_exact")
    )
    return agg.withColumn("share", F.col("n_exact") / F.col("n_lines"))


def report_by_collection(spark: SparkSession, base: str, output: str | None = None, k: int = 8) -> DataFrame:
    """Per-line report of each collection's own consensus, written partitioned by collection.

    Writes Parquet under ``output`` (a new folder under the checkpoint storage
    when not given) and returns the report read back from it.
    """
    from motiflane.session import scratch_path

    # Lines lie in the order of their collections, so a task writes to few of the folders.
    lines = _lines(spark, base).repartitionByRange("collection", "source_file", "line_no")
    rep = collection_report(lines, k).select(
        "collection", "source_file", "line_no", "motif", "matched", "min_distance", "alignment_index", "total_distance"
    )
    target = output or scratch_path(spark, "report_by_collection")
    rep.write.mode("errorifexists").partitionBy("collection").parquet(target)
    back = spark.read.schema(rep.schema).parquet(target)  # keeps collections named like numbers as text
    return back.select("collection", "source_file", "line_no", "motif", "matched", "min_distance", "alignment_index", "total_distance")


def window_mode_changes(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Collections whose consensus changes when each line's final window also counts."""
    lines = _lines(spark, base)
    d = group_consensus(lines, k, ["collection"], False).select("collection", F.col("motif").alias("default_motif"), F.col("total_distance").alias("default_total"))
    t = group_consensus(lines, k, ["collection"], True).select("collection", F.col("motif").alias("textbook_motif"), F.col("total_distance").alias("textbook_total"))
    both = d.join(t, "collection")
    return both.where(F.col("default_motif") != F.col("textbook_motif")).select(
        "collection", "default_motif", "default_total", "textbook_motif", "textbook_total"
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Clean lines the way callers are advised: lower case, strip blanks and CR at both ends, drop headers."""
    # lower() turns this one letter into two characters, which would shift every later window.
    lowered = F.lower(F.replace(F.col("sequence"), F.lit("\u0130"), F.lit("i")))
    cleaned = F.regexp_replace(lowered, r"^[ \t\r]+|[ \t\r]+\z", "")
    out = lines.withColumn("sequence", cleaned)
    return out.where(~F.col("sequence").startswith(">"))


def normalized_consensus_by_collection(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Consensus per collection after normalizing the lines."""
    lines = normalize_lines(_lines(spark, base))
    best = group_consensus(lines, k, ["collection"])
    return best.join(_n_lines(lines, ["collection"]), "collection").select("collection", "motif", "total_distance", "n_lines")


def consensus_per_file(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Consensus of every sequence file on its own, to spot files that disagree with their collection."""
    lines = _lines(spark, base)
    by = ["source_file", "collection"]
    best = group_consensus(lines, k, by)
    return best.join(_n_lines(lines, by), by).select("source_file", "collection", "motif", "total_distance", "n_lines")


def utc_month(ts: str) -> F.Column:
    """First day of the UTC calendar month of a timestamp, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def utc_day(ts: str) -> F.Column:
    """UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def monthly_consensus_by_collection(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Consensus per collection and month of file time, to see whether a motif drifts."""
    lines = search_lines(spark, base, COLLECTION_LINE + ("file_time",)).withColumn("month", utc_month("file_time")).drop("file_time")
    by = ["collection", "month"]
    best = group_consensus(lines, k, by)
    return best.join(_n_lines(lines, by), by).select("collection", "month", "motif", "total_distance", "n_lines")


def _vote_next(active: DataFrame, lines: DataFrame, k: int) -> DataFrame:
    """One refinement pass: total of each collection's current motif and the per-position majority.

    Returns ``collection, cur_total, next`` for the active collections.
    """
    from motiflane.operators.align import best_alignment, matched_text
    from motiflane.plans.common import join_small

    j = join_small(lines, active.select("collection", "cur"), ["collection"])
    al = j.withColumn("_al", best_alignment("sequence", "cur"))
    al = al.select("collection", "sequence", "cur", F.col("_al.min_distance").alias("d"), F.col("_al.alignment_index").alias("p"))
    al = al.withColumn("matched", matched_text("sequence", "p", k))
    totals = al.groupBy("collection").agg(F.sum("d").cast("long").alias("cur_total"))
    chars = F.regexp_extract_all(F.col("matched"), F.lit("(?s)."), 0)
    cells = al.where(F.col("p") >= 0).select("collection", F.posexplode(chars).alias("pos", "ch")).where(F.col("ch").isin(*ALPHABET))
    votes = cells.groupBy("collection", "pos", "ch").agg(F.count(F.lit(1)).alias("n"))
    # Most votes wins; among equal counts the letter first in byte order.
    winner = votes.groupBy("collection", "pos").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("ch"))).alias("w"))
    grid = active.select("collection", "cur", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("pos"))
    letters = grid.join(winner, ["collection", "pos"], "left").select(
        "collection", "pos", F.coalesce(F.col("w.ch"), F.substring("cur", F.col("pos") + 1, 1)).alias("letter")
    )
    nxt = letters.groupBy("collection").agg(F.array_sort(F.collect_list(F.struct("pos", "letter"))).alias("ls"))
    nxt = nxt.select("collection", F.array_join(F.transform("ls", lambda x: x["letter"]), "").alias("next"))
    return totals.join(nxt, "collection", "right")


def iterative_profile_refinement(spark: SparkSession, base: str, k: int = 8, max_steps: int = 20) -> DataFrame:
    """Refine each collection's consensus by realigning and taking per-position majorities.

    Starts from the exact consensus; each step aligns the current motif with
    every line, takes the most frequent letter at each position of the matched
    windows, and stops when a motif repeats or after ``max_steps`` steps. The
    result is the seen motif with the least total. State is one row per
    collection, written to checkpoint storage after every step.
    """
    from motiflane.session import materialize

    lines = _lines(spark, base)
    start = group_consensus(lines, k, ["collection"])
    state = materialize(start.select(
        "collection", F.col("motif").alias("cur"), F.array().cast("array<struct<motif:string,total:bigint>>").alias("seen"),
        F.lit(0).alias("steps"), F.lit(False).alias("last"), F.lit(False).alias("done"),
    ))
    for _ in range(max_steps + 2):
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        step = _vote_next(active, lines, k)
        s = state.join(step, "collection", "left")
        is_active = ~F.col("done")
        seen_now = F.when(is_active, F.concat("seen", F.array(F.struct(F.col("cur").alias("motif"), F.coalesce("cur_total", F.lit(0)).cast("long").alias("total"))))).otherwise(F.col("seen"))
        s = s.withColumn("seen2", seen_now)
        repeat = F.array_contains(F.transform("seen2", lambda x: x["motif"]), F.col("next"))
        steps2 = F.when(is_active & ~F.col("last"), F.col("steps") + 1).otherwise(F.col("steps"))
        done2 = F.col("done") | F.col("last") | (is_active & repeat)
        last2 = is_active & ~F.col("last") & ~repeat & (steps2 >= max_steps)
        cur2 = F.when(is_active & ~F.col("last") & ~repeat, F.col("next")).otherwise(F.col("cur"))
        state = materialize(s.select(
            "collection", cur2.alias("cur"), F.col("seen2").alias("seen"), steps2.alias("steps"), last2.alias("last"), done2.alias("done")
        ))
    best = state.select("collection", "steps", F.array_min(F.transform("seen", lambda x: F.struct(x["total"].alias("t"), x["motif"].alias("m")))).alias("b"))
    return best.select("collection", F.col("b.m").alias("motif"), F.col("steps").cast("int").alias("steps"), F.col("b.t").alias("total_distance"))
