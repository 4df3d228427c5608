"""Searches over all lines taken as one input."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motiflane.functions.expressions import check_k, hamming, motif_from_code
from motiflane.functions.kernels import ALPHABET, sums_by_length
from motiflane.operators.align import all_alignments
from motiflane.operators.kmers import windows_array
from motiflane.operators.scoring import MAX_FULL_K, consensus, default_partitions, score_motifs
from motiflane.plans.common import group_consensus, number_lines, report_lines
from motiflane.session import materialize, save_table
from motiflane.sources.lines import search_lines


def candidate_motifs(spark: SparkSession, k: int) -> DataFrame:
    """All 4^k motifs over ``a c g t``, with their codes (codes sort like motifs)."""
    check_k(k)
    return spark.range(4**k).select(F.col("id").alias("code"), motif_from_code("id", k).alias("motif"))


def motif_scores(spark: SparkSession, base: str, k: int = 8, include_last_window: bool = False) -> DataFrame:
    """Total distance of every k-letter candidate over all lines (4^k rows, none without lines)."""
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    return score_motifs(lines, k, include_last_window).select("motif", "total_distance")


def consensus_of_all(spark: SparkSession, base: str, k: int = 8, include_last_window: bool = False) -> DataFrame:
    """The single least-total motif over all lines, ties to byte order; no row without lines."""
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    best = consensus(score_motifs(lines, k, include_last_window, with_motif=False))
    return best.where(F.col("code").isNotNull()).select(motif_from_code("code", k).alias("motif"), "total_distance")


def motif_search_report(spark: SparkSession, base: str, k: int = 8, include_last_window: bool = False) -> DataFrame:
    """The whole search: consensus of all lines, then where it fits each line.

    One row per distinct line, numbered by (source_file, line_no).
    """
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    best = group_consensus(lines, k, (), include_last_window)
    report = report_lines(number_lines(lines), best, (), include_last_window)
    return report.select("sequence_id", "source_file", "line_no", "motif", "matched", "min_distance", "alignment_index", "total_distance")


def consensus_search_last_window(spark: SparkSession, base: str) -> DataFrame:
    """The textbook variant of the whole search, where every line's final window counts too."""
    return motif_search_report(spark, base, 8, True)


def multi_k_consensus(spark: SparkSession, base: str, ks: tuple[int, ...] = (3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Consensus for several motif lengths over the same lines, to help choose k."""
    for k in ks:
        check_k(k)
    lines = save_table(search_lines(spark, base, ("source_file", "line_no", "sequence")), "lines")
    n_lines = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    parts = [consensus(score_motifs(lines, k, with_motif=False)).select(F.lit(k).alias("k"), "code", "total_distance") for k in ks if k > MAX_FULL_K]
    short = [k for k in ks if k <= MAX_FULL_K]
    if short:
        # One pass over the lines scores all these lengths. The totals of each follow those of the one before.
        totals = score_motifs(lines, max(short), with_motif=False, measure=partial(sums_by_length, shortest=min(short)))
        sizes = [(k, 4**k) for k in range(min(short), max(short) + 1)]
        first = {k: sum(size for shorter, size in sizes if shorter < k) for k, _ in sizes}
        length = F.coalesce(*[F.when(F.col("code") >= first[k], k) for k, _ in reversed(sizes)])
        start = F.coalesce(*[F.when(F.col("code") >= first[k], first[k]) for k, _ in reversed(sizes)])
        by_length = totals.select(length.alias("k"), (F.col("code") - start).alias("code"), "total_distance").where(F.col("k").isin(short))
        parts.append(consensus(by_length, ["k"]))
    best = reduce(DataFrame.unionByName, parts).withColumn("motif", motif_from_code("code", F.col("k")))
    return best.crossJoin(n_lines).select("k", "motif", "total_distance", (F.col("total_distance") / F.col("n_lines")).alias("mean_distance"))


def consensus_neighbourhood(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Totals of the consensus and of every motif one substitution away from it."""
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    # Lines are scored once: the consensus comes from the same totals as its neighbours.
    scores = materialize(score_motifs(lines, k, with_motif=False))
    best = consensus(scores).select(motif_from_code("code", k).alias("best_motif"), F.col("total_distance").alias("best_total"))
    # The 1 + 3k neighbours, built from the consensus itself.
    pos = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("pos")
    letters = F.explode(F.array(*[F.lit(c) for c in ALPHABET])).alias("letter")
    neigh = best.select("best_motif", "best_total", pos).select("*", letters)
    neigh = neigh.select(
        "best_total",
        F.concat(F.substring("best_motif", 1, F.col("pos") - 1), F.col("letter"), F.expr("substring(best_motif, pos + 1)")).alias("motif"),
    ).distinct()
    neigh = neigh.withColumn("code", F.conv(F.translate("motif", ALPHABET, "0123"), 4, 10).cast("long"))
    joined = scores.join(F.broadcast(neigh), "code")
    best_motif = best.select("best_motif")
    return joined.crossJoin(F.broadcast(best_motif)).select(
        "motif",
        hamming("motif", "best_motif").alias("distance_to_consensus"),
        "total_distance",
        (F.col("total_distance") - F.col("best_total")).alias("gap"),
    )


def align_all_candidates(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Best alignment of every candidate motif with every line: the table the scores sum.

    Each line is aligned with all candidates at once, then spread over rows. Keep k small,
    since the output has lines x 4^k rows.
    """
    check_k(k)
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    # Each line becomes 4^k rows, so few lines are enough work for a task.
    lines = lines.repartition(default_partitions(lines), "source_file", "line_no")
    fits = lines.select("source_file", "line_no", all_alignments("sequence", k).alias("fits"))
    al = fits.select("source_file", "line_no", F.posexplode("fits").alias("code", "fit"))
    named = al.join(F.broadcast(candidate_motifs(spark, k)), "code")
    return named.select("source_file", "line_no", "motif", "fit.min_distance", "fit.alignment_index")


def numbered_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct line with a dense 0-based id in (source_file, line_no) order."""
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    return number_lines(lines).select("sequence_id", "source_file", "line_no", "sequence")


def sequence_windows(spark: SparkSession, base: str, k: int = 8, include_last_window: bool = False) -> DataFrame:
    """Every window a search scans, with its 0-based position and text."""
    check_k(k)
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    w = lines.select("source_file", "line_no", F.posexplode(windows_array("sequence", k, include_last_window)).alias("position", "kmer"))
    return w.withColumn("position", F.col("position").cast(T.IntegerType()))


def sampled_motif_scores(spark: SparkSession, base: str, k: int = 8, fraction: float = 0.1) -> DataFrame:
    """Estimated totals of every k-letter candidate from a sample of the lines.

    Each distinct line is kept when a hash of its key falls below ``fraction``,
    so the sample is the same on every run and every retry; totals are scaled
    by ``1 / fraction``. ``is_sample_consensus`` marks the sample's least
    total (ties to byte order), an estimate of the consensus for a fraction
    of the cost.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    u = (F.abs(F.xxhash64("source_file", "line_no")) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    sample = lines.where(u < F.lit(fraction))
    scores = score_motifs(sample, k)
    best = consensus(scores.drop("motif")).select(F.col("code").alias("_best"))
    out = scores.crossJoin(F.broadcast(best))
    return out.select(
        "motif",
        (F.col("total_distance") / F.lit(fraction)).alias("est_total_distance"),
        (F.col("code") == F.col("_best")).alias("is_sample_consensus"),
    )
