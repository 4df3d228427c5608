"""Jobs on user requests to align or locate given motifs: alignment checks and motif probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.functions.expressions import hamming
from motiflane.functions.kernels import MAX_K
from motiflane.operators.align import best_alignment, matched_text
from motiflane.plans.common import group_consensus, join_small
from motiflane.session import materialize, save_table
from motiflane.sources.lines import distinct_lines, read_table, search_lines

# Expected results as SQL (DuckDB, tables as views under their names) for the probe and check jobs.
PROBE_VARIANT_DISTANCE_SQL = """
SELECT probe_id,
       CAST(CASE WHEN motif IS NULL OR variant_of IS NULL THEN NULL
            ELSE abs(length(motif) - length(variant_of))
                 + (SELECT count(*) FROM range(least(length(motif), length(variant_of))) r(i)
                    WHERE substr(motif, i + 1, 1) <> substr(variant_of, i + 1, 1)) END AS INT) AS distance
FROM motif_probes
"""

ORPHAN_ALIGNMENT_CHECKS_SQL = """
WITH l AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, sequence FROM dna_lines),
j AS (SELECT c.check_id, c.motif, l.line_no AS found, l.sequence FROM alignment_checks c
      LEFT JOIN l ON c.source_file = l.source_file AND c.line_no = l.line_no)
SELECT check_id, CASE WHEN found IS NULL THEN 'no_line' WHEN sequence IS NULL THEN 'null_line' ELSE 'no_motif' END AS reason
FROM j WHERE found IS NULL OR sequence IS NULL OR motif IS NULL OR length(motif) = 0
"""

BEST_ALIGNMENTS_SQL = """
WITH l AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, sequence FROM dna_lines WHERE sequence IS NOT NULL),
c AS (SELECT c.check_id, c.motif, l.sequence FROM alignment_checks c JOIN l USING (source_file, line_no)),
w AS (SELECT check_id, motif, p,
             (SELECT count(*) FROM range(length(motif)) r(i) WHERE substr(motif, i + 1, 1) <> substr(sequence, p + i + 1, 1)) AS d
      FROM (SELECT *, unnest(range(greatest(length(sequence) - length(motif), 0))) AS p FROM c WHERE motif IS NOT NULL)),
b AS (SELECT check_id, min(d * 1000000 + p) AS key FROM w GROUP BY check_id)
SELECT c.check_id,
       CAST(CASE WHEN c.motif IS NULL THEN NULL WHEN b.key IS NULL THEN length(c.motif) + 1 ELSE b.key // 1000000 END AS INT) AS min_distance,
       CAST(CASE WHEN c.motif IS NULL THEN NULL WHEN b.key IS NULL THEN -1 ELSE b.key % 1000000 END AS INT) AS alignment_index
FROM c LEFT JOIN b USING (check_id)
"""


def _checked_lines(spark: SparkSession, base: str) -> DataFrame:
    checks = read_table(spark, base, "alignment_checks").select("check_id", "source_file", "line_no", "motif")
    lines = search_lines(spark, base, ("source_file", "line_no", "sequence"))
    # Only lines somebody asked about are aligned; the checks side is usually the small one.
    return checks.join(lines, ["source_file", "line_no"])


def best_alignments(spark: SparkSession, base: str) -> DataFrame:
    """For each alignment check: least window distance of its motif in its line, and the leftmost offset."""
    al = _checked_lines(spark, base).withColumn("_al", best_alignment("sequence", "motif"))
    return al.select("check_id", F.col("_al.min_distance").alias("min_distance"), F.col("_al.alignment_index").alias("alignment_index"))


def alignment_report(spark: SparkSession, base: str) -> DataFrame:
    """Report rows for alignment checks, with the matched text cut from the line."""
    al = _checked_lines(spark, base).withColumn("_al", best_alignment("sequence", "motif"))
    al = al.select("check_id", "motif", "sequence", F.col("_al.min_distance").alias("min_distance"), F.col("_al.alignment_index").alias("alignment_index"))
    return al.select("check_id", "motif", matched_text("sequence", "alignment_index", F.length("motif")).alias("matched"), "min_distance", "alignment_index")


def orphan_alignment_checks(spark: SparkSession, base: str) -> DataFrame:
    """Alignment checks that cannot run, with the first reason that applies."""
    checks = read_table(spark, base, "alignment_checks").select("check_id", "source_file", "line_no", "motif")
    lines = distinct_lines(read_table(spark, base, "dna_lines").select("source_file", "line_no", "sequence"), keep_null=True)
    lines = lines.withColumn("_found", F.lit(True))
    j = checks.join(lines, ["source_file", "line_no"], "left")
    reason = (
        F.when(F.col("_found").isNull(), "no_line")
        .when(F.col("sequence").isNull(), "null_line")
        .when(F.col("motif").isNull() | (F.length("motif") == 0), "no_motif")
    )
    return j.select("check_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def probe_variant_distances(spark: SparkSession, base: str) -> DataFrame:
    """Hamming distance between each probe's motif and the motif it was derived from."""
    probes = read_table(spark, base, "motif_probes")
    return probes.select("probe_id", hamming("motif", "variant_of").alias("distance"))


def _probes(spark: SparkSession, base: str, non_empty: bool = False) -> DataFrame:
    p = read_table(spark, base, "motif_probes").select("probe_id", "collection", "motif").where(F.col("motif").isNotNull())
    if non_empty:
        p = p.where(F.length("motif") > 0)
    return materialize(p)


def align_probes(spark: SparkSession, base: str) -> DataFrame:
    """Align each probe with every line of its collection, with the probe's total over the collection.

    Totals are summed per probe (partially, per task) and joined back, so no
    task ever holds all lines of a big collection.
    """
    probes = _probes(spark, base)
    lines = search_lines(spark, base)
    pairs = join_small(lines, probes, ["collection"])
    al = pairs.withColumn("_al", best_alignment("sequence", "motif")).select(
        "probe_id", "source_file", "line_no", F.col("_al.min_distance").alias("min_distance"), F.col("_al.alignment_index").alias("alignment_index")
    )
    al = materialize(al)
    totals = al.groupBy("probe_id").agg(F.sum("min_distance").cast("long").alias("total_distance"))
    return al.join(totals, "probe_id").select("probe_id", "source_file", "line_no", "min_distance", "alignment_index", "total_distance")


def nearest_probe_per_line(spark: SparkSession, base: str) -> DataFrame:
    """For every line of a probed collection, the probe that fits it best.

    Ties go to the motif first in byte order, then the smallest probe id. Each
    line competes only its own collection's probes, so the per-line arg-min is
    a small group.
    """
    probes = _probes(spark, base, non_empty=True)
    lines = search_lines(spark, base)
    pairs = join_small(lines, probes, ["collection"])
    al = pairs.withColumn("_al", best_alignment("sequence", "motif"))
    best = al.groupBy("source_file", "line_no").agg(
        F.min(F.struct(F.col("_al.min_distance").alias("d"), F.col("motif"), F.col("probe_id"), F.col("_al.alignment_index").alias("p"))).alias("b")
    )
    return best.select("source_file", "line_no", F.col("b.probe_id").alias("probe_id"), F.col("b.motif").alias("motif"), F.col("b.d").alias("min_distance"), F.col("b.p").alias("alignment_index"))


def probe_exact_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """Lines of a probe's collection holding it exactly, and all exact windows (overlaps count).

    The final window of a line is left out, as in the search, by matching in
    the line without its last character.
    """
    probes = _probes(spark, base, non_empty=True)
    lines = search_lines(spark, base)
    pairs = join_small(lines, probes, ["collection"])
    scanned = F.expr("substring(sequence, 1, greatest(length(sequence) - 1, 0))")
    # A motif is quoted in the pattern; one that holds the end-of-quote sign goes on in a new quote.
    quoted = F.replace(F.col("motif"), F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    pattern = F.concat(F.lit("(?s)(?=\\Q"), quoted, F.lit("\\E)."))
    hits = pairs.select("probe_id", F.size(F.regexp_extract_all(scanned, pattern, 0)).alias("n"))
    agg = hits.groupBy("probe_id").agg(F.sum((F.col("n") > 0).cast("long")).alias("n_lines_with"), F.sum("n").cast("long").alias("n_occurrences"))
    return probes.select("probe_id").join(agg, "probe_id", "left").select(
        "probe_id", F.coalesce("n_lines_with", F.lit(0)).alias("n_lines_with"), F.coalesce("n_occurrences", F.lit(0)).alias("n_occurrences")
    )


def probe_gap_to_consensus(spark: SparkSession, base: str) -> DataFrame:
    """How far each probe's total is from the best motif of the same length in its collection."""
    probes = _probes(spark, base, non_empty=True).where(F.length("motif") <= MAX_K).withColumn("k", F.length("motif"))
    # Lines are read by the probes, by the count of each group's lines and by the search.
    lines = save_table(search_lines(spark, base), "probed_lines")
    pairs = join_small(lines, probes, ["collection"])
    al = pairs.withColumn("_al", best_alignment("sequence", "motif"))
    probe_totals = al.groupBy("probe_id").agg(F.sum("_al.min_distance").cast("long").alias("probe_total"))
    groups = materialize(probes.select("collection", "k").distinct())
    best = group_consensus(join_small(lines, groups, ["collection"]), None, ["collection"], k_col="k")
    out = probes.join(probe_totals, "probe_id", "left").join(best.select("collection", "k", F.col("motif").alias("best_motif"), F.col("total_distance").alias("best_total")), ["collection", "k"], "left")
    return out.select("probe_id", "probe_total", "best_motif", "best_total", (F.col("probe_total") - F.col("best_total")).alias("gap"))
