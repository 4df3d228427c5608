"""Score files written by earlier runs: parsing, auditing, reuse and resumption.

A score file holds ``motif<TAB>total`` lines. Runs that were stopped may have
left files cut short, lines without a total, or a motif written twice; these
jobs decide which runs can be trusted and recompute the rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.functions.expressions import code_from_motif
from motiflane.functions.kernels import ALPHABET, MAX_K
from motiflane.operators.align import best_alignment, matched_text
from motiflane.operators.scoring import chunk_consensus, chunk_rows, score_chunks
from motiflane.plans.common import join_small
from motiflane.operators.running import add_row_number
from motiflane.plans.requests import DEFAULT_K, one_per_folder, resolved_requests, write_score_outputs
from motiflane.session import materialize, save_table, scratch_path
from motiflane.sources.lines import read_table, search_lines
from motiflane.sources.text_files import report_line, write_text_folders

INTEGER = r"^[+-]?[0-9]+\z"


def parse_score_lines(score_lines: DataFrame) -> DataFrame:
    """Split each saved line into motif, total and flags.

    A line is malformed when it has no second field or that field is not a
    64-bit integer; fields after the second are ignored (but counted).
    """
    f = F.split(F.col("line"), "\t", -1)
    raw_total = f.getItem(1)
    total = F.when(F.size(f) >= 2, F.when(raw_total.rlike(INTEGER), F.expr("try_cast(split(line, '\\t', -1)[1] AS BIGINT)")))
    return score_lines.select(
        "*",
        f.getItem(0).alias("motif"),
        total.alias("total_distance"),
        total.isNull().alias("malformed"),
        (F.size(f) >= 3).alias("extra_field"),
    )


def _run_flags(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("run_id").agg(F.max(F.col("malformed").cast("int")).alias("_bad"))


def read_motif_scores(spark: SparkSession, base: str, rejected_path: str | None = None) -> DataFrame:
    """Typed rows of every run without a malformed line; rejected runs are listed with their first bad line."""
    parsed = parse_score_lines(read_table(spark, base, "score_lines"))
    bad = parsed.where("malformed").groupBy("run_id").agg(F.min(F.struct("file_name", "line_no", "line")).alias("first_bad"))
    bad = materialize(bad.select("run_id", "first_bad.file_name", "first_bad.line_no", "first_bad.line"))
    bad.write.mode("errorifexists").parquet(rejected_path or scratch_path(spark, "rejected_runs"))
    good = parsed.join(bad.select("run_id"), "run_id", "left_anti")
    return good.select("run_id", "file_name", "line_no", "motif", "total_distance")


def saved_consensus(parsed: DataFrame) -> DataFrame:
    """Per run: status ('ok' / 'failed') and, for ok runs, the least saved total.

    A motif written more than once counts with its first line in written
    order; ties between motifs go to byte order.
    """
    flags = _run_flags(parsed)
    firsts = parsed.where(~F.col("malformed")).groupBy("run_id", "motif").agg(F.min(F.struct("file_name", "line_no", "total_distance")).alias("f"))
    best = firsts.groupBy("run_id").agg(F.min(F.struct(F.col("f.total_distance").alias("t"), F.col("motif").alias("m"))).alias("b"))
    out = flags.join(best, "run_id", "left")
    ok = F.col("_bad") == 0
    return out.select(
        "run_id",
        F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(ok, F.col("b.m")).alias("motif"),
        F.when(ok, F.col("b.t")).alias("total_distance"),
    )


def consensus_from_saved_scores(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Second stage from saved files: each run's consensus, or 'failed'. Writes one consensus line per ok run."""
    res = materialize(saved_consensus(parse_score_lines(read_table(spark, base, "score_lines"))))
    target = output or scratch_path(spark, "saved_consensus")
    ok = res.where(F.col("status") == "ok")
    ok.select("run_id", F.concat_ws("\t", "motif", F.col("total_distance").cast("string")).alias("value")).write.mode("errorifexists").partitionBy("run_id").text(posixpath.join(target, "consensus"))
    res.where(F.col("status") == "failed").select("run_id").write.mode("errorifexists").parquet(posixpath.join(target, "failed"))
    return res


def score_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Completeness and damage of every run's saved score files.

    A request without a length has the default one. ``expected`` is 4^k, and NULL for a run
    without a request or with a length that no search may have.
    """
    parsed = parse_score_lines(read_table(spark, base, "score_lines"))
    req = read_table(spark, base, "search_requests").select(F.col("request_id").alias("run_id"), F.coalesce("motif_length", F.lit(DEFAULT_K)).alias("k"))
    per_run = parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("malformed").cast("long")).alias("n_malformed"),
        F.sum((~F.col("malformed") & F.col("extra_field")).cast("long")).alias("n_extra_field"),
        F.sum((~F.col("malformed")).cast("long")).alias("_n_ok"),
    )
    motifs = parsed.where(~F.col("malformed")).select("run_id", "motif").distinct()
    motifs = motifs.join(req, "run_id", "left").withColumn(
        "_valid", F.col("k").isNotNull() & (F.length("motif") == F.col("k")) & F.col("motif").rlike(rf"^[{ALPHABET}]*\z")
    )
    m = motifs.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_distinct_motifs"), F.sum(F.col("_valid").cast("long")).alias("_n_valid"))
    out = per_run.join(m, "run_id", "left").join(req, "run_id", "left")
    expected = F.when(F.col("k").between(1, MAX_K), F.pow(F.lit(4), F.col("k")).cast("long"))
    n_distinct = F.coalesce(F.col("n_distinct_motifs"), F.lit(0)).cast("long")
    complete = (
        (F.col("n_malformed") == 0)
        & F.col("k").between(1, MAX_K)
        & (n_distinct == expected)
        & (F.coalesce(F.col("_n_valid"), F.lit(0)) == n_distinct)
    )
    return out.select(
        "run_id", F.col("k").cast("int").alias("k"), "n_lines", "n_malformed", "n_extra_field",
        n_distinct.alias("n_distinct_motifs"), (F.col("_n_ok") - n_distinct).alias("n_repeated"),
        expected.alias("expected"), F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def _run_requests(spark: SparkSession, base: str) -> DataFrame:
    req = resolved_requests(read_table(spark, base, "search_requests"))
    return req.select(F.col("request_id").alias("run_id"), "collection", "k", "include_last", "output_path", "intermediate_path")


def _fresh_scores(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Totals of every candidate for each (collection, k, window mode) in ``groups``, in chunks."""
    groups = materialize(groups.where(F.col("k").between(1, MAX_K)).distinct())
    paired = join_small(lines, groups, ["collection"])
    return save_table(score_chunks(paired, ["collection"], "k", "include_last"), "fresh_totals")


def compare_saved_scores(spark: SparkSession, base: str) -> DataFrame:
    """Saved totals that no longer match a fresh score of the run's collection."""
    parsed = parse_score_lines(read_table(spark, base, "score_lines"))
    flags = _run_flags(parsed).where(F.col("_bad") == 0)
    firsts = parsed.join(flags.select("run_id"), "run_id", "left_semi").groupBy("run_id", "motif").agg(
        F.min(F.struct("file_name", "line_no", "total_distance")).alias("f")
    ).select("run_id", "motif", F.col("f.total_distance").alias("saved_total"))
    runs = materialize(_run_requests(spark, base).join(flags.select("run_id"), "run_id", "left_semi"))
    fresh = chunk_rows(_fresh_scores(search_lines(spark, base), runs.select("collection", "k", "include_last")), "k")
    j = firsts.join(runs.select("run_id", "collection", "k", "include_last"), "run_id", "left")
    valid = (F.length("motif") == F.col("k")) & F.col("motif").rlike(rf"^[{ALPHABET}]+\z")
    j = j.withColumn("code", F.when(valid, code_from_motif("motif")))
    j = j.join(fresh.select("collection", "k", "include_last", "code", F.col("total_distance").alias("_fresh")), ["collection", "k", "include_last", "code"], "left")
    current = F.when(F.col("code").isNotNull(), F.coalesce(F.col("_fresh"), F.lit(0)).cast("long"))
    out = j.select("run_id", "motif", "saved_total", current.alias("current_total"))
    return out.where(~F.col("saved_total").eqNullSafe(F.col("current_total")))


def report_from_saved_consensus(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Third stage after a stop: align each run's saved consensus with its collection's lines.

    Reports are written as text to each request's output path (below ``root``). An output
    that stands there stays, and of runs that share a path the first one fills it.
    """
    cons = saved_consensus(parse_score_lines(read_table(spark, base, "score_lines"))).where(F.col("status") == "ok")
    runs = materialize(cons.join(_run_requests(spark, base), "run_id").select("run_id", "collection", "include_last", "motif", "total_distance", "output_path"))
    lines = search_lines(spark, base)
    j = join_small(lines, runs, ["collection"])
    al = j.withColumn("_al", best_alignment("sequence", "motif", F.col("include_last")))
    rep = al.select(
        "run_id", "output_path", "source_file", "line_no", "motif", "sequence", "total_distance",
        F.col("_al.min_distance").alias("min_distance"), F.col("_al.alignment_index").alias("alignment_index"),
    ).withColumn("matched", matched_text("sequence", "alignment_index", F.length("motif")))
    rep = save_table(rep.drop("sequence"), "saved_reports")
    writers = materialize(one_per_folder(runs.select("run_id", "output_path"), "output_path", ["run_id"]))
    numbered = add_row_number(rep.join(writers.select("run_id"), "run_id"), ["source_file", "line_no"], ["run_id"], "sequence_id")
    written = numbered.select(F.col("output_path").alias("folder"), "sequence_id", report_line().alias("value"))
    write_text_folders(written, [r.output_path for r in writers.collect()], root or scratch_path(spark, "saved_reports"), ["sequence_id"])
    return rep.select("run_id", "source_file", "line_no", "motif", "matched", "min_distance", "alignment_index", "total_distance")


def resume_search_runs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Restart stopped runs: reuse complete saved scores, rescore the others, give each run's consensus.

    Score and consensus files are rewritten, in the run's intermediate path below ``root``,
    only for recomputed runs; older files there are moved aside. A path that a complete run
    shares is left alone, and of recomputed runs that share one the first fills it.
    """
    parsed = parse_score_lines(read_table(spark, base, "score_lines"))
    runs = _run_requests(spark, base)
    stats = parsed.groupBy("run_id").agg(
        F.max(F.col("malformed").cast("int")).alias("_bad"), F.count(F.lit(1)).alias("_n"),
        F.countDistinct("motif").alias("_distinct"),
    )
    valid = parsed.join(runs.select("run_id", "k"), "run_id", "left").groupBy("run_id").agg(
        F.min((F.length("motif") == F.col("k")) & F.col("motif").rlike(rf"^[{ALPHABET}]+\z")).alias("_all_valid")
    )
    st = stats.join(valid, "run_id").join(runs, "run_id", "left")
    complete = (
        (F.col("_bad") == 0) & F.col("_all_valid") & F.col("k").between(1, MAX_K)
        & (F.col("_n") == F.pow(F.lit(4), F.col("k"))) & (F.col("_distinct") == F.col("_n"))
    )
    st = materialize(st.withColumn("source", F.when(F.coalesce(complete, F.lit(False)), "saved").otherwise("recomputed")))
    saved = saved_consensus(parsed.join(st.where(F.col("source") == "saved").select("run_id"), "run_id", "left_semi"))
    todo = st.where(F.col("source") == "recomputed")
    fresh = _fresh_scores(search_lines(spark, base), todo.select("collection", "k", "include_last"))
    best = chunk_consensus(fresh, ["collection", "k", "include_last"], "k")
    recomputed = todo.join(best, ["collection", "k", "include_last"], "left").select("run_id", "intermediate_path", "collection", "k", "include_last", "motif", "total_distance")
    recomputed = materialize(recomputed)
    target = root or scratch_path(spark, "resumed_runs")
    writers = one_per_folder(st.select("run_id", "source", "intermediate_path"), "intermediate_path", [F.desc("source"), "run_id"])
    mine = recomputed.join(writers.where("source = 'recomputed'").select("run_id"), "run_id", "left_semi")
    write_score_outputs(mine, fresh, target, replace=True)
    out = saved.select("run_id", F.lit("saved").alias("source"), "motif", "total_distance").unionByName(
        recomputed.select("run_id", F.lit("recomputed").alias("source"), "motif", "total_distance")
    )
    return out
