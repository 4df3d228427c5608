"""Jobs on input that arrives late, is stored as a folder, or holds odd lines."""

from datetime import datetime

from motiflane.plans import collections, incremental, saved_scores
from motiflane.operators.scoring import score_motifs
from motiflane.streaming import line_stream

LINE = "source_file string, line_no long, collection string, sequence string, file_time timestamp"
FIRST = [("a.txt", 0, "007", "acgtacgt", datetime(2026, 2, 3)), ("a.txt", 1, "007", "ttttacgt", datetime(2026, 2, 3)), ("b.txt", 0, "x", None, datetime(2026, 4, 1))]
LATE = [("c.txt", 0, "007", "ggggggg", datetime(2026, 2, 9)), ("d.txt", 0, "late", "acacaca", datetime(2026, 1, 2))]


def write_lines(spark, folder, rows, mode="append"):
    spark.createDataFrame(rows, LINE).repartition(2).write.mode(mode).parquet(f"{folder}/dna_lines.parquet")


def totals(df):
    return {(r.collection, r.motif): r.total_distance for r in df.collect()}


def expected(spark, rows):
    lines = spark.createDataFrame([r for r in rows if r[3] is not None], LINE)
    return totals(score_motifs(lines, 4, by=["collection"]))


def test_late_files_are_merged_once(spark, tmp_path):
    store = str(tmp_path / "store")
    write_lines(spark, tmp_path, FIRST)
    assert totals(incremental.merge_collection_scores(spark, str(tmp_path), store)) == expected(spark, FIRST)
    write_lines(spark, tmp_path, LATE)
    for _ in range(2):
        assert totals(incremental.merge_collection_scores(spark, str(tmp_path), store)) == expected(spark, FIRST + LATE)


def test_stream_reads_a_folder_and_resumes(spark, tmp_path):
    root = str(tmp_path / "state")
    write_lines(spark, tmp_path, FIRST)
    assert totals(line_stream.incremental_scores(spark, str(tmp_path), root)) == expected(spark, FIRST)
    write_lines(spark, tmp_path, LATE)
    assert totals(line_stream.incremental_scores(spark, str(tmp_path), root)) == expected(spark, FIRST + LATE)


def test_report_keeps_collection_names(spark, tmp_path):
    write_lines(spark, tmp_path, [("a.txt", 0, "007", "acgtacgtacgt", datetime(2026, 2, 3))])
    assert [r.collection for r in collections.report_by_collection(spark, str(tmp_path)).collect()] == ["007"]


def test_lowering_keeps_the_length_of_a_line(spark):
    lines = spark.createDataFrame([("İACGT \r",), (">head",)], "sequence string")
    assert [r.sequence for r in collections.normalize_lines(lines).collect()] == ["iacgt"]


def test_audit_of_damaged_totals_and_impossible_lengths(spark, tmp_path):
    # Score lines made up for this test: a total that ends in a carriage return, and a run of length 40.
    lines = [(1, "part-r-00000", 0, "a\t3"), (1, "part-r-00000", 1, "c\t12\r"), (2, "part-r-00000", 0, "a\t5")]
    spark.createDataFrame(lines, "run_id long, file_name string, line_no long, line string").write.parquet(f"{tmp_path}/score_lines.parquet")
    spark.createDataFrame([(1, 1), (2, 40)], "request_id long, motif_length int").write.parquet(f"{tmp_path}/search_requests.parquet")
    rows = {r.run_id: r for r in saved_scores.score_file_audit(spark, str(tmp_path)).collect()}
    assert (rows[1].n_malformed, rows[1].expected, rows[1].complete) == (1, 4, False)
    assert (rows[2].n_malformed, rows[2].expected, rows[2].complete) == (0, None, False)
