"""Files and stored totals that jobs leave behind, with hand-written values."""

import itertools
import os
from datetime import datetime

import pytest

from motiflane.operators.scoring import  score_motifs
from motiflane.plans import incremental, saved_scores

LINE = "source_file string, line_no long, collection string, sequence string, file_time timestamp"
REQUEST = "request_id long, collection string, motif_length int, include_last_window boolean, output_path string, intermediate_path string, submitted_at timestamp"
SCORE = "run_id long, file_name string, line_no long, line string"
JANUARY, MARCH = datetime(2026, 1, 5), datetime(2026, 3, 5)
LINES = [("a.txt", 0, "x", "acacg", JANUARY), ("a.txt", 1, "x", "ag", JANUARY), ("b.txt", 0, "x", "ttCa", MARCH), ("b.txt", 1, "x", None, MARCH), ("c.txt", 0, "y", "gg", MARCH)]


def lines_of(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, f), newline="").read() for f in parts).split("\n")[:-1]


@pytest.fixture()
def base(spark, tmp_path):
    spark.createDataFrame(LINES, LINE).write.parquet(f"{tmp_path}/tables/dna_lines.parquet")
    return f"{tmp_path}/tables"


def test_saved_runs(spark, base, tmp_path):
    # Score lines made up for this test: a complete run, one cut short, and one that is damaged.
    saved = {7: ["a\t9", "c\t5\tx", "g\t5", "t\t6"], 8: ["a\t4"], 9: ["a\t1", "c"], 10: ["a\t3"]}
    rows = [(run, "part-r-00000", i, line) for run, lines in saved.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCORE).write.parquet(f"{base}/score_lines.parquet")
    asked = [(7, "x", 1, None, "o/7", "t/7", JANUARY), (8, "x", 1, None, "o/8", "t/8", JANUARY), (9, "y", None, None, "o/9", "t/8", JANUARY), (11, "x", 20, None, "o", "t", JANUARY)]
    spark.createDataFrame(asked, REQUEST).write.parquet(f"{base}/search_requests.parquet")
    assert {tuple(r) for r in saved_scores.read_motif_scores(spark, base).where("run_id = 7").collect()} == {
        (7, "part-r-00000", i, m, t) for i, (m, t) in enumerate([("a", 9), ("c", 5), ("g", 5), ("t", 6)])
    }
    audit = {r.run_id: (r.k, r.n_lines, r.n_malformed, r.n_extra_field, r.expected, r.complete) for r in saved_scores.score_file_audit(spark, base).collect()}
    assert audit == {7: (1, 4, 0, 1, 4, True), 8: (1, 1, 0, 0, 4, False), 9: (8, 2, 1, 0, 65536, False), 10: (None, 1, 0, 0, None, False)}

    root = f"{tmp_path}/reports"
    assert saved_scores.report_from_saved_consensus(spark, base, root).count() == 6
    assert lines_of(f"{root}/o/7") == ["c\tc\t0\t0\t1\t5", "c\ta\t1\t1\t0\t5", "c\tt\t2\t1\t0\t5"]
    assert sorted(os.listdir(f"{root}/o")) == ["7", "8"]

    root = f"{tmp_path}/resumed"
    os.makedirs(f"{root}/t/7")
    found = {r.run_id: (r.source, r.motif, r.total_distance) for r in saved_scores.resume_search_runs(spark, base, root).where("run_id < 9").collect()}
    assert found == {7: ("saved", "c", 5), 8: ("recomputed", "a", 1)}
    assert lines_of(f"{root}/t/8/totalHammingDistancePath") == ["a\t1", "c\t2", "g\t3", "t\t2"]
    assert lines_of(f"{root}/t/8/consensusString") == ["a\t1"] and os.listdir(f"{root}/t/7") == []


@pytest.mark.parametrize("stop_at", range(6))
def test_merge_survives_a_stop_at_any_write(spark, base, tmp_path, monkeypatch, stop_at):
    writes, write = [], incremental.write_snapshot

    def stopping(df, table, version):
        if len(writes) == stop_at:
            writes.append(None)
            raise RuntimeError("stopped")
        writes.append(table)
        write(df, table, version)

    monkeypatch.setattr(incremental, "write_snapshot", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.merge_collection_scores(spark, base, f"{tmp_path}/store", k=2)
    expected = {(r.collection, r.motif, r.total_distance) for r in score_motifs(spark.createDataFrame([r for r in LINES if r[3]], LINE), 2, by=["collection"]).collect()}
    for _ in range(2):
        assert {tuple(r) for r in incremental.merge_collection_scores(spark, base, f"{tmp_path}/store", k=2).collect()} == expected
