"""Windows, probes and text files with hand-written values."""

import os

from motiflane.plans import probes, search

LINE = "source_file string, line_no long, collection string, sequence string"


def test_windows_and_probes(spark, tmp_path):
    lines = [("a.txt", 0, "x", "acgta"), ("a.txt", 0, "x", "acgta"), ("a.txt", 1, "x", "éTa"), ("b.txt", 0, "y", "ac"), ("b.txt", 1, "x", None)]
    spark.createDataFrame(lines, LINE).write.parquet(f"{tmp_path}/dna_lines.parquet")
    # Probes made up for this test; one holds the signs that end a quote in a pattern.
    asked = [(1, "x", "gt"), (2, "x", "T"), (3, "y", "ac"), (4, "x", None), (5, "none", "a"), (6, "x", "a\\Ec")]
    spark.createDataFrame(asked, "probe_id long, collection string, motif string").write.parquet(f"{tmp_path}/motif_probes.parquet")
    base = str(tmp_path)
    assert {tuple(r) for r in search.sequence_windows(spark, base, 2).collect()} == {
        ("a.txt", 0, 0, "ac"), ("a.txt", 0, 1, "cg"), ("a.txt", 0, 2, "gt"), ("a.txt", 1, 0, "éT"),
    }
    assert sorted(tuple(r) for r in probes.align_probes(spark, base).collect()) == [
        (1, "a.txt", 0, 0, 2, 2), (1, "a.txt", 1, 2, 0, 2), (2, "a.txt", 0, 1, 0, 1), (2, "a.txt", 1, 0, 1, 1), (3, "b.txt", 0, 3, -1, 3),
        (6, "a.txt", 0, 3, 0, 8), (6, "a.txt", 1, 5, -1, 8),
    ]
    found = {r.probe_id: (r.n_lines_with, r.n_occurrences) for r in probes.probe_exact_occurrences(spark, base).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 0), 5: (0, 0), 6: (0, 0)}
