"""Motifs longer than one task holds at once, in every job that scores them."""

from datetime import datetime

import pytest

from conftest import brute_distance
from motiflane.plans import  saved_scores

K = 11
TEXTS = ["acgtacgtacgtt", "ttacgnacgtacgta", "acg"]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("long")
    day = datetime(2026, 2, 3)
    lines = [("a.txt", i, "x", text, day) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(lines, "source_file string, line_no long, collection string, sequence string, file_time timestamp").write.parquet(f"{folder}/dna_lines.parquet")
    spark.createDataFrame(
        [(1, "x", K, False, "out/1", "tmp/1", day)],
        "request_id long, collection string, motif_length int, include_last_window boolean, output_path string, intermediate_path string, submitted_at timestamp",
    ).write.parquet(f"{folder}/search_requests.parquet")
    # A score file made up for this test: cut short after one motif, whose total is wrong.
    spark.createDataFrame(
        [(1, "part-r-00000", 0, "a" * K + "\t1", day)], "run_id long, file_name string, line_no long, line string, written_at timestamp"
    ).write.parquet(f"{folder}/score_lines.parquet")
    return str(folder)


def total(motif):
    return sum(brute_distance(motif, text)[0] for text in TEXTS)


def test_saved_totals_are_compared(spark, base):
    row = saved_scores.compare_saved_scores(spark, base).first()
    assert (row.saved_total, row.current_total) == (1, total("a" * K))
