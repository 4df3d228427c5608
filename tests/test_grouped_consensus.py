"""The consensus of groups, found without the totals of all motifs."""

import random

import pytest

from motiflane.operators.scoring import consensus, least_scores, score_motifs
from motiflane.plans import collections

LINE = "source_file string, line_no long, collection string, sequence string"


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("acgt") for _ in range(n))
    sizes = {"large": 2500, "weak": 90, "b": 120, "c": 70, "d": 3, None: 80}
    motif = lambda c: text(7) if c == "weak" else "gattacg"
    rows = [("f", i, c, text(12) + motif(c) + text(12)) for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, LINE)


@pytest.mark.parametrize("by", [[], ["collection"]])
def test_same_consensus_as_from_all_totals(lines, by):
    expected = consensus(score_motifs(lines, 7, by=by, with_motif=False), by)
    for partitions in (1, 7):
        found = least_scores(lines, 7, by=by, num_partitions=partitions)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("piece_lines", [100, 50_000])
def test_one_search_per_group_with_its_own_length(spark, lines, monkeypatch, piece_lines):
    from motiflane.operators import scoring

    monkeypatch.setattr(scoring, "PIECE_LINES", piece_lines)
    searches = spark.createDataFrame([("large", 7, True), ("b", 9, False), ("d", 11, True)], "collection string, k int, last boolean")
    searched = lines.join(searches, "collection")
    columns = {"by": ["collection"], "k_col": "k", "mode_col": "last"}
    expected = consensus(score_motifs(searched, None, with_motif=False, **columns), ["collection", "k", "last"])
    assert sorted(map(str, least_scores(searched, None, **columns).collect())) == sorted(map(str, expected.collect()))
    if piece_lines > 2500:
        # A group that one task holds needs one row, not one for every motif.
        dealt = scoring.in_pieces(searched, ["collection", "k", "last"])
        assert dealt.where("_pieces > 1").isEmpty()


def test_groups_whose_least_number_is_a_bound_are_scored_again(lines, monkeypatch):
    from motiflane.operators import scoring

    expected = consensus(score_motifs(lines, 7, by=["collection"], with_motif=False), ["collection"]).collect()
    whole = scoring._least_scores_fn

    def unsure(*args):
        run = whole(*args)

        def changed(batches):
            for rb in run(batches):
                yield rb.set_column(rb.num_columns - 1, rb.schema.field("exact"), scoring.pa.array([False] * rb.num_rows))

        return changed

    monkeypatch.setattr(scoring, "_least_scores_fn", unsure)
    found = least_scores(lines, 7, by=["collection"]).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_report_writes_few_files_per_collection(spark, tmp_path):
    rows = [(f"f{i % 5}", i, f"c{i % 40}", "acgtacgtacgt") for i in range(2000)]
    spark.createDataFrame(rows, LINE).repartition(8).write.parquet(f"{tmp_path}/dna_lines.parquet")
    report = collections.report_by_collection(spark, str(tmp_path), f"{tmp_path}/out", k=3)
    assert report.count() == 2000
    assert len(list((tmp_path / "out").rglob("*.parquet"))) <= 40 + 8


def test_runs_of_equal_groups_read_a_key_once_for_each_run():
    from motiflane.operators import scoring

    keys = {"collection": ["x", "x", None, None, "y"], "k": [1, 1, 1, 2, 2]}
    batch = scoring.pa.RecordBatch.from_pydict(keys)
    assert scoring._group_runs(batch, ["collection", "k"]) == [(("x", 1), 0, 2), ((None, 1), 2, 3), ((None, 2), 3, 4), (("y", 2), 4, 5)]
    assert scoring._group_runs(batch, []) == [((), 0, 5)]
    assert scoring._group_runs(batch.slice(5), ["k"]) == []
