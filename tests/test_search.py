"""Small hand-made inputs with known answers, in both window modes."""

import pytest
from pyspark.sql import functions as F

from motiflane.functions.expressions import hamming
from motiflane.operators.scoring import score_motifs
from motiflane.plans import search
from motiflane.plans.common import group_consensus, number_lines, report_lines

# name: (sequences, k, default answer, answer with the final window)
CASES = {
    "basic": (["ttacgtt", "gacgcc", "ccatgaa"], 3, "acg 1: acg/0/2 acg/0/1 atg/1/2", "acg 1: acg/0/2 acg/0/1 atg/1/2"),
    "last_window": (["aacg", "ttcg"], 2, "ac 1: ac/0/1 tc/1/1", "cg 0: cg/0/2 cg/0/2"),
    "short": (["acgt", "ac", ""], 2, "ac 6: ac/0/0 NULL/3/-1 NULL/3/-1", "ac 3: ac/0/0 ac/0/0 NULL/3/-1"),
    "leftmost": (["acacacg"], 2, "ac 0: ac/0/0", "ac 0: ac/0/0"),
    "tie": (["tca"], 1, "c 0: c/0/1", "a 0: a/0/2"),
    "foreign": (["ACGT", "nnnn"], 2, "aa 4: AC/2/0 nn/2/0", "aa 4: AC/2/0 nn/2/0"),
    "duplicates": (["tta", "tta", "cca"], 2, "tt 2: tt/0/0 tt/0/0 cc/2/0", "ta 1: ta/0/1 ta/0/1 ca/1/1"),
    "unseen": (["caat", "acat", "aact"], 3, "aaa 3: caa/1/0 aca/1/0 aac/1/0", "aat 2: aat/0/1 cat/1/1 aac/1/0"),
}


def lines_df(spark, seqs):
    rows = [("f.txt", i, "c", s) for i, s in enumerate(seqs)]
    return spark.createDataFrame(rows, "source_file string, line_no long, collection string, sequence string")


def answer(spark, seqs, k, include_last):
    lines = lines_df(spark, seqs)
    best = group_consensus(lines, k, (), include_last)
    rep = report_lines(number_lines(lines), best, (), include_last).orderBy("sequence_id").collect()
    if not rep:
        return ""
    head = f"{rep[0].motif} {rep[0].total_distance}:"
    return head + "".join(f" {r.matched if r.matched is not None else 'NULL'}/{r.min_distance}/{r.alignment_index}" for r in rep)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_cases(spark, name):
    seqs, k, default, textbook = CASES[name]
    assert answer(spark, seqs, k, False) == default
    assert answer(spark, seqs, k, True) == textbook


def test_empty_input_gives_nothing(spark):
    lines = lines_df(spark, [])
    assert score_motifs(lines, 3).count() == 0
    assert group_consensus(lines, 3).count() == 0


@pytest.mark.parametrize("k", [-1, 0, 16])
def test_bad_k_is_refused(spark, k):
    with pytest.raises(ValueError):
        score_motifs(lines_df(spark, ["acgt"]), k)


def test_hamming_pairs(spark):
    pairs = [("acgt", "acgt", 0), ("acgt", "acga", 1), ("acgt", "cgta", 4), ("acgt", "ac", 2), ("acgt", "tc", 3),
             ("", "acg", 3), ("", "", 0), ("ACGT", "acgt", 4), ("nn", "nn", 0), (None, "a", None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(hamming("a", "b")).collect()]
    assert got == [d for _, _, d in pairs]


def test_grouped_scores_add_up_and_ignore_partitioning(spark):
    seqs = ["acgtacgtta", "ttttgggcca", "acgatcgatt", "gg", "ACGTnacgta"]
    rows = [("f.txt", i, "x" if i % 2 else "y", s) for i, s in enumerate(seqs)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, collection string, sequence string")
    whole = {r.motif: r.total_distance for r in score_motifs(lines, 3).collect()}
    parts = {}
    for r in score_motifs(lines, 3, by=["collection"], num_partitions=3).collect():
        parts[r.motif] = parts.get(r.motif, 0) + r.total_distance
    assert whole == parts
    again = {r.motif: r.total_distance for r in score_motifs(lines.repartition(5), 3, num_partitions=7).collect()}
    assert again == whole


def test_report_invariants(spark):
    seqs = ["acgtacgtta", "ttttgggcca", "acgatcgatt", "gg", "ACGTnacgta", "tcgatcgaaa"]
    lines = lines_df(spark, seqs)
    best = group_consensus(lines, 4)
    rep = report_lines(lines, best).withColumn("h", hamming("motif", "matched")).collect()
    assert sum(r.min_distance for r in rep) == rep[0].total_distance
    assert all(r.h == r.min_distance for r in rep if r.matched is not None)
    textbook = group_consensus(lines, 4, (), True).collect()[0]
    scores = {r.motif: r.total_distance for r in score_motifs(lines, 4).collect()}
    assert textbook.total_distance <= scores[textbook.motif]


def test_numbering_is_dense_in_key_order(spark):
    rows = [("b.txt", 7, "c", "a"), ("a.txt", 3, "c", "a"), ("a.txt", 100000, "c", "a"), ("b.txt", 0, "c", "a"), ("a.txt", 1, "c", "a")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, collection string, sequence string")
    got = [(r.source_file, r.line_no) for r in number_lines(df).orderBy("sequence_id").collect()]
    assert got == sorted((r[0], r[1]) for r in rows)
    assert sorted(r.sequence_id for r in number_lines(df).collect()) == list(range(5))


def test_several_lengths_share_one_pass_over_the_lines(spark, tmp_path, monkeypatch):
    lines_df(spark, ["gattacagat", "ccgattacag", "nngattac", "acg", ""]).write.parquet(f"{tmp_path}/dna_lines.parquet")
    passes = []
    monkeypatch.setattr(search, "score_motifs", lambda *args, **kwargs: passes.append(args) or score_motifs(*args, **kwargs))
    found = {r.k: (r.motif, r.total_distance, r.mean_distance) for r in search.multi_k_consensus(spark, str(tmp_path), (2, 5, 3)).collect()}
    assert len(passes) == 1
    for k in (2, 3, 5):
        best = search.consensus_of_all(spark, str(tmp_path), k).first()
        assert found.pop(k) == (best.motif, best.total_distance, best.total_distance / 5)
    assert not found
