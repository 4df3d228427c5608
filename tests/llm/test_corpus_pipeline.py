"""The stages of the corpus pipeline on repeated rows, missing ids and clashing column names."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, col string, kept boolean, times int, row long"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    words = [f"word{i}" for i in range(60)]
    texts = {1: " ".join(words), 2: " ".join(words).upper(), 3: " ".join([*words, "more"]), 4: "quite another text", 5: None, 6: ""}
    rows = [(i, t, "ab"[i % 2], f"c{i}", False, 7, 8) for i, t in texts.items()]
    rows += [(4, "quite another text", "a", "c4", False, 7, 8)] * 2 + [(None, "no id", "a", "n", None, 0, 0), (None, "no id either", None, "n", None, 0, 0)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (4, 1), (4, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def run_stage(spark, folder, name):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[name](spark, table, folder)
    assert found.columns == table.columns
    return sorted((r.text or "").lower() for r in found.collect())


def test_quality_keeps_each_row_once(spark, docs):
    assert len(run_stage(spark, docs, "quality")) == 10  # there are no bad labels to tell a cut from


def test_exact_copies_leave_one_row(spark, docs):
    found = run_stage(spark, docs, "exact_dedup")
    assert len(found) == len(set(found)) == 6 and {"no id", "no id either", "", "quite another text"} < set(found)


def test_near_copies_leave_one_row(spark, docs):
    found = run_stage(spark, docs, "near_dedup")
    assert found.count("quite another text") == 1 and sum(t.startswith("word0") for t in found) == 1 and {"no id", "no id either"} < set(found)


def test_mix_returns_whole_rows(spark, docs):
    assert set(run_stage(spark, docs, "source_mixing")) <= set(run_stage(spark, docs, "quality"))


def test_whole_pipeline_and_empty_tables(spark, docs, tmp_path):
    assert corpus_pipeline.run(spark, docs).count() > 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{docs}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
