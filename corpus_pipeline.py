"""Prepare a training corpus: choose, deduplicate, mix and encode documents.

Every stage takes the documents that the one before it kept. All but the last return them
with the columns that they came with.

Stages decide on rows, not on ids: rows that repeat a ``doc_id``, or have none, are documents
of their own. A NULL text counts as empty. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.llm.byte_bpe import decode_ids, encode_texts
from motiflane.llm.exact_dedup import find_equal_texts
from motiflane.llm.near_dedup import group_near_duplicates
from motiflane.llm.quality import resample
from motiflane.llm.source_mixing import words_taken
from motiflane.session import save_table
from motiflane.sources.lines import read_table


# Name of the row number that a stage adds; documents have no column of this name.
ROW = "corpus_pipeline_row"


def number_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for each row, and the same rows with that number as ``doc_id``.

    Documents come from files, whose rows Spark numbers alike on every read.
    """
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    return rows, rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def keep(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """The numbered rows that ``decisions`` keeps, without their numbers."""
    return rows.join(decisions.where("kept").select(F.col("doc_id").alias(ROW)), ROW, "left_semi").drop(ROW)


def choose_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality sample leaves out."""
    rows, numbered = number_rows(docs)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    return keep(rows, resample(numbered, rows.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "quality")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the last in the table."""
    rows, numbered = number_rows(docs)
    return keep(rows, find_equal_texts(numbered))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in the table."""
    rows, numbered = number_rows(docs)
    return keep(rows, group_near_duplicates(numbered))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights.

    A document appears as often as the mix takes its words, rounded to whole documents.
    """
    rows, numbered = number_rows(docs)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = words_taken(numbered).select(F.col("doc_id").alias(ROW), F.explode(F.array_repeat(F.lit(1), times)).alias("time"))
    return rows.join(taken.select(ROW), ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return decode_ids(encode_texts(docs)).select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", choose_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return docs
