"""Choose documents that read like good ones, by importance resampling.

Two generative models count hashed words and word pairs: one of documents labelled good,
one of all text. A document's weight is the ratio of its likelihoods. Adding Gumbel noise
to the logarithms and keeping the k greatest samples documents by weight, without repeats.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.operators.running import add_row_number
from motiflane.session import save_table
from motiflane.sources.lines import read_table

BUCKETS = 1 << 13
# Most labelled documents that the target model and the cut are learnt from.
LABELLED = 20_000
CACHED_TOKENS = 1 << 19
# Runs of letters and digits, and runs of signs: "end.***" gives "end" and ".***".
TOKEN = re.compile(r"\w+|[^\w\s]+")


class _TokenHashes(dict):
    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        self[token] = value = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


def hashed_ngrams(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Buckets of all words and of all pairs of neighbours."""
    tokens = TOKEN.findall((text or "").lower())
    words = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    pairs = (words[:-1] * np.uint64(0x9E3779B1) + words[1:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Counts over the whole table, by bucket: row 0 of all documents, row 1 of those with ``is_target``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = _TokenHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_target in zip(batch.column("text"), batch.column("is_target").to_pylist()):
                found = np.bincount(hashed_ngrams(text.as_py(), known), minlength=BUCKETS)
                counts[0] += found
                if is_target:
                    counts[1] += found
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "everything": counts[0], "target": counts[1]})

    summed = docs.select("text", "is_target").mapInArrow(count, "bucket long, everything long, target long")
    counts = np.zeros((2, BUCKETS))
    for row in summed.groupBy("bucket").agg(F.sum("everything"), F.sum("target")).collect():  # one row per bucket
        counts[:, row[0]] = row[1:]
    return counts


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The cut with the fewest good values below and bad ones above, each as a share; midway between values."""
    if not len(good) or not len(bad):
        return float("-inf")
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[values[0] - 1], (values[:-1] + values[1:]) / 2])
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmin(lost + passed)])


def resample(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, seed: int = 0) -> DataFrame:
    """Which documents a quality sample keeps: ``doc_id, log_weight, kept``, one row per input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); a document labelled twice has
    the lesser label. At most ``labelled`` of them,
    chosen by hash, are used: half of the good ones teach the target model, the other half
    of all tell how many documents to keep, namely as many as weigh more than the cut that
    parts good from bad best. The model of all text counts every document. Columns other
    than ``doc_id`` and ``text`` are ignored. NULL and empty texts weigh 1, log 0. Without
    good or without bad labels all documents are kept. An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .select(F.col("doc_id").alias("labelled_id"), "quality", (F.pmod(order, F.lit(2)) == 0).alias("teaches"))
        .orderBy(F.xxhash64(F.lit(seed + 1), "labelled_id"), "labelled_id")
        .limit(labelled)
    )
    known = F.broadcast(save_table(sample, "labelled_documents"))
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, F.col("doc_id") == F.col("labelled_id"), "left")
    counts = count_ngrams(marked.withColumn("is_target", F.coalesce(F.col("teaches") & (F.col("quality") == 1), F.lit(False))))
    shares = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(shares[1] / shares[0]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _TokenHashes()
        for batch in batches:
            weights = [float(ratio.value[hashed_ngrams(text.as_py(), hashes)].sum()) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in ("doc_id", "quality", "teaches")} | {"log_weight": pa.array(weights, pa.float64())})

    types = dict(marked.dtypes)
    weighed = save_table(
        marked.select("doc_id", "quality", "teaches", "text").mapInArrow(
            weigh, f"doc_id {types['doc_id']}, quality {types['quality']}, teaches boolean, log_weight double"
        ),
        "document_weights",
    )
    tried = np.array([(r.quality, r.log_weight) for r in weighed.where("not teaches").select("quality", "log_weight").collect()]).reshape(-1, 2)
    cut = best_cut(tried[tried[:, 0] == 1, 1], tried[tried[:, 0] == 0, 1])
    k = weighed.where(F.col("log_weight") > cut).count()
    uniform = (F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    drawn = weighed.withColumn("place", -(F.col("log_weight") - F.log(-F.log(uniform))))
    return add_row_number(drawn, ["place", "doc_id"], name="rank").select("doc_id", "log_weight", (F.col("rank") < k).alias("kept"))


def quality_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality sample of all documents."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
