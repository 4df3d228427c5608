"""Score whole documents with a recurrent language model trained on the corpus.

Word counts cover all training documents. Each task trains a copy of the model on its own
share of them and the copies are averaged, a few at a time, so that the text used for
training grows with the corpus and no task gathers it.

A bounded list of the most frequent words travels to every task. All other words are met
by a join with the counts; with the frequent ones gone, no key of that join is hot.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.llm.recurrent import RecurrentModel
from motiflane.llm.texts import whole_text
from motiflane.session import save_table
from motiflane.sources.lines import read_table

# Words the model tells apart; all others are one input, and share its probability by count.
VOCABULARY = 2000
# Frequent words whose counts every task holds.
FREQUENT = 20_000
# Each round trains on its part of the documents, starting from the average of the one before.
ROUNDS = 2
MERGED_AT_ONCE = 16
TEXTS_AT_ONCE = 4096
COUNTED_AT_ONCE = 1 << 18
# Stands for the end of a text. Words have no blanks, so no word is equal to it.
END = " "


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of the documents, by id, that nothing is learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(7)) == 2, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """Saved rows ``word, c`` over all of ``texts``, with one END for each.

    Tasks add up their own words first, a bounded number of distinct ones at a time.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in counts], pa.string()), "c": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(text.as_py().encode().lower().split())
                counts[END.encode()] += 1
                if len(counts) >= COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    partial = texts.select("text").mapInArrow(count, "word string, c long")
    return save_table(partial.groupBy("word").agg(F.sum("c").alias("c")), "word_counts")


def _numbers(text: str, known: dict[str, int], other: int) -> np.ndarray:
    words = text.encode().lower().split()
    return np.array([known.get(w, other) for w in words] + [known[END.encode()]])


def train_model(texts: DataFrame, words: list[tuple[str, int]], rest: int) -> tuple[RecurrentModel, dict[bytes, int]]:
    """Train on all of ``texts``; ``words`` are the vocabulary with counts, ``rest`` counts all others."""
    known = {word.encode(): i for i, (word, _) in enumerate(words)}
    other = len(known)
    model = RecurrentModel(np.array([c for _, c in words] + [rest], float), known[END.encode()])
    schema = "weight double, model binary"

    def learn(start):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Later tasks of this worker get the same broadcast object, so it is never trained itself.
            copy, used, waiting, held = deepcopy(start.value), 0, [], 0
            for batch in batches:
                for text in batch.column("text"):
                    waiting.append(_numbers(text.as_py(), known, other))
                    held += len(waiting[-1])
                    if held >= 1 << 18:
                        copy.train(np.concatenate(waiting))
                        used, waiting, held = used + held, [], 0
            if waiting:
                copy.train(np.concatenate(waiting))
            if used + held:
                yield pa.RecordBatch.from_pydict({"weight": [float(used + held)], "model": pa.array([pickle.dumps(copy.p)], pa.binary())})

        return run

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0.0, None
        for batch in batches:
            for row in range(batch.num_rows):
                w, p = batch.column("weight")[row].as_py(), pickle.loads(batch.column("model")[row].as_py())
                weight += w
                total = {k: w * v.astype(float) + (total[k] if total else 0) for k, v in p.items()}
        if total:
            mean = {k: (v / weight).astype(np.float32) for k, v in total.items()}
            yield pa.RecordBatch.from_pydict({"weight": [weight], "model": pa.array([pickle.dumps(mean)], pa.binary())})

    for turn in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        copies = save_table(share.mapInArrow(learn(texts.sparkSession.sparkContext.broadcast(model)), schema), "trained_models")
        left = copies.count()
        while left > 1:
            left = -(-left // MERGED_AT_ONCE)
            copies = copies.repartition(left).mapInArrow(average, schema)
        for row in copies.collect():  # one row, or none where no text fell into this share
            model.p = pickle.loads(row["model"])
    return model, known


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, by word counts and by the recurrent model.

    Returns one row per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``. Tokens are the words in lower case (A-Z) and one end. Nothing is
    learnt from held-out documents; a row without ``doc_id`` isn't held out. A NULL text
    counts as empty and has its end alone. Columns other than ``doc_id`` and ``text`` are
    ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", is_held_out().alias("held_out"), whole_text().alias("text"))
    training = texts.where("not held_out")
    counts = count_words(training)
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    top = [(r["word"], r["c"]) for r in counts.orderBy(F.desc("c"), "word").limit(FREQUENT).collect()]
    vocabulary = [x for x in top if x[0] != END][: VOCABULARY - 1]
    vocabulary = sorted([*vocabulary, (END, dict(top).get(END, 0))], key=lambda x: (-x[1], x[0]))
    rest, rest_words = n - sum(c for _, c in vocabulary), max(0, v - len(vocabulary))
    model, known = train_model(training, vocabulary, rest)
    # (c + 1) / (N * 1 + V + 1), for all words and for those outside the vocabulary.
    all_words, other_words = float(np.log10(n + v + 1)), float(np.log10(rest + rest_words + 1))
    logs_of_frequent = {word.encode(): float(np.log10(c + 1)) for word, c in top}
    shared = spark.sparkContext.broadcast((model, known, logs_of_frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, frequent = shared.value
        other = len(known)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                numbers, sums, rare = [], [], []
                for text in part.column("text").to_pylist():
                    words = text.encode().lower().split()
                    words.append(END.encode())
                    numbers.append(np.array([known.get(w, other) for w in words]))
                    logs = [frequent.get(w) for w in words]
                    unmet = Counter(w for w, x in zip(words, logs) if x is None)
                    met = [x for x in logs if x is not None]
                    sums.append((len(met), sum(met), sum(x for w, x in zip(words, logs) if x is not None and w not in known)))
                    rare.append([(w.decode(), k) for w, k in unmet.items()])
                n_known, log_all, log_other = map(list, zip(*sums))
                yield pa.RecordBatch.from_pydict(
                    {name: part.column(name) for name in ("row", "doc_id", "held_out")}
                    | {
                        "n_tokens": pa.array([len(x) for x in numbers], pa.int64()),
                        "n_other": pa.array([int((x == other).sum()) for x in numbers], pa.int64()),
                        "n_known": pa.array(n_known, pa.int64()),
                        "log_all": pa.array(log_all, pa.float64()),
                        "log_other": pa.array(log_other, pa.float64()),
                        "model_score": pa.array(model.score(numbers) / np.log(10), pa.float64()),
                        "rare": pa.array([[{"word": w, "times": k} for w, k in r] for r in rare], pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))),
                    }
                )

    schema = (
        f"row long, doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_other long, n_known long, "
        "log_all double, log_other double, model_score double, rare array<struct<word:string,times:bigint>>"
    )
    scored = save_table(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(score, schema), "scored_documents")
    met = (
        scored.select("row", F.explode("rare").alias("r"))
        .select("row", "r.word", "r.times")
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(met, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("times", F.lit(0))).alias("n_known"),
            F.lit(n).cast("long").alias("train_tokens"),
            (F.col("log_all") + logs - F.col("n_tokens") * all_words).alias("base_score"),
            (F.col("model_score") + F.col("log_other") + logs - F.col("n_other") * other_words).alias("score"),
        )
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents."""
    return score_documents(read_table(spark, sf_dir, "documents"))
