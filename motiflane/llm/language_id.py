"""Language identification with a small convolutional network over bytes.

Filters two to four bytes wide run over fixed-length windows of a text; the greatest
response of each filter in a window feeds a softmax over the languages. The network is
trained here, in numpy, on windows of labelled documents.

A filter over one-hot bytes is a sum of table entries, one per byte, so a convolution is
done by looking up tables of byte pairs instead of multiplying.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motiflane.sources.lines import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Windows per language that the network is trained on, at most about.
WINDOWS_PER_LANGUAGE = 3000
EPOCHS = 12
WINDOWS_AT_ONCE = 512


def _byte_kinds() -> np.ndarray:
    """Kinds of bytes: 0 padding and signs, 1 digits, letters without case, then those beyond ASCII."""
    kinds = np.zeros(256, np.int32)
    kinds[48:58] = 1
    kinds[65:91] = kinds[97:123] = np.arange(2, 28)
    kinds[128:192] = 28 + np.arange(64) % 32
    kinds[192:] = 60 + np.arange(64) // 16
    return kinds


KIND = _byte_kinds()
KINDS = int(KIND.max()) + 1


def windows_of(text: str) -> np.ndarray:
    """All windows of the whole text as rows of byte kinds; the last is padded."""
    kinds = KIND[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    rows = np.zeros((max(1, -(-len(kinds) // WINDOW)), WINDOW), np.int32)
    rows.reshape(-1)[: len(kinds)] = kinds
    return rows


class ByteNetwork:
    """Filters ``f[w]`` (w, kinds, FILTERS), output weights and biases."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.p = {f"f{w}": rng.normal(0, 0.3, (w, KINDS, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.p["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.p["bias"] = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Filter responses at every place: (windows, places, FILTERS)."""
        f = self.p[f"f{width}"]
        pairs = lambda i: (f[i][:, None] + f[i + 1]).reshape(-1, FILTERS)
        codes = windows[:, :-1] * KINDS + windows[:, 1:]
        places = WINDOW - width + 1
        found = pairs(0)[codes[:, :places]]
        if width == 3:
            found += f[2][windows[:, 2:]]
        elif width == 4:
            found += pairs(2)[codes[:, 2:]]
        return found

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.p["out"] + self.p["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self.responses(windows, w).max(axis=1) for w in WIDTHS], axis=1)
        return self.log_probabilities(pooled)

    def train(self, windows: np.ndarray, wanted: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.005, seed: int = 0) -> None:
        """Minimise cross entropy with Adam; the gradient reaches each filter at its greatest response."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                x, y = windows[order[at : at + batch]], wanted[order[at : at + batch]]
                found = [self.responses(x, w) for w in WIDTHS]
                where = [r.argmax(axis=1) for r in found]
                pooled = np.concatenate([r.max(axis=1) for r in found], axis=1)
                error = np.exp(self.log_probabilities(pooled))
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.p["out"].T) * (pooled > 0)
                slope = {"out": np.maximum(pooled, 0).T @ error, "bias": error.sum(axis=0)}
                for i, w in enumerate(WIDTHS):
                    g = slope[f"f{w}"] = np.zeros_like(self.p[f"f{w}"])
                    for j in range(w):
                        seen = np.take_along_axis(x, where[i] + j, axis=1)
                        np.add.at(g[j], (seen, np.arange(FILTERS)[None, :]), back[:, i * FILTERS : (i + 1) * FILTERS])
                step += 1
                for k, g in slope.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def train_network(docs: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network trained on one window of about ``per_language`` documents of each language.

    Uses ``doc_id, text, lang`` of documents that have both and aren't held out. Documents
    and the places of their windows are chosen by hash. None if there is no such document.
    """
    labelled = docs.where(~is_held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    place = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    start = (place(2) * F.greatest(F.length("text") - WINDOW, F.lit(0))).cast("int") + 1
    rows = labelled.where(place(1) < share).select("lang", F.substring("text", start, F.lit(WINDOW)).alias("part")).orderBy("lang", "part").collect()
    network = ByteNetwork(sorted(counts))
    number = {lang: i for i, lang in enumerate(network.languages)}
    rows = [r for r in rows if r["part"]]
    if rows:
        network.train(np.concatenate([windows_of(r["part"])[:1] for r in rows]), np.array([number[r["lang"]] for r in rows]))
    return network


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict each text's language: ``doc_id, held_out, lang_pred, score``, one row per input row.

    Trains on the documents that aren't held out, then reads every window of every text;
    the windows' mean log probabilities decide. Predictions use the text alone. ``lang_pred``
    is ``und`` with score 0 where the text is NULL or has no letter, or where there was
    nothing to learn from. Columns other than ``doc_id, text, lang`` are ignored. A row
    without ``doc_id`` isn't held out. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    network = docs.sparkSession.sparkContext.broadcast(train_network(texts))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = network.value
        for batch in batches:
            named, scores = [], []
            for text, readable in zip(batch.column("text"), batch.column("readable").to_pylist()):
                if net is None or not readable:
                    named.append("und")
                    scores.append(0.0)
                    continue
                windows = windows_of(text.as_py())
                total = sum(net.predict(windows[at : at + WINDOWS_AT_ONCE]).sum(axis=0, dtype=np.float64) for at in range(0, len(windows), WINDOWS_AT_ONCE))
                likely = np.exp(total / len(windows) - (total / len(windows)).max())
                named.append(net.languages[int(likely.argmax())])
                scores.append(float(likely.max() / likely.sum()))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "lang_pred": pa.array(named, pa.string()), "score": pa.array(scores, pa.float64())}
            )

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return texts.select("doc_id", is_held_out().alias("held_out"), "text", readable.alias("readable")).mapInArrow(
        predict, f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
