"""Hard negatives for contrastive training, with exact scores from a residue number system.

Inner products of whole numbers can pass what float32 holds exactly. Modulo a small prime
they can't: both matrices are reduced by each of several primes and multiplied in float32,
and the Chinese remainder theorem puts the signed score together from the remainders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motiflane.llm.vectors import matrix, meet_blocks, pack_blocks, scale_vectors
from motiflane.session import save_table

SCALE = 256
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 5
# A negative's score in percent of the positive's.
WINDOW = (80, 100)
BLOCK_ROWS = 1 << 15
ANCHOR_ROWS = 128
ANCHORS_AT_ONCE = 16

# The largest primes below 1024. Remainders lie within 510 of zero, so a sum of 64 products
# stays below 2^24, up to which float32 holds every whole number.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
TERMS = 64


def remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, as the float32 numbers nearest to zero."""
    return ((values + prime // 2) % prime - prime // 2).astype(np.float32)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T`` of whole numbers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width].astype(np.int64), b[:, :width].astype(np.int64)
    bound = width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    score, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        if product > 2 * bound:
            break
        x, y = remainders(a, prime), remainders(b, prime)
        parts = (x[:, i : i + TERMS] @ y[:, i : i + TERMS].T for i in range(0, width, TERMS))
        rest = sum(part.astype(np.int64) % prime for part in parts)
        # The next digit of the score in the mixed base of the primes so far.
        digit = (rest - score) % prime * pow(product, -1, prime) % prime
        score += product * digit
        product *= prime
    score[score > product // 2] -= product
    return score


def first_of(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the greatest scores, ties to the earlier row."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


def block_of(table: pa.Table) -> dict[str, np.ndarray]:
    """The ids, labels and values of a block, and what else its rows have."""
    others = {name: table.column(name).to_pylist() for name in table.column_names if name not in ("vec_id", "label", "values", "block")}
    return {"ids": table.column("vec_id").to_numpy(), "labels": table.column("label").to_numpy(), "values": matrix(table)} | others


def scored(anchors: dict, rows: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place in its block with its scores for all rows."""
    for at in range(0, len(anchors["ids"]), ANCHORS_AT_ONCE):
        yield from enumerate(inner_products(anchors["values"][at : at + ANCHORS_AT_ONCE], rows["values"]), at)


def columns(names: tuple[str, ...], found: list[tuple]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([np.broadcast_to(f[i], f[-1].shape) for f in found]) for i, name in enumerate(names)} if found else {}


def find_positives(anchors: dict, rows: dict, k: int) -> dict[str, np.ndarray]:
    """The ``k`` best rows of a block that have the anchor's label, for each anchor."""
    found = []
    for i, scores in scored(anchors, rows):
        best = first_of(scores, np.flatnonzero((rows["labels"] == anchors["labels"][i]) & (rows["ids"] != anchors["ids"][i])), k)
        found.append((anchors["ids"][i], rows["ids"][best], scores[best]))
    return columns(("anchor_id", "positive_id", "positive_score"), found)


def find_negatives(anchors: dict, rows: dict, k: int, window: tuple[int, int]) -> dict[str, np.ndarray]:
    """The ``k`` best rows of other labels inside each positive's window, for each anchor and positive."""
    found = []
    for i, scores in scored(anchors, rows):
        others = np.flatnonzero(rows["labels"] != anchors["labels"][i])
        their = 100 * scores[others]
        for positive in anchors["positives"][i]:
            low, high = (percent * positive["positive_score"] for percent in window)
            best = first_of(scores, others[(low <= their) & (their <= high)], k)
            found.append((anchors["ids"][i], positive["positive_id"], positive["positive_score"], rows["ids"][best], scores[best]))
    return columns(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), found)


def mine_negatives(
    table: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    anchor_step: int = ANCHOR_STEP,
    scale: int = SCALE,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's best rows of its own label.

    Reads ``vec_id, embedding`` and ``label``; other columns are ignored. Anchors are the rows
    whose ``vec_id`` is divisible by ``anchor_step``. Their positives are the ``positives``
    best rows of the same label by inner product of ``floor(scale * x)``. For each positive
    the ``negatives`` best rows of other labels are returned whose score lies within
    ``window`` percent of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, ranks from 1, ties to the smaller ``vec_id``.

    Rows without ``vec_id`` or label, and vectors that are NULL or hold a NULL or non-finite
    component, take no part. Rows repeating a ``vec_id`` count as one. A shorter vector counts
    as if it ended in zeros. An anchor without positives or negatives gives no rows, and so
    does an empty table.
    """
    vectors = scale_vectors(table, scale, "label")
    anchors = vectors.where(F.col("vec_id") % anchor_step == 0)
    rows = pack_blocks(vectors, BLOCK_ROWS, block_of)
    near = meet_blocks(
        pack_blocks(anchors, ANCHOR_ROWS, block_of), rows, lambda a, r: find_positives(a, r, positives), "anchor_id long, positive_id long, positive_score long"
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    listed = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = save_table(anchors.join(listed, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = meet_blocks(
        pack_blocks(asking, ANCHOR_ROWS, block_of),
        rows,
        lambda a, r: find_negatives(a, r, negatives, window),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
