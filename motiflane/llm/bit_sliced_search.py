"""Exact top-k search by inner product over a bit-sliced index.

The index holds, for each component and each binary digit of it, one bitmap over the rows of
a block. A query's scores are sums of components times its own whole numbers, so they are
found for all rows at once by adding bitmaps digit by digit. The sums are bitmaps too: from
the highest digit down they tell the greatest scores apart, until only rows with equal
scores are left at the boundary, which are taken in order of their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motiflane.llm.vectors import matrix, meet_blocks, pack_blocks, scale_vectors
from motiflane.sources.lines import read_table

SCALE = 64
TOP = 20
QUERY_STEP = 20
INDEX_ROWS = 1 << 16
QUERY_ROWS = 256


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Flags along the last axis as 64-bit words, the first flag in the lowest bit."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def slice_block(table: pa.Table) -> dict:
    """The index of one block: ``slices[digit, side, component]`` are bitmaps of rows.

    Components are stored as their distance from the ``least`` one. Side 1 has all digits
    turned, which is ``top`` less the value and serves queries with a negative number there.
    """
    values = matrix(table)
    least = values.min(axis=0)
    above = (values - least).T
    digits = max(1, int(above.max(initial=0)).bit_length())
    plain = np.stack([to_bitmap(above >> d & 1 != 0) for d in range(digits)])
    return {"ids": table.column("vec_id").to_numpy(), "least": least.astype(np.int64), "top": (1 << digits) - 1, "slices": np.stack([plain, ~plain], axis=1)}


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of two stacks of bit-sliced numbers, lowest digit first; ``b`` may have fewer digits."""
    out = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    carry = np.zeros(a.shape[1:], np.uint64)
    for digit, x in enumerate(a):
        if digit < len(b):
            differ = x ^ b[digit]
            out[digit] = differ ^ carry
            carry = x & b[digit] | differ & carry
        else:
            out[digit] = x ^ carry
            carry = x & carry
    out[-1] = carry
    return out


def add_all(numbers: np.ndarray) -> np.ndarray:
    """The sum of bit-sliced numbers along axis 1, by halves."""
    while (count := numbers.shape[1]) > 1:
        half = count // 2
        sums = add(numbers[:, :half], numbers[:, half : 2 * half])
        if count % 2:
            last = np.zeros((len(sums), 1, sums.shape[2]), np.uint64)
            last[:-1] = numbers[:, -1:]
            sums = np.concatenate([sums, last], axis=1)
        numbers = sums
    return numbers[:, 0]


def weighted_sum(index: dict, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of the digits of every row's score, and the number by which they are too great."""
    size, negative = np.abs(query), query < 0
    total = np.zeros((1, index["slices"].shape[-1]), np.uint64)
    for digit in reversed(range(int(size.max(initial=0)).bit_length())):
        total = np.concatenate([np.zeros_like(total[:1]), total])  # twice the sum so far
        chosen = np.flatnonzero(size >> digit & 1)
        if len(chosen):
            part = add_all(index["slices"][:, negative[chosen].astype(int), chosen])
            total = add(total, part) if len(total) >= len(part) else add(part, total)
    return total, int(size[negative].sum()) * index["top"] - int(query @ index["least"])


def greatest(digits: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows with the greatest sums among the bitmap ``rows``; equal ones in order."""
    sure, open_rows = np.zeros_like(rows), rows
    for digit in digits[::-1]:
        with_digit = sure | open_rows & digit
        count = int(np.bitwise_count(with_digit).sum())
        if count <= k:
            sure, open_rows = with_digit, open_rows & ~digit
        else:
            open_rows = open_rows & digit
        if count == k:
            return places(sure)
    found = places(sure)
    return np.concatenate([found, places(open_rows)[: k - len(found)]])


def places(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


def search_block(queries: tuple[np.ndarray, np.ndarray], index: dict, k: int) -> dict[str, np.ndarray]:
    """The ``k`` best rows of a block for each query, without the query's own row."""
    ids, width = index["ids"], len(index["least"])
    everything = to_bitmap(np.ones(len(ids), bool))
    found = []
    for query_id, query in zip(*queries):
        query = np.pad(query[:width], (0, max(0, width - len(query)))).astype(np.int64)
        digits, excess = weighted_sum(index, query)
        rows = everything.copy()
        own = np.searchsorted(ids, query_id)
        if own < len(ids) and ids[own] == query_id:
            rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        best = greatest(digits, rows, k)
        bits = digits[:, best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)
        scores = (bits.astype(np.int64) << np.arange(len(digits))[:, None]).sum(axis=0) - excess
        found.append((np.full(len(best), query_id), ids[best], scores))
    return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found))))


def search_vectors(table: DataFrame, k: int = TOP, query_step: int = QUERY_STEP, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the greatest inner product for every ``query_step``-th id.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Components count as
    ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score`` with ranks from 1, ties
    to the smaller ``vec_id``, and fewer than ``k`` rows only where the table has no more.
    Vectors that are NULL or hold a NULL or non-finite component take no part, nor do rows
    without ``vec_id``. Rows repeating a ``vec_id`` count as one. A shorter vector counts as
    if it ended in zeros. An empty table gives an empty result.
    """
    vectors = scale_vectors(table, scale)
    asking = pack_blocks(vectors.where(F.col("vec_id") % query_step == 0), QUERY_ROWS, lambda t: (t.column("vec_id").to_numpy(), matrix(t)))
    index = pack_blocks(vectors, INDEX_ROWS, slice_block)
    best = meet_blocks(asking, index, lambda queries, block: search_block(queries, block, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best rows for every twentieth vector of the ``embeddings`` table."""
    return search_vectors(read_table(spark, sf_dir, "embeddings"))
