"""Aligning a motif with a line: least window distance and its leftmost offset."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motiflane.functions import kernels

ALIGNMENT_TYPE = T.StructType(
    [T.StructField("min_distance", T.IntegerType()), T.StructField("alignment_index", T.IntegerType())]
)


def _alignment_arrays(seq: pa.Array, motif: pa.Array, include_last: bool) -> pa.Array:
    n = len(seq)
    valid = pa.compute.and_(pa.compute.is_valid(seq), pa.compute.is_valid(motif)).to_numpy(zero_copy_only=False)
    pts, offs = kernels._concat_codepoints(seq)
    mpts, moffs = kernels._concat_codepoints(motif)
    dist, index = kernels.best_alignment(pts, offs, mpts, moffs, include_last)
    mask = ~valid
    return pa.StructArray.from_arrays(
        [pa.array(dist, type=pa.int32(), mask=mask), pa.array(index, type=pa.int32(), mask=mask)],
        names=["min_distance", "alignment_index"],
        mask=pa.array(np.zeros(n, dtype=bool)),
    )


@F.arrow_udf(ALIGNMENT_TYPE)
def _align_default(seq: pa.Array, motif: pa.Array) -> pa.Array:
    return _alignment_arrays(seq, motif, False)


@F.arrow_udf(ALIGNMENT_TYPE)
def _align_last(seq: pa.Array, motif: pa.Array) -> pa.Array:
    return _alignment_arrays(seq, motif, True)


@F.arrow_udf(ALIGNMENT_TYPE)
def _align_mode(seq: pa.Array, motif: pa.Array, include_last: pa.Array) -> pa.Array:
    flags = pa.compute.fill_null(include_last, False).to_numpy(zero_copy_only=False)
    if flags.all() or not flags.any():
        return _alignment_arrays(seq, motif, bool(flags.all()) if len(flags) else False)
    idx_t = np.nonzero(flags)[0]
    idx_f = np.nonzero(~flags)[0]
    a_t = _alignment_arrays(seq.take(pa.array(idx_t)), motif.take(pa.array(idx_t)), True)
    a_f = _alignment_arrays(seq.take(pa.array(idx_f)), motif.take(pa.array(idx_f)), False)
    order = np.empty(len(flags), dtype=np.int64)
    order[np.concatenate([idx_t, idx_f])] = np.arange(len(flags))
    return pa.concat_arrays([a_t, a_f]).take(pa.array(order))


def best_alignment(sequence: Column | str, motif: Column | str, include_last_window: bool | Column = False) -> Column:
    """Struct (min_distance, alignment_index) of ``motif`` against the windows of ``sequence``.

    Windows are p = 0 .. n-k-1 (or 0 .. n-k with the final window); the least
    Hamming distance wins and the leftmost offset breaks ties. A line with no
    window gives (k+1, -1). Either input NULL gives NULL fields.
    """
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    mot = F.col(motif) if isinstance(motif, str) else motif
    if isinstance(include_last_window, Column):
        return _align_mode(seq, mot, include_last_window)
    return (_align_last if include_last_window else _align_default)(seq, mot)


def all_alignments(sequence: Column | str, k: int) -> Column:
    """Per line, the struct of :func:`best_alignment` for each of the 4^k motifs, in the order of their codes."""

    @F.arrow_udf(T.ArrayType(ALIGNMENT_TYPE))
    def align(seq: pa.Array) -> pa.Array:
        parts = []
        # Some lines at a time: each has 4^k results.
        for lo in range(0, len(seq), 256):
            points, offsets = kernels._concat_codepoints(seq.slice(lo, 256))
            parts.append([a.ravel() for a in kernels.all_alignments(kernels.letter_codes(points), offsets, k, False)])
        distance, index = (np.concatenate(p) for p in zip(*parts)) if parts else np.zeros((2, 0), dtype=np.int32)
        ends = pa.array(np.arange(len(seq) + 1, dtype=np.int32) * 4**k)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(distance), pa.array(index)], names=["min_distance", "alignment_index"]))

    return align(sequence)


SITE_TYPE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("alignment_index", T.IntegerType())])


@F.arrow_udf(SITE_TYPE)
def best_site(seq: pa.Array, weights: pa.Array) -> pa.Array:
    """Struct (score, alignment_index) of the site with the highest summed weight.

    ``weights`` holds the weights of a, c, g and t for each position in turn, as many in every
    row. A line without a site of these letters gives (NULL, -1).
    """
    pts, offs = kernels._concat_codepoints(seq)
    table = weights.flatten().to_numpy(zero_copy_only=False).reshape(len(seq), -1, 4)
    score, index = kernels.best_sites(kernels.letter_codes(pts), offs, table)
    return pa.StructArray.from_arrays([pa.array(score, mask=index < 0), pa.array(index, type=pa.int32())], names=["score", "alignment_index"])


def align_lines(lines: DataFrame, motif: Column | str = "motif", include_last_window: bool | Column = False, sequence: str = "sequence") -> DataFrame:
    """Add ``min_distance`` and ``alignment_index`` columns for each row's motif."""
    a = best_alignment(sequence, motif, include_last_window)
    return lines.withColumn("_al", a).select("*", F.col("_al.min_distance").alias("min_distance"), F.col("_al.alignment_index").alias("alignment_index")).drop("_al")


def matched_text(sequence: Column | str, alignment_index: Column | str, motif_length: Column | int) -> Column:
    """The window at ``alignment_index`` (code points), NULL when there is none."""
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    idx = F.col(alignment_index) if isinstance(alignment_index, str) else alignment_index
    k = F.lit(motif_length) if isinstance(motif_length, int) else motif_length
    return F.when(idx >= 0, F.substring(seq, idx + 1, k))
