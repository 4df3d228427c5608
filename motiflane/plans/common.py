"""Building blocks shared by the search jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motiflane.functions.expressions import motif_from_code
from motiflane.operators.align import best_alignment, matched_text
from motiflane.operators.running import add_row_number
from motiflane.operators.scoring import least_scores
from motiflane.session import materialize

# Largest size of a per-group result that is broadcast to the lines. Bigger results are
# joined by shuffle, where adaptive execution splits partitions of huge groups.
BROADCAST_BYTES = 32 << 20


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-group result onto lines, broadcasting it only when it is measured to be small.

    ``small`` should already be materialized, so measuring it is cheap.
    """
    on = list(on)
    if not on:
        # One row per search: joining it to every line needs no key.
        return big.crossJoin(F.broadcast(small))
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, on, how)


def group_consensus(
    lines: DataFrame,
    k: int | None = 8,
    by: Sequence[str] = (),
    include_last_window: bool = False,
    k_col: str | None = None,
    mode_col: str | None = None,
    num_partitions: int | None = None,
    both_strands: bool = False,
) -> DataFrame:
    """Materialized consensus per group: ``by..., code, motif, total_distance``.

    With ``both_strands``, a window may fit the motif or its reverse complement (k up to 10).
    """
    by = list(by)
    keys = by + [c for c in (k_col, mode_col) if c is not None and c not in by]
    best = least_scores(lines, k, include_last_window, by, both_strands, num_partitions, k_col, mode_col)
    kk = F.col(k_col) if k_col else F.lit(k)
    best = best.select(*keys, "code", motif_from_code("code", kk).alias("motif"), "total_distance")
    return materialize(best)


def report_lines(
    lines: DataFrame,
    best: DataFrame,
    by: Sequence[str] = (),
    include_last_window: bool | str = False,
    k_col: str | None = None,
) -> DataFrame:
    """Align each line with its group's consensus and cut out the matched window.

    Adds ``motif, total_distance, min_distance, alignment_index, matched``.
    """
    joined = join_small(lines, best.drop("code"), list(by))
    mode = F.col(include_last_window) if isinstance(include_last_window, str) else include_last_window
    al = joined.withColumn("_al", best_alignment("sequence", "motif", mode))
    return al.select(
        *[c for c in joined.columns],
        F.col("_al.min_distance").alias("min_distance"),
        F.col("_al.alignment_index").alias("alignment_index"),
    ).withColumn("matched", matched_text("sequence", "alignment_index", F.length("motif")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``sequence_id``: the 0-based rank of (source_file, line_no), dense and stable."""
    return add_row_number(lines, ["source_file", "line_no"], name="sequence_id")
