"""Scoring every candidate motif, and picking the consensus.

``score_motifs`` is the heart of the search: for every string m of length k
over ``a c g t`` it sums, over lines, the least Hamming distance between m and
a window of the line. Done literally that is (lines x 4^k x windows x k)
character comparisons. Here each task folds its lines into one 4^k array of
partial sums with a distance transform (cost k x 4^k per line, whatever the
line length) and Spark sums the partial arrays by motif code, so the shuffle
carries (partitions + groups) x 4^k small rows instead of lines x 4^k records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motiflane.functions import kernels
from motiflane.functions.expressions import check_k, motif_from_code
from motiflane.session import materialize

# Letters whose 4^k totals one task holds at a time. Longer motifs are scored separately
# for each choice of their first letters, so memory stays the same for every length.
MAX_FULL_K = 10
PREFIX = "_prefix"
# Groups of more lines than this are cut into pieces when looking for their least totals.
PIECE_LINES = 50_000
PIECE = "_piece"
PIECES = "_pieces"
# A row of a chunked result holds the totals of all motifs that differ in so many last letters.
CHUNK_LETTERS = 6


def default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def cluster_by_group(lines: DataFrame, by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Spread lines over partitions so that each partition holds few groups.

    Range partitioning on (group, hash of the whole row) keeps a group's lines
    together while still cutting a huge group into many partitions; a hash of
    the row alone is used when there is no group. Partitions are then sorted by
    group so a task sees each group as one run.
    """
    n = num_partitions or default_partitions(lines)
    row_hash = F.xxhash64(*[F.col(c) for c in lines.columns])
    if not by:
        return lines.repartition(n, row_hash)
    return lines.repartitionByRange(n, *[F.col(c) for c in by], row_hash).sortWithinPartitions(*by)


def _group_runs(batch: pa.RecordBatch, names: list[str]) -> list[tuple[tuple, int, int]]:
    """The runs of rows that share their values of ``names``: these values, the first row and the one after the last."""
    new = np.arange(batch.num_rows) == 0
    for name in names:
        numbers = batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= numbers[1:] != numbers[:-1]
    first = np.flatnonzero(new)
    keys = zip(*[batch.column(name).take(pa.array(first)).to_pylist() for name in names]) if names else [()] * len(first)
    return list(zip(keys, first.tolist(), [*first[1:].tolist(), batch.num_rows]))


def _emit(schema: pa.Schema, key: tuple, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Rows that share the group ``key``."""
    keys = [pa.repeat(pa.scalar(v, type=schema.field(i).type), len(columns[0])) for i, v in enumerate(key)]
    return pa.RecordBatch.from_arrays(keys + [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=schema)


def _partial_scores_fn(by: list[str], sequence: str, k: int | None, include_last: bool | None, k_col: str | None, mode_col: str | None, out_schema: pa.Schema, measure: Callable | None, chunked: bool):
    def emit(key: tuple, acc: np.ndarray) -> pa.RecordBatch:
        if chunked:
            starts = np.arange(0, len(acc), 4**CHUNK_LETTERS)
            return _emit(out_schema, key, starts, pa.ListArray.from_arrays(np.append(starts, len(acc)).astype(np.int32), pa.array(acc)))
        return _emit(out_schema, key, np.arange(len(acc), dtype=np.int64), acc)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        acc = None
        for rb in batches:
            seqs = rb.column(sequence)
            for key, lo, hi in _group_runs(rb, by):
                if key != current:
                    if acc is not None:
                        yield emit(current, acc)
                    current = key
                    acc = 0
                kk = k if k is not None else key[by.index(k_col)]
                first = kernels.letters_of_code(key[by.index(PREFIX)], kk - MAX_FULL_K) if kk > MAX_FULL_K else None
                inc = include_last if mode_col is None else bool(key[by.index(mode_col)])
                pts, offs = kernels._concat_codepoints(seqs.slice(lo, hi - lo))
                if measure:
                    acc = acc + measure(kernels.letter_codes(pts), offs, kk, inc)
                else:
                    acc = acc + kernels.line_distance_sums(kernels.letter_codes(pts), offs, min(kk, MAX_FULL_K), inc, prefix=first)
        if acc is not None:
            yield emit(current, acc)

    return run


def partial_scores(
    lines: DataFrame,
    k: int | None = 8,
    include_last_window: bool = False,
    by: Sequence[str] = (),
    sequence: str = "sequence",
    num_partitions: int | None = None,
    k_col: str | None = None,
    mode_col: str | None = None,
    measure: Callable | None = None,
    chunked: bool = False,
) -> DataFrame:
    """Per task and group, the summed least distances of all 4^k motifs (unsummed across tasks).

    If ``chunked``, a row has the array of all motifs that differ in the last ``CHUNK_LETTERS`` letters;
    ``code`` is that of the first.

    Another ``measure`` of (letters, offsets, k, include_last) may sum something else over the
    lines, for k up to 10. Codes are then the places in the array that it returns.
    """
    by = list(by)
    if k_col is None:
        check_k(k)
    for c in (k_col, mode_col):
        if c is not None and c not in by:
            by.append(c)
    keep = by + [sequence] + [c for c in ("source_file", "line_no") if c in lines.columns and c not in by]
    lines = lines.select(*keep)
    prefixed = k_col is not None or k > MAX_FULL_K
    if prefixed:
        lines = _with_prefixes(lines, F.col(k_col) if k_col else F.lit(k))
        by.append(PREFIX)
    clustered = cluster_by_group(lines, by, num_partitions).select(*by, sequence)
    fields = [clustered.schema[c] for c in by]
    out_struct = T.StructType(fields + [T.StructField("code", T.LongType(), False), T.StructField("partial", T.ArrayType(T.LongType()) if chunked else T.LongType(), False)])
    out_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in fields]
        + [pa.field("code", pa.int64(), False), pa.field("partial", pa.list_(pa.int64()) if chunked else pa.int64(), False)]
    )
    fn = _partial_scores_fn(by, sequence, None if k_col else k, None if mode_col else include_last_window, k_col, mode_col, out_schema, measure, chunked)
    parts = clustered.mapInArrow(fn, out_struct)
    if prefixed:
        parts = parts.withColumn("code", F.col(PREFIX) * 4**MAX_FULL_K + F.col("code")).drop(PREFIX)
    return parts


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.BooleanType: pa.bool_(),
        T.DateType: pa.date32(),
        T.ShortType: pa.int16(),
    }
    for cls, at in mapping.items():
        if isinstance(dt, cls):
            return at
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    raise TypeError(f"unsupported group column type {dt}")


def score_motifs(
    lines: DataFrame,
    k: int | None = 8,
    include_last_window: bool = False,
    by: Sequence[str] = (),
    sequence: str = "sequence",
    num_partitions: int | None = None,
    k_col: str | None = None,
    mode_col: str | None = None,
    with_motif: bool = True,
    measure: Callable | None = None,
) -> DataFrame:
    """Total distance of every candidate motif, per group.

    Returns ``by..., code, [motif,] total_distance``: one row per group and each
    of the 4^k candidates. ``k`` may instead come from a group column
    (``k_col``), as may the window mode (``mode_col``). Groups without lines
    give no rows.
    """
    by = list(by)
    parts = partial_scores(lines, k, include_last_window, by, sequence, num_partitions, k_col, mode_col, measure)
    keys = by + [c for c in (k_col, mode_col) if c is not None and c not in by]
    scores = parts.groupBy(*keys, "code").agg(F.sum("partial").alias("total_distance"))
    if with_motif:
        kk: Column | int = F.col(k_col) if k_col else k
        scores = scores.select(*keys, "code", motif_from_code("code", kk).alias("motif"), "total_distance")
    return scores


def score_chunks(lines: DataFrame, by: Sequence[str], k_col: str, mode_col: str) -> DataFrame:
    """The totals of :func:`score_motifs` in few rows: ``by..., k_col, mode_col, code, totals``.

    ``totals`` are those of the motif ``code`` and its successors that differ in the last ``CHUNK_LETTERS`` letters.
    """
    keys = [*by, k_col, mode_col]
    parts = partial_scores(lines, None, by=by, k_col=k_col, mode_col=mode_col, chunked=True).groupBy(*keys, "code").agg(F.collect_list("partial").alias("parts"))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    return parts.select(*keys, "code", F.aggregate(F.slice("parts", F.lit(2), F.size("parts")), F.col("parts")[0], add).alias("totals"))


def chunk_rows(chunks: DataFrame, k_col: str) -> DataFrame:
    """One row for each total of ``chunks``, with its motif."""
    others = [c for c in chunks.columns if c not in ("code", "totals")]
    rows = chunks.select(*others, F.col("code").alias("_first"), F.posexplode("totals").alias("_place", "total_distance"))
    code = F.col("_first") + F.col("_place")
    return rows.select(*others, code.alias("code"), motif_from_code(code, F.col(k_col)).alias("motif"), "total_distance")


def chunk_consensus(chunks: DataFrame, by: Sequence[str], k_col: str) -> DataFrame:
    """The consensus of each group, with its motif, from the totals in ``chunks``."""
    least = F.array_min("totals")
    best = consensus(chunks.select(*by, (F.col("code") + F.array_position("totals", least) - 1).alias("code"), least.alias("total_distance")), by)
    return best.withColumn("motif", motif_from_code("code", F.col(k_col)))


def consensus(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The least-total motif of each group, ties to the first motif in byte order.

    Codes sort like motifs, so the arg-min is a plain ``min`` of
    (total, code), which Spark computes partially before its shuffle.
    Keeps every other column of the winning row.
    """
    by = list(by)
    rest = [c for c in scores.columns if c not in by and c not in ("total_distance", "code")]
    best = F.min(F.struct("total_distance", "code", *rest)).alias("best")
    # A global aggregate over no rows still yields one row; it holds no motif.
    agg = scores.groupBy(*by).agg(best).where(F.col("best").isNotNull())
    return agg.select(*by, "best.code", *[F.col(f"best.{c}").alias(c) for c in rest], "best.total_distance")


def in_pieces(lines: DataFrame, by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Deal out lines so that a task has all lines of a group, or of one piece of a large group.

    Adds the number of ``PIECES`` that the line's group has. Without groups, each task has a piece.
    """
    n = num_partitions or default_partitions(lines)
    row_hash = F.xxhash64(*lines.columns)
    if not by:
        return lines.repartition(n, row_hash).withColumn(PIECE, F.lit(0)).withColumn(PIECES, F.lit(n))
    names = [f"_{c}" for c in by]
    sizes = lines.groupBy(*[F.col(c).alias(name) for c, name in zip(by, names)]).agg(F.ceil(F.count(F.lit(1)) / PIECE_LINES).cast("int").alias(PIECES))
    same_group = [F.col(c).eqNullSafe(F.col(name)) for c, name in zip(by, names)]
    # Large groups are few, as each has many lines.
    cut = lines.join(F.broadcast(sizes.where(F.col(PIECES) > 1)), same_group, "left").drop(*names)
    cut = cut.withColumn(PIECES, F.coalesce(PIECES, F.lit(1))).withColumn(PIECE, F.pmod(row_hash, PIECES).cast("int"))
    return cut.repartition(n, *by, PIECE)


def _with_prefixes(lines: DataFrame, k: Column) -> DataFrame:
    """Each line once for every choice of the letters that a motif of length ``k`` has beyond ``MAX_FULL_K``."""
    n_first = F.greatest(k - MAX_FULL_K, F.lit(0))
    return lines.withColumn(PREFIX, F.explode(F.sequence(F.lit(0).cast("long"), F.pow(F.lit(4), n_first).cast("long") - 1)))


def _least_scores_fn(keys: list[str], k_col: str, mode_col: str, both_strands: bool, n_out: int, out_schema: pa.Schema):
    def score(key: dict, texts: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        points, offsets = kernels._concat_codepoints(pa.concat_arrays(texts))
        letters, k, include_last = kernels.letter_codes(points), key[k_col], key[mode_col]
        if k <= MAX_FULL_K:
            return kernels.least_totals(letters, offsets, k, include_last, both_strands)
        first = kernels.letters_of_code(key[PREFIX], k - MAX_FULL_K)
        return kernels.line_distance_sums(letters, offsets, MAX_FULL_K, include_last, prefix=first), np.ones(4**MAX_FULL_K, dtype=bool)

    def add(found: tuple | None, key: tuple, texts: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
        totals, exact = score(dict(zip(keys, key)), texts)
        return (totals + found[0], exact & found[1]) if found else (totals, exact)

    def finish(found: tuple | None, key: tuple, texts: list[pa.Array]) -> pa.RecordBatch:
        totals, exact = add(found, key, texts) if texts else found
        named = dict(zip(keys, key))
        # Of a group that is here as a whole, the best motif is enough.
        codes = np.arange(len(totals)) if named[PIECES] > 1 else np.array([totals.argmin()])
        return _emit(out_schema, key[:n_out], codes + named[PREFIX] * 4**MAX_FULL_K, totals[codes], exact[codes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, texts = None, None, []
        for rb in batches:
            for key, lo, hi in _group_runs(rb, keys):
                if key != current:
                    if current is not None:
                        yield finish(found, current, texts)
                    current, found, texts = key, None, []
                texts.append(rb.column("sequence").slice(lo, hi - lo))
                if sum(map(len, texts)) >= 2 * PIECE_LINES:
                    found, texts = add(found, current, texts), []
        if current is not None:
            yield finish(found, current, texts)

    return run


def least_scores(
    lines: DataFrame,
    k: int | None = 8,
    include_last_window: bool = False,
    by: Sequence[str] = (),
    both_strands: bool = False,
    num_partitions: int | None = None,
    k_col: str | None = None,
    mode_col: str | None = None,
) -> DataFrame:
    """The consensus of each group, without the totals of all other motifs: ``by..., code, total_distance``.

    A task has whole groups, and returns the best motif alone of each. Only groups of more than
    ``PIECE_LINES`` lines are cut into pieces, whose totals are summed. Where lines share a
    motif, the others have lower bounds in place of totals (see :func:`kernels.least_totals`).
    If a group's least number is a bound, its lines are scored again in full. As in
    :func:`score_motifs`, ``k`` and the window mode may come from group columns.
    """
    if k_col is None:
        check_k(k)
    by = list(by) + [c for c in (k_col, mode_col) if c is not None and c not in by]
    keep = by + [c for c in ("sequence", "source_file", "line_no") if c in lines.columns and c not in by]
    searched = lines.select(*keep)
    # Both are columns from here on, whether or not groups differ in them.
    k_name, mode_name = k_col or "_k", mode_col or "_include_last"
    prefixed = k_col is not None or k > MAX_FULL_K
    if prefixed:
        # Tasks share the work of one long motif, so its first letters are dealt out too.
        searched = _with_prefixes(searched, F.col(k_col) if k_col else F.lit(k))
    dealt = in_pieces(searched, [*by, PREFIX] if prefixed else by, num_partitions)
    dealt = dealt if prefixed else dealt.withColumn(PREFIX, F.lit(0).cast("long"))
    dealt = dealt if k_col else dealt.withColumn(k_name, F.lit(k))
    dealt = dealt if mode_col else dealt.withColumn(mode_name, F.lit(include_last_window))
    keys = list(dict.fromkeys([*by, k_name, mode_name, PREFIX, PIECE, PIECES]))
    dealt = dealt.select(*keys, "sequence").sortWithinPartitions(*keys)
    fields = [dealt.schema[c] for c in by]
    numbers = [T.StructField("code", T.LongType()), T.StructField("partial", T.LongType()), T.StructField("exact", T.BooleanType())]
    out_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields + numbers])
    parts = dealt.mapInArrow(_least_scores_fn(keys, k_name, mode_name, both_strands, len(by), out_schema), T.StructType(fields + numbers))
    scores = parts.groupBy(*by, "code").agg(F.sum("partial").alias("total_distance"), F.min("exact").alias("exact"))
    best = materialize(consensus(scores, by))
    unsure = best.where(~F.col("exact")).select(*[F.col(c).alias(f"_{c}") for c in by])
    columns = [*by, "code", "total_distance"]
    if unsure.isEmpty():
        return best.select(*columns)
    same_group = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    again = lines.join(unsure, same_group, "left_semi") if by else lines
    measure = kernels.both_strand_sums if both_strands else None
    full = consensus(score_motifs(again, k, include_last_window, by, num_partitions=num_partitions, k_col=k_col, mode_col=mode_col, with_motif=False, measure=measure), by)
    return best.where("exact").select(*columns).union(full.select(*columns))
