"""NumPy kernels that run inside Spark tasks.

Everything here works on one Arrow batch (or a slice of one) at a time and
never sees more than one task's rows. Spark partitions the lines, calls these
kernels through ``mapInArrow`` / ``pandas_udf``, and shuffles the small
results.

Letters are coded in byte order, ``a c g t`` -> ``0 1 2 3``, so a motif's
integer code (its letters read as base-4 digits, first letter most
significant) sorts exactly like the motif string. Ties "broken by byte order"
are therefore broken by the smaller code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The motif alphabet in byte order; candidate motifs are all strings over it.
ALPHABET = "acgt"
FOREIGN = 4
MAX_K = 15

_ASCII_CODE = np.full(256, FOREIGN, dtype=np.uint8)
for _i, _ch in enumerate(ALPHABET):
    _ASCII_CODE[ord(_ch)] = _i


def motif_of_code(code: int, k: int) -> str:
    """The motif string of an integer code."""
    out = []
    for _ in range(k):
        out.append(ALPHABET[code & 3])
        code >>= 2
    return "".join(reversed(out))


def letters_of_code(code: int, k: int) -> np.ndarray:
    """The ``k`` letters (0..3) of an integer code."""
    return (code >> np.arange(2 * (k - 1), -1, -2)) & 3


def code_of_motif(motif: str) -> int:
    """The integer code of a motif over ``a c g t``; -1 if it is not one."""
    code = 0
    for ch in motif:
        i = ALPHABET.find(ch)
        if i < 0:
            return -1
        code = code * 4 + i
    return code


def codepoints(text: str) -> np.ndarray:
    """The code points of ``text`` as uint32 (Spark counts characters the same way)."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _concat_codepoints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all strings of an Arrow array, concatenated, plus offsets.

    Null entries count as empty strings. ASCII-only batches (the usual case)
    take a zero-copy path through the Arrow buffers.
    """
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    n = len(texts)
    if n == 0:
        return np.zeros(0, np.uint32), np.zeros(1, np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    import pyarrow.compute as pc

    if pc.all(pc.string_is_ascii(texts)).as_py():
        bufs = texts.buffers()
        offs = np.frombuffer(bufs[1], dtype=np.int64, count=n + 1, offset=texts.offset * 8)
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        start, end = int(offs[0]), int(offs[-1])
        return data[start:end].astype(np.uint32), (offs - start).astype(np.int64)
    parts = [codepoints(s) for s in texts.to_pylist()]
    lengths = np.fromiter((len(p) for p in parts), dtype=np.int64, count=n)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    return data.astype(np.uint32, copy=False), offsets


def letter_codes(points: np.ndarray) -> np.ndarray:
    """Map code points to 0..3 for ``a c g t`` and 4 for anything else."""
    out = np.full(points.shape, FOREIGN, dtype=np.uint8)
    small = points < 256
    out[small] = _ASCII_CODE[points[small]]
    return out


def window_starts(offsets: np.ndarray, k: int, include_last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Global start index and 0-based position of every scanned window.

    A line of length n has windows p = 0 .. n-k-1, or 0 .. n-k when the final
    window is included.
    """
    lengths = np.diff(offsets)
    nw = lengths - k + (1 if include_last else 0)
    nw = np.maximum(nw, 0)
    total = int(nw.sum())
    if total == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), nw
    line_of = np.repeat(np.arange(len(nw)), nw)
    first = np.zeros(len(nw) + 1, dtype=np.int64)
    np.cumsum(nw, out=first[1:])
    pos = np.arange(total, dtype=np.int64) - first[line_of]
    return offsets[line_of] + pos, pos, nw


def _window_matrix(letters: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    if len(starts) == 0:
        return np.zeros((0, k), dtype=letters.dtype)
    view = np.lib.stride_tricks.sliding_window_view(letters, k)
    return view[starts]


def _pow4(k: int) -> np.ndarray:
    return (4 ** np.arange(k - 1, -1, -1, dtype=np.int64)).astype(np.int64)


# Bytes of a distance transform worked on at a time, to stay within a core's cache.
BLOCK_BYTES = 1 << 20


def distance_transform(d: np.ndarray, k: int) -> None:
    """In place: turn seeds into least Hamming distances over ``(4,)*k`` cells.

    ``d`` is a C-ordered array of shape ``(4**k, B)`` holding, per column, the
    seed value of every cell (k+1 where there is none). Hamming distance is a
    sum over positions, so the minimum over all seeds of seed + distance is
    reached by relaxing one position at a time: for each axis, a cell can take
    the best value among its four letters plus one. The last axes never look
    beyond the cells that share their first letters, so they are relaxed block by block.
    """
    first = 0
    while first < k and d.size >> 2 * first > BLOCK_BYTES:
        first += 1
    room = np.empty((2, d.size // 4), dtype=d.dtype)
    _relax(d.reshape(-1), first, room)
    for block in d.reshape(4**first, -1):
        _relax(block, k - first, room)


def _relax(cells: np.ndarray, axes: int, room: np.ndarray) -> None:
    for axis in range(axes):
        v = cells.reshape(4**axis, 4, -1)
        least, other = (r[: cells.size // 4].reshape(4**axis, 1, -1) for r in room)
        np.minimum(v[:, 0:1], v[:, 1:2], out=least)
        np.minimum(v[:, 2:3], v[:, 3:4], out=other)
        np.minimum(least, other, out=least)
        least += 1
        np.minimum(v, least, out=v)


def reverse_complements(k: int) -> np.ndarray:
    """For every motif code, the code of the motif read backwards on the other strand."""
    codes = np.arange(4**k)
    # a-t and c-g are each other's complement, and so are their digits 0-3 and 1-2.
    return sum((3 - (codes >> 2 * i & 3)) << 2 * (k - 1 - i) for i in range(k))


# Letters at the start of a long motif whose places are relaxed one by one; the others' distances are looked up.
MAX_HEAD = 4
# Windows that are sorted at a time.
SORTED_WINDOWS = 1 << 16


@lru_cache
def tail_distances(k: int) -> np.ndarray:
    """Distances of all strings of ``k`` letters, foreign ones included, to all ``4**k`` motifs."""
    table = np.zeros((1, 1), dtype=np.uint8)
    differs = (np.arange(5)[:, None] != np.arange(4)).astype(np.uint8)
    for _ in range(k):
        table = (table[:, None, :, None] + differs[None, :, None, :]).reshape(5 * len(table), -1)
    return table


def tail_length(k: int) -> int:
    """Letters at the end of a motif of length ``k`` whose distances are looked up."""
    return max(k // 2, k - MAX_HEAD)


def look_up_tails(tails: np.ndarray, k: int) -> np.ndarray:
    """Distances of the strings ``tails``, numbers with ``k`` digits of base 5, to all ``4**k`` motifs."""
    if k <= MAX_HEAD:
        return tail_distances(k)[tails]
    # One table for so many letters would not fit a core's cache, so each half has its own.
    first, last = np.divmod(tails, 5 ** (k // 2))
    return (tail_distances(k - k // 2)[first][:, :, None] + tail_distances(k // 2)[last][:, None, :]).reshape(len(tails), 4**k)


def window_codes(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, base: int, prefix: np.ndarray, gap: int, both_strands: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different windows of each line in order, as heads, tails and their mismatches with ``prefix``.

    A head is the line's number followed by all letters but the tail's, as digits of ``base``;
    tails have digits of base 5.
    """
    q, tail = len(prefix), tail_length(k)
    starts, _, nw = window_starts(offsets, q + k + gap, include_last)
    places = [q + i + (gap if i >= k // 2 else 0) for i in range(k)]
    strands = [(letters, places)]
    if both_strands:
        # A motif's reverse complement fits a window as well as the motif fits the window's.
        strands.append((np.array([3, 2, 1, 0, FOREIGN], dtype=np.uint8)[letters], places[::-1]))
    codes = []
    for strand, order in strands:
        code = np.repeat(np.arange(len(nw)), nw)
        for i, place in enumerate(order):
            code = code * (base if i < k - tail else 5) + strand[starts + place]
        codes.append(code * 16 + sum((strand[starts + i] != letter).astype(np.int64) for i, letter in enumerate(prefix)))
    code, extra = np.divmod(np.sort(np.concatenate(codes)), 16)
    # Of equal windows, the one with the fewest mismatches comes first.
    new = np.diff(code, prepend=-1) != 0
    return *np.divmod(code[new], 5**tail), extra[new].astype(np.uint8)


def line_distances(heads: np.ndarray, tails: np.ndarray, extra: np.ndarray, n: int, k: int, base: int, room: np.ndarray) -> np.ndarray:
    """Least distances of ``n`` lines to all motifs, of the shape (motif heads, n, motif tails).

    Hamming distance is a sum over places. So the distances of a window's tail are looked up for
    motifs with the same head, and then one place of the head at a time is relaxed: a motif takes the
    best value among all letters there plus one. Every line needs a window.
    """
    tail = tail_length(k)
    cells = room[0, : n * base ** (k - tail) * 4**tail].reshape(-1, 4**tail)
    cells.fill(255 - k)
    line, head = np.divmod(heads, base ** (k - tail))
    first = np.flatnonzero(np.diff(heads, prepend=-1))
    left = np.diff(first, append=len(heads))
    at = (head * n + line)[first]
    cells[at] = look_up_tails(tails[first], tail) + extra[first, None]
    while (left > 1).any():
        # Another window of each line and head that has more.
        more = left > 1
        first, at, left = first[more] + 1, at[more], left[more] - 1
        cells[at] = np.minimum(cells[at], look_up_tails(tails[first], tail) + extra[first, None])
    for place in range(k - tail):
        v = cells.reshape(4**place, base, -1)
        least = room[1, : v.size // base].reshape(len(v), -1)
        np.minimum(v[:, 0], v[:, 1], out=least)
        for letter in range(2, base):
            np.minimum(least, v[:, letter], out=least)
        least += 1
        # A foreign letter fits no motif: its cells only pass their values on.
        cells = np.minimum(v[:, :4], least[:, None], out=v if base == 4 else None)
    return cells.reshape(-1, n, 4**tail)


def _chosen_lines(letters: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)
    return letters[offsets[0] : offsets[-1]][np.repeat(chosen, lengths)], np.concatenate([[0], np.cumsum(lengths[chosen])]).astype(np.int64)


def lines_by_foreign(letters: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The lines in two parts, without and with letters outside the alphabet, as letters and offsets."""
    before = np.concatenate([[0], np.cumsum(letters == FOREIGN)])
    foreign = before[offsets[1:]] > before[offsets[:-1]]
    for part in (~foreign, foreign):
        yield _chosen_lines(letters, offsets, part)


def line_distance_sums(
    letters: np.ndarray,
    offsets: np.ndarray,
    k: int,
    include_last: bool,
    batch: int = 128,
    prefix: np.ndarray | None = None,
    gap: int = 0,
    both_strands: bool = False,
) -> np.ndarray:
    """Sum over lines of the least window distance, for all 4**k motifs (that continue ``prefix``).

    With a ``gap``, a window has that many letters between the motif's two halves, which never count.
    With ``both_strands``, a window may fit the motif or its reverse complement.
    """
    prefix = np.zeros(0, dtype=np.uint8) if prefix is None else prefix
    length = len(prefix) + k
    has_window = np.diff(offsets) + include_last > length + gap
    total = np.full(4**k, (length + 1) * np.count_nonzero(~has_window), dtype=np.int64)
    letters, offsets = _chosen_lines(letters, offsets, has_window)
    tail = tail_length(k)
    for (part, starts), base in zip(lines_by_foreign(letters, offsets), (4, 5)):
        n = len(starts) - 1
        # Sums of so few distances fit a byte. They are added to the wide totals only when full.
        most = 255 // length
        step = max(1, min(batch, most, BLOCK_BYTES // (base ** (k - tail) * 4**tail)))
        sums, summed = np.zeros((4 ** (k - tail), 4**tail), dtype=np.uint8), 0
        room = np.empty((2, min(n, step) * base ** (k - tail) * 4**tail), dtype=np.uint8)
        lo = 0
        while lo < n:
            hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + SORTED_WINDOWS, "right")) - 1)
            heads, tails, extra = window_codes(part, starts[lo : hi + 1], k, include_last, base, prefix, gap, both_strands)
            for first in range(0, hi - lo, step):
                lines = min(step, hi - lo - first)
                own = slice(*np.searchsorted(heads, np.array([first, first + lines]) * base ** (k - tail)))
                d = line_distances(heads[own] - first * base ** (k - tail), tails[own], extra[own], lines, k, base, room)
                if summed + lines > most:
                    total += sums.reshape(-1)
                    sums[:], summed = 0, 0
                sums += d[:, 0] if lines == 1 else np.add.reduce(d, axis=1, dtype=np.uint8)
                summed += lines
            lo = hi
        total += sums.reshape(-1)
    return total


def _first_windows(letters: np.ndarray, starts: np.ndarray, k: int, tail: int) -> np.ndarray:
    """Distances of the first ``k`` letters of lines to all motifs, in the shape of :func:`line_distances`."""
    head, last = (sum(letters[starts + i].astype(np.int64) * 5 ** (hi - 1 - i) for i in range(lo, hi)) for lo, hi in ((0, k - tail), (k - tail, k)))
    heads = look_up_tails(np.broadcast_to(head, len(starts)), k - tail)
    return heads.T[:, :, None] + look_up_tails(np.broadcast_to(last, len(starts)), tail)[None]


def sums_by_length(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, shortest: int) -> np.ndarray:
    """The totals of all motifs of ``shortest`` to ``k`` letters, length by length.

    Without their first letters, the windows of ``k`` letters are all shorter windows but the line's
    first. So the best of the four motifs that end alike gives the shorter motif's distance.
    """
    totals = [np.zeros(4**length, dtype=np.int64) for length in range(shortest, k + 1)]
    before = np.concatenate([[0], np.cumsum(letters == FOREIGN)])
    plain = (before[offsets[1:]] == before[offsets[:-1]]) & (np.diff(offsets) + include_last > k)
    others = _chosen_lines(letters, offsets, ~plain)
    for length, total in enumerate(totals, shortest):
        total += line_distance_sums(*others, length, include_last)
    letters, offsets = _chosen_lines(letters, offsets, plain)
    n, longest_tail = len(offsets) - 1, tail_length(k)
    cells = 4 ** (k - longest_tail)
    step = max(1, min(255 // k, BLOCK_BYTES // 4**k))
    room = np.empty((2, step * 4**k), dtype=np.uint8)
    none = np.zeros(0, dtype=np.uint8)
    for lo in range(0, n, 64 * step):
        at = offsets[lo : lo + 64 * step + 1]
        heads, tails, extra = window_codes(letters, at, k, include_last, 4, none, 0, False)
        for first in range(0, len(at) - 1, step):
            lines = min(step, len(at) - 1 - first)
            own = slice(*np.searchsorted(heads, np.array([first, first + lines]) * cells))
            d = line_distances(heads[own] - first * cells, tails[own], extra[own], lines, k, 4, room)
            totals[-1] += np.add.reduce(d, axis=1, dtype=np.uint8).reshape(-1)
            for length in range(k - 1, shortest - 1, -1):
                tail = min(longest_tail, length)
                d = d.reshape(4, -1, lines, 4**tail).min(axis=0) if len(d) > 1 else d.reshape(lines, 4, -1).min(axis=1)[None]
                np.minimum(d, _first_windows(letters, at[first : first + lines], length, tail), out=d)
                totals[length - shortest] += np.add.reduce(d, axis=1, dtype=np.uint8).reshape(-1)
    return np.concatenate(totals)


def both_strand_sums(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool) -> np.ndarray:
    """Like :func:`line_distance_sums`, for lines that may come from either strand."""
    return line_distance_sums(letters, offsets, k, include_last, both_strands=True)


def gapped_sums(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, gaps: int) -> np.ndarray:
    """The totals of all 4**k motifs for each gap of 0 to ``gaps - 1`` letters in their middle, gap by gap."""
    return np.concatenate([line_distance_sums(letters, offsets, k, include_last, gap=g) for g in range(gaps)])


def _other_letters(cells: np.ndarray, k: int, axis: int) -> np.ndarray:
    """For every motif, the sum of ``cells`` over the three motifs with another letter at one place."""
    v = cells.reshape(4**axis, 4, -1)
    return (v[:, 0:1] + v[:, 1:2] + v[:, 2:3] + v[:, 3:4] - v).reshape(-1)


def total_floors(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, both_strands: bool = False) -> np.ndarray:
    """Lower bounds of :func:`line_distance_sums`, from one count of the windows.

    At most as many lines are within distance t of a motif as there are windows within t of it,
    and every other line adds more than t. A letter outside the alphabet counts as ``a`` here, which
    never lengthens a distance. Lines so long that most motifs are near some window add nothing.
    """
    reach = k // 3
    starts, pos, nw = window_starts(offsets, k, include_last)
    near = sum(math.comb(k, t) * 3**t for t in range(reach + 1))
    useful = nw * near < 4**k
    counted = np.repeat(useful, nw)
    digits = np.where(letters == FOREIGN, 0, letters).astype(np.int32)
    codes = np.zeros(max(0, len(letters) - k + 1), dtype=np.int32)
    for i in range(k):
        codes = codes * 4 + digits[i : i + len(codes)]
    # In a run of one letter, a line's windows are the same and count once.
    counted &= (pos == 0) | (codes[starts] != codes[starts - 1])
    # exactly[t] becomes the number of windows at distance t, one more place at a time.
    exactly = [np.bincount(codes[starts[counted]], minlength=4**k).astype(np.int32)] + [np.zeros(4**k, dtype=np.int32)] * reach
    for axis in range(k):
        exactly = [exactly[0]] + [exactly[t] + _other_letters(exactly[t - 1], k, axis) for t in range(1, reach + 1)]
    if both_strands:
        other_strand = reverse_complements(k)
        exactly = [e + e[other_strand] for e in exactly]
    n = np.count_nonzero(useful)
    return sum(np.maximum(n - within, 0) for within in np.cumsum(exactly, axis=0))


def motif_totals(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, codes: np.ndarray, both_strands: bool = False) -> np.ndarray:
    """The totals of :func:`line_distance_sums` for a few motifs, comparing them with every window."""
    total = np.zeros(len(codes), dtype=np.int64)
    motifs = [[letters_of_code(int(c), k)] for c in codes]
    if both_strands:
        motifs = [[m, 3 - m[::-1]] for (m,) in motifs]
    n = len(offsets) - 1
    lo = 0
    while lo < n:
        # Some lines at a time, so that the comparisons stay within a core's cache.
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES // 16, "right")) - 1)
        part, at = letters[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        nw = np.maximum(np.diff(at) - k + include_last, 0)
        has = nw > 0
        total += (k + 1) * np.count_nonzero(~has)
        if has.any():
            ranges = np.stack([at[:-1][has], (at[:-1] + nw)[has]], axis=1).ravel()
            differs = [(part != letter).view(np.uint8) for letter in range(4)]
            distance = np.zeros((2, len(part) + 1), dtype=np.uint8)
            windows = len(part) - k + 1
            for i, strands in enumerate(motifs):
                for d, motif in zip(distance, strands):
                    d[:windows] = differs[motif[0]][:windows]
                    for place in range(1, k):
                        d[:windows] += differs[motif[place]][place : place + windows]
                least = np.minimum(*distance) if both_strands else distance[0]
                total[i] += np.minimum.reduceat(least, ranges)[::2].sum(dtype=np.int64)
        lo = hi
    return total


# So few lines are scored in full: their bounds take longer.
FEW_LINES = 64
# So many motifs with the lowest bounds are compared first.
FIRST_CANDIDATES = 24
# Comparing more than this share of all motifs one by one takes longer than scoring all of them.
MOST_CANDIDATES = 1 / 128


def least_totals(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, both_strands: bool = False, few_lines: int = FEW_LINES) -> tuple[np.ndarray, np.ndarray]:
    """Totals of all motifs that may have the least one, and lower bounds of the others' totals.

    Returns an array of ``4**k`` numbers and whether each is a total. Where lines share a motif, bounds
    rule out nearly all others, which saves scoring them; without such a motif, every number is a total.
    """
    if k > 6 and len(offsets) > few_lines:
        found = total_floors(letters, offsets, k, include_last, both_strands)
        exact = np.zeros(4**k, dtype=bool)
        candidates = np.argpartition(found, FIRST_CANDIDATES)[:FIRST_CANDIDATES]
        while len(candidates) <= max(FIRST_CANDIDATES, MOST_CANDIDATES * 4**k):
            found[candidates] = motif_totals(letters, offsets, k, include_last, candidates, both_strands)
            exact[candidates] = True
            candidates = np.flatnonzero(~exact & (found <= found[exact].min()))
            if len(candidates) == 0:
                return found, exact
    return line_distance_sums(letters, offsets, k, include_last, both_strands=both_strands), np.ones(4**k, dtype=bool)


def near_line_counts(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool) -> np.ndarray:
    """For all 4**k motifs, the number of lines with a window that differs in at most one place."""
    powers = _pow4(k)
    total = np.zeros(4**k, dtype=np.int64)
    # Each line marks its motifs in a row of its own, for some lines at a time.
    step = min(255, max(1, 2 * BLOCK_BYTES // 4**k))
    for lo in range(0, len(offsets) - 1, step):
        starts, _, nw = window_starts(offsets[lo : lo + step + 1], k, include_last)
        if len(starts) == 0:
            continue
        marks = np.zeros((len(nw), 4**k), dtype=np.uint8)
        row = np.repeat(np.arange(len(nw)) * 4**k, nw)
        win = _window_matrix(letters, starts, k)
        foreign = win == FOREIGN
        n_foreign = foreign.sum(axis=1)
        codes = row + np.where(foreign, 0, win).astype(np.int64) @ powers
        for place in range(k):
            # All four letters at one place; the others have to be clean.
            rows = n_foreign == foreign[:, place]
            others = codes[rows] - np.where(foreign[rows, place], 0, win[rows, place]) * powers[place]
            for letter in range(4):
                marks.reshape(-1)[others + letter * powers[place]] = 1
        total += marks.sum(axis=0, dtype=np.uint8)
    return total


def all_alignments(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Least distance and leftmost offset of all 4**k motifs in each line, as arrays of lines x motifs."""
    n = len(offsets) - 1
    distance, index = np.full((n, 4**k), k + 1, dtype=np.int32), np.full((n, 4**k), -1, dtype=np.int32)
    starts, pos, nw = window_starts(offsets, k, include_last)
    has = nw > 0
    if not has.any():
        return distance, index
    first = (np.cumsum(nw) - nw)[has]
    differs = [[(letters[starts + place] != letter).astype(np.int64) << 40 for letter in range(4)] for place in range(k)]
    for code in range(4**k):
        key = pos.copy()
        for place, letter in enumerate(letters_of_code(code, k)):
            key += differs[place][letter]
        best = np.minimum.reduceat(key, first)
        distance[has, code], index[has, code] = best >> 40, best & ((1 << 40) - 1)
    return distance, index


def best_alignment(
    points: np.ndarray,
    offsets: np.ndarray,
    motif_points: np.ndarray,
    motif_offsets: np.ndarray,
    include_last: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Least Hamming distance of each row's motif to a window of its line.

    Row r compares ``motif[r]`` (length k_r) with every window of ``line[r]``;
    returns (min_distance, alignment_index) with the leftmost offset on ties,
    or (k_r + 1, -1) when the line has no window. Comparison is by code point,
    so case and foreign letters count as they are.
    """
    n = len(offsets) - 1
    ks = np.diff(motif_offsets)
    dist = ks + 1
    index = np.full(n, -1, dtype=np.int64)
    if max(points.max(initial=0), motif_points.max(initial=0)) < 256:
        points, motif_points = points.astype(np.uint8), motif_points.astype(np.uint8)
    for k in np.unique(ks):
        has = (ks == k) & (np.diff(offsets) + include_last > k)
        if not has.any():
            continue
        if k == 0:
            # An empty motif matches at offset 0 with distance 0 when windows exist.
            dist[has] = index[has] = 0
            continue
        part, at = (points[offsets[0] : offsets[-1]], offsets - offsets[0]) if has.all() else _chosen_lines(points, offsets, has)
        motifs = motif_points[motif_offsets[:-1][has, None] + np.arange(k)]
        line_of = np.repeat(np.arange(len(motifs)), np.diff(at))
        # Mismatches of the window that starts at each place; those across two lines are never looked at.
        mismatches = np.zeros(len(part) - k + 1, dtype=np.min_scalar_type(k + 1))
        for place in range(k):
            mismatches += (part != motifs[:, place].take(line_of))[place : place + len(mismatches)]
        ends = at[1:] - k + include_last
        least = np.minimum.reduceat(np.append(mismatches, k + 1), np.stack([at[:-1], ends], axis=1).ravel())[::2]
        # The first window of each line that has the line's least number.
        best = np.flatnonzero(mismatches == least.take(line_of[: len(mismatches)]))
        dist[has] = least
        index[has] = best[np.searchsorted(best, at[:-1])] - at[:-1]
    return dist.astype(np.int32), index.astype(np.int32)


def best_sites(letters: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest summed weight of each line's windows, and the leftmost one that reaches it.

    ``weights`` has the shape (lines, k, 4). Only windows over ``a c g t`` count; a line
    without one gives -inf and -1. Sums closer than 1e-9 are equal.
    """
    n, k, _ = weights.shape
    score, index = np.full(n, -np.inf), np.full(n, -1)
    starts, pos, nw = window_starts(offsets, k, False)
    if len(starts) == 0:
        return score, index
    line_of = np.repeat(np.arange(n), nw)
    weights = np.concatenate([weights, np.full((n, k, 1), -np.inf)], axis=2)
    sums = sum(weights[line_of, i, letters[starts + i]] for i in range(k))
    has = nw > 0
    first = (np.cumsum(nw) - nw)[has]
    score[has] = np.maximum.reduceat(sums, first)
    near_best = np.where(sums >= score[line_of] - 1e-9, pos, np.iinfo(np.int64).max)
    index[has] = np.minimum.reduceat(near_best, first)
    index[np.isneginf(score)] = -1
    return score, index


def _seed_windows(win: np.ndarray, extra: np.ndarray, q: int) -> np.ndarray:
    """Seed a ``(4**q,)`` array from q-letter windows with base values ``extra``.

    A window with foreign letters lowers the slab of cells agreeing with it on
    its clean positions to (foreign count + base value).
    """
    fill = min(255, q + 1 + int(extra.max()) if len(extra) else q + 1)
    x = np.full(4**q, fill, dtype=np.uint8)
    if q == 0:
        x[0] = min(255, int(extra.min()))
        return x
    foreign = win == FOREIGN
    nf = foreign.sum(axis=1)
    clean = nf == 0
    if clean.any():
        codes = win[clean].astype(np.int64) @ _pow4(q)
        np.minimum.at(x, codes, np.minimum(extra[clean], 255).astype(np.uint8))
    if (~clean).any():
        shaped = x.reshape((4,) * q)
        for i in np.nonzero(~clean)[0]:
            mask = foreign[i]
            idx = tuple(slice(None) if mask[a] else int(win[i, a]) for a in range(q))
            val = np.uint8(min(255, int(nf[i]) + int(extra[i])))
            np.minimum(shaped[idx], val, out=shaped[idx])
    return x


def line_distance_sums_split(letters: np.ndarray, offsets: np.ndarray, k: int, include_last: bool, r: int | None = None) -> np.ndarray:
    """Same result as :func:`line_distance_sums`, organised for long motifs.

    Each window is cut into a prefix of q = k - r letters and a suffix of r.
    Windows sharing a suffix are first relaxed over the small prefix space
    only; the results become rows of a ``(4**r, 4**q)`` array (suffix-major,
    so the inner dimension stays long) and only the r suffix positions are
    relaxed over the full 4^k cells. Returns totals in code order.
    """
    if r is None:
        r = max(1, (k + 1) // 2 - 1)
    q = k - r
    acc = np.zeros((4**r, 4**q), dtype=np.int64)
    acc16 = np.zeros((4**r, 4**q), dtype=np.uint16)
    pending = 0
    empty_lines = 0
    starts, _, nw = window_starts(offsets, k, include_last)
    first = np.zeros(len(nw) + 1, dtype=np.int64)
    np.cumsum(nw, out=first[1:])
    win_all = _window_matrix(letters, starts, k)
    pow_r = _pow4(r)
    for b in range(len(nw)):
        if nw[b] == 0:
            empty_lines += 1
            continue
        win = win_all[first[b] : first[b + 1]]
        pre, suf = win[:, :q], win[:, q:]
        suf_foreign = (suf == FOREIGN).sum(axis=1)
        d = np.full((4**r, 4**q), k + 1, dtype=np.uint8)
        keys = suf.astype(np.int64) @ (5 ** np.arange(r - 1, -1, -1, dtype=np.int64))
        for key in np.unique(keys):
            sel = keys == key
            x = _seed_windows(pre[sel], np.zeros(int(sel.sum()), dtype=np.int64), q)
            distance_transform(x.reshape(-1, 1), q)
            s = suf[sel][0]
            j = int(suf_foreign[sel][0])
            if j:
                x = np.minimum(x.astype(np.int16) + j, 255).astype(np.uint8)
                rows = np.zeros(1, dtype=np.int64)
                for a in range(r):
                    opts = np.arange(4) if s[a] == FOREIGN else np.array([int(s[a])])
                    rows = (rows[:, None] * 4 + opts[None, :]).reshape(-1)
            else:
                rows = np.array([int(s.astype(np.int64) @ pow_r)])
            d[rows] = np.minimum(d[rows], x[None, :])
        distance_transform(d, r)
        acc16 += d
        pending += 1
        if pending == 4000:
            acc += acc16
            acc16[:] = 0
            pending = 0
    acc += acc16
    total = acc.T.reshape(-1).copy()
    total += empty_lines * (k + 1)
    return total
