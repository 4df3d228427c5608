"""Column expressions (JVM-side) shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motiflane.functions.kernels import ALPHABET, MAX_K


def check_k(k: int) -> int:
    """Motif lengths run from 1 to 15; anything else is refused before any work."""
    if isinstance(k, bool) or not isinstance(k, int) or not 1 <= k <= MAX_K:
        raise ValueError(f"motif length must be an integer in 1..{MAX_K}, got {k!r}")
    return k


def motif_from_code(code: Column | str, k: Column | int) -> Column:
    """The motif string of a base-4 code: digits 0..3 read as ``a c g t``."""
    code = F.col(code) if isinstance(code, str) else code
    k = F.lit(k) if isinstance(k, int) else k
    return F.translate(F.lpad(F.conv(code.cast("string"), 10, 4), k, "0"), "0123", ALPHABET)


def code_from_motif(motif: Column | str) -> Column:
    """The base-4 code of a motif over ``a c g t``; NULL for any other string."""
    motif = F.col(motif) if isinstance(motif, str) else motif
    clean = motif.rlike(f"^[{ALPHABET}]+$")
    digits = F.translate(motif, ALPHABET, "0123")
    return F.when(clean, F.conv(digits, 4, 10).cast("long"))


def hamming(a: Column | str, b: Column | str) -> Column:
    """Mismatching code points over the shared length plus the length difference.

    NULL when either side is NULL; two empty strings are at distance 0.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    la, lb = F.length(a), F.length(b)
    m = F.least(la, lb)
    ca = F.regexp_extract_all(a, F.lit("(?s)."), 0)
    cb = F.regexp_extract_all(b, F.lit("(?s)."), 0)
    mism = F.when(
        m > 0,
        F.size(F.filter(F.sequence(F.lit(1), m), lambda i: F.element_at(ca, i) != F.element_at(cb, i))),
    ).otherwise(F.lit(0))
    return (F.abs(la - lb) + mism).cast("int")


def window_count(sequence: Column | str, k: Column | int, include_last_window: Column | bool = False) -> Column:
    """Number of windows a search scans: n-k, or n-k+1 with the final window, never below 0."""
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    k = F.lit(k) if isinstance(k, int) else k
    extra = include_last_window if isinstance(include_last_window, Column) else F.lit(bool(include_last_window))
    return F.greatest(F.length(seq) - k + F.when(extra, 1).otherwise(0), F.lit(0))
