import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motiflane.functions import kernels as K
from tests.conftest import brute_distance

LETTERS = st.text(alphabet="acgtacgtNn xAé\U0001d538", max_size=12)


def totals_by_definition(lines, k, include_last):
    motifs = ["".join(t) for t in itertools.product("acgt", repeat=k)]
    return np.array([sum(brute_distance(m, s, include_last)[0] for s in lines) for m in motifs])


@settings(max_examples=60, deadline=None)
@given(st.lists(LETTERS, max_size=8), st.integers(1, 3), st.booleans())
def test_distance_sums_match_definition(lines, k, include_last):
    pts, offs = K._concat_codepoints(pa.array(lines, type=pa.string()))
    got = K.line_distance_sums(K.letter_codes(pts), offs, k, include_last, batch=3)
    assert (got == totals_by_definition(lines, k, include_last)).all()


@settings(max_examples=40, deadline=None)
@given(st.lists(LETTERS, max_size=6), st.integers(2, 4), st.booleans())
def test_split_layout_matches_plain_transform(lines, k, include_last):
    pts, offs = K._concat_codepoints(pa.array(lines, type=pa.string()))
    letters = K.letter_codes(pts)
    plain = K.line_distance_sums(letters, offs, k, include_last)
    for r in range(1, k):
        assert (K.line_distance_sums_split(letters, offs, k, include_last, r=r) == plain).all()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(LETTERS, st.text(alphabet="acgtN ", max_size=5)), min_size=1, max_size=8), st.booleans())
def test_best_alignment_matches_definition(pairs, include_last):
    seqs = pa.array([p[0] for p in pairs], type=pa.string())
    mots = pa.array([p[1] for p in pairs], type=pa.string())
    pts, offs = K._concat_codepoints(seqs)
    mpts, moffs = K._concat_codepoints(mots)
    dist, idx = K.best_alignment(pts, offs, mpts, moffs, include_last)
    for (s, m), d, i in zip(pairs, dist, idx):
        assert (d, i) == brute_distance(m, s, include_last)


@settings(max_examples=60, deadline=None)
@given(st.lists(LETTERS, max_size=8), st.integers(1, 3), st.integers(3, 6), st.booleans())
def test_all_lengths_at_once_give_the_totals_of_each(lines, shortest, k, include_last):
    pts, offs = K._concat_codepoints(pa.array(lines, type=pa.string()))
    letters = K.letter_codes(pts)
    each = [K.line_distance_sums(letters, offs, length, include_last) for length in range(shortest, k + 1)]
    assert (K.sums_by_length(letters, offs, k, include_last, shortest) == np.concatenate(each)).all()


def test_alignment_needs_little_memory_for_each_letter():
    pts, offs = K._concat_codepoints(pa.array(["acgtacgtgg" * 8] * 5000))
    motifs = K._concat_codepoints(pa.array(["acgtggac", "ttgacagg"] * 2500))
    tracemalloc.start()
    dist, index = K.best_alignment(pts, offs, *motifs, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (dist[0], index[0]) == brute_distance("acgtggac", "acgtacgtgg" * 8)
    assert peak < 40 * len(pts)


def test_codes_sort_like_motifs():
    motifs = [K.motif_of_code(c, 3) for c in range(64)]
    assert motifs == sorted(motifs)
    assert all(K.code_of_motif(m) == c for c, m in enumerate(motifs))
    assert K.code_of_motif("acN") == -1


@pytest.mark.parametrize("both_strands", [False, True])
@pytest.mark.parametrize("include_last", [False, True])
def test_bounds_leave_few_motifs_to_score(both_strands, include_last):
    rng = random.Random(5)
    text = lambda n, letters="acgt": "".join(rng.choice(letters) for _ in range(n))
    lines = [text(20) + "gattacg" + text(20) for _ in range(150)] + [text(30, "acgtnA") for _ in range(30)]
    lines += ["", "acg", "gattacg", "n" * 40, "a" * 40, text(3000)]
    pts, offs = K._concat_codepoints(pa.array(lines))
    letters = K.letter_codes(pts)
    totals = K.line_distance_sums(letters, offs, 7, include_last, both_strands=both_strands)
    found, exact = K.least_totals(letters, offs, 7, include_last, both_strands)
    assert exact.sum() < 1000
    assert (found[exact] == totals[exact]).all() and (found <= totals).all()
    assert exact[found.argmin()] and found.argmin() == totals.argmin()


@settings(max_examples=40, deadline=None)
@given(st.lists(LETTERS, max_size=6), st.integers(1, 3), st.booleans())
def test_alignments_and_near_counts_of_all_motifs_match_definition(lines, k, include_last):
    pts, offs = K._concat_codepoints(pa.array(lines, type=pa.string()))
    letters = K.letter_codes(pts)
    distance, index = K.all_alignments(letters, offs, k, include_last)
    near = K.near_line_counts(letters, offs, k, include_last)
    for code in range(4**k):
        expected = [brute_distance(K.motif_of_code(code, k), s, include_last) for s in lines]
        assert list(zip(distance[:, code], index[:, code])) == expected
        windows = [len(s) - k + include_last > 0 for s in lines]
        assert near[code] == sum(d <= 1 and has for (d, _), has in zip(expected, windows))


def test_motifs_with_looked_up_tails_match_definition():
    rng = random.Random(8)
    lines = ["".join(rng.choice("acgt" * 4 + "nA") for _ in range(n)) for n in (0, 7, 8, 9, 30, 30, 200)] + ["acgt" * 20, "n" * 20]
    pts, offs = K._concat_codepoints(pa.array(lines))
    letters = K.letter_codes(pts)
    complement = str.maketrans("acgt", "tgca")
    totals, both = K.line_distance_sums(letters, offs, 8, True), K.line_distance_sums(letters, offs, 8, True, both_strands=True)
    for code in rng.sample(range(4**8), 40):
        motif = K.motif_of_code(code, 8)
        distances = [[brute_distance(m, s, True)[0] for s in lines] for m in (motif, motif[::-1].translate(complement))]
        assert totals[code] == sum(distances[0]) and both[code] == sum(map(min, *distances))


def test_long_motifs_look_up_all_but_their_first_letters():
    rng = random.Random(10)
    lines = ["".join(rng.choice("acgt" * 6 + "n") for _ in range(n)) for n in [9, 10, 11, 12] + [40] * 60]
    pts, offs = K._concat_codepoints(pa.array(lines))
    letters = K.letter_codes(pts)
    tails = np.array([0, 5**6 - 1, 1234, 9876])
    found = K.look_up_tails(tails, K.tail_length(10))
    for prefix in ("", "ga"):
        totals = K.line_distance_sums(letters, offs, 10, False, prefix=np.array(["acgt".index(c) for c in prefix], dtype=np.uint8))
        for code in rng.sample(range(4**10), 20):
            assert totals[code] == sum(brute_distance(prefix + K.motif_of_code(code, 10), s, False)[0] for s in lines)
    for tail, row in zip(tails, found):
        digits = [tail // 5**i % 5 for i in range(5, -1, -1)]
        for code in rng.sample(range(4**6), 20):
            assert row[code] == sum(a != b for a, b in zip(digits, K.letters_of_code(code, 6)))
