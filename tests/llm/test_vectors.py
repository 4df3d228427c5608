"""Vector search and hard negatives against plain Python, on small tables with odd rows."""

import math
import random

import numpy as np
import pytest

from motiflane.llm import bit_sliced_search, hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score double, block string, data int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    some = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(70)]
    table = [(i, some[i % 70], i % 4) for i in range(240)]  # many equal vectors, so many ties
    return table + [
        (240, None, 1), (241, [1.0, None] * 6, 1), (242, [float("nan")] * 12, 1), (243, [float("inf")] * 12, 1), (244, some[0], None),
        (245, [], 2), (250, [0.0] * 12, 2), (260, [3e38] * 12, 3), (300, some[1], 1), (300, some[1], 1), (None, some[2], 1), (-20, some[3], 0),
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, 0.5, "b", 1) for r in rows], SCHEMA)


def scaled(rows, scale):
    """Whole-number vectors by id, without the rows that take no part."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = lambda x: math.floor(max(-vectors.LIMIT, min(vectors.LIMIT, float(np.float32(x)) * scale)))
    return {i: ([whole(x) for x in v], label) for i, v, label in usable}


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_search_equals_brute_force(table, rows, monkeypatch):
    monkeypatch.setattr(bit_sliced_search, "INDEX_ROWS", 50)
    monkeypatch.setattr(bit_sliced_search, "QUERY_ROWS", 5)
    whole = scaled(rows, 64)
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-product(whole[q][0], v), i) for i, (v, _) in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = [tuple(r) for r in bit_sliced_search.search_vectors(table, k=7).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_search_returns_all_where_there_are_few(table):
    few = table.where("vec_id in (20, 21, 22, 245)")
    assert {(r.query_id, r.vec_id) for r in bit_sliced_search.search_vectors(few).collect()} == {(20, 21), (20, 22), (20, 245)}


def test_bit_sliced_sums():
    numbers = np.random.default_rng(1).integers(0, 500, (7, 100))
    slices = np.stack([bit_sliced_search.to_bitmap(numbers >> d & 1 != 0) for d in range(9)])
    total = bit_sliced_search.add_all(slices)
    bits = np.unpackbits(total.view(np.uint8), axis=-1, bitorder="little")[:, :100].astype(int)
    assert ((bits << np.arange(len(total))[:, None]).sum(axis=0) == numbers.sum(axis=0)).all()


@pytest.mark.parametrize("most, width", [(3, 5), (256, 64), (5000, 200), (vectors.LIMIT, 700)])
def test_products_from_remainders_are_exact(most, width):
    rng = np.random.default_rng(most)
    a, b = (rng.integers(-most, most + 1, (n, width)) for n in (9, 31))
    a[0], b[0], b[1] = most, most, -most
    assert (hard_negatives.inner_products(a, b) == a @ b.T).all()


def test_negatives_equal_brute_force(table, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    whole = {i: (v, label) for i, (v, label) in scaled(rows, 256).items() if label is not None}
    expected = set()
    for a in (i for i in whole if i % 10 == 0):
        by_score = sorted((-product(whole[a][0], v), i, label) for i, (v, label) in whole.items() if i != a)
        for p, positive, _ in [x for x in by_score if x[2] == whole[a][1]][:5]:
            fits = [(i, s) for s, i, label in by_score if label != whole[a][1] and 80 * -p <= 100 * -s <= 100 * -p][:5]
            expected |= {(a, positive, rank, i, -p, -s) for rank, (i, s) in enumerate(fits, 1)}
    found = [tuple(r) for r in hard_negatives.mine_negatives(table, anchor_step=10).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_empty_tables(table):
    none = table.limit(0)
    assert bit_sliced_search.search_vectors(none).count() == hard_negatives.mine_negatives(none).count() == 0
