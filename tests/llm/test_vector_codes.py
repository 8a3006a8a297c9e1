"""Vector codes against a plain calculation with Python integers."""

import math

import numpy as np
import pytest

from tablewright.llm.vector_codes import Codebooks, compress_vectors, decoded, exact

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    width = -(-max(len(v) for _, v in rows) // parts)
    whole = [[math.floor(256 * float(np.float32(x))) for x in v] + [0] * (width * parts - len(v)) for _, v in rows]
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for v in whole]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))
    books = [[cut[i][p] for i in order[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[j]) for c in zip(*groups[j])) if j in groups else old for j, old in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [(bytes(j for _, j in f), min(sum(e for e, _ in f), 2**63 - 1)) for f in found], books


@pytest.mark.parametrize(("seed", "large", "rounds"), [(0, False, 2), (1, True, 2), (2, False, 5)])
def test_codes_equal_a_plain_calculation(spark, seed, large, rounds):
    rng = np.random.default_rng(seed)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 12)).round(1))]
    rows += [(7, rows[7][1]), (None, rows[9][1]), (900, []), (901, [0.5] * 7)]
    if large:
        rows += [(902, [3e38] * 12), (903, [-1e12, 1e9] * 6), (904, [3e38] * 12)]
    left_out = [(1000, None), (1001, [1.0, None]), (-5, [float("nan")] * 12), (-6, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + left_out], SCHEMA).repartition(5)
    coded, books = compress_vectors(table, parts=4, entries=20, rounds=rounds)
    codes, plain = _plain(rows, 4, 20, rounds)
    assert [[tuple(e) for e in book] for book in books] == plain
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in coded.collect()), key=key) == sorted(((i, *c) for (i, _), c in zip(rows, codes)), key=key)
    assert decoded(codes[0][0], books).shape == (12,)


def test_bounds_spare_most_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    centres = exact(rng.integers(-900, 900, (8, 4)).astype(float))
    x = centres[rng.integers(0, 8, 5000)].astype(float) + rng.integers(-9, 9, (5000, 4))
    books = Codebooks([centres])
    codes, bounds, stamps = np.zeros(5000, np.uint8), np.zeros(5000), np.full(5000, 255, np.uint8)
    books.assign(x, 0, codes, bounds, stamps)
    books.history.append([centres + 2])
    compared = []
    monkeypatch.setattr("tablewright.llm.vector_codes.squared_distances", lambda x, c: compared.append(len(x)) or np.zeros((len(x), len(c))))
    books.assign(x, 0, codes, bounds, stamps)
    assert sum(compared) < 100


def test_no_vectors_and_few_vectors(spark):
    none, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert none.count() == 0 and none.columns == ["vec_id", "label", "code", "error"] and len(books) == 16
    few, _ = compress_vectors(spark.createDataFrame([(1, [1.0] * 16, 1, "x"), (2, [2.0] * 16, None, "x")], SCHEMA))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in few.collect()) == [(1, bytes(16), 0), (2, b"\x01" * 16, 0)]
