"""Vector codes against the same computation in plain integers."""

import math
import random

import numpy as np
import pytest

from screenprep.llm.vector_codes import build, codebook_digest, nearest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, of int"


def plain(rows, parts=8, size=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : p * width + width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:size]] for p in range(parts)]
    closest = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            near = {}
            for v in cut:
                near.setdefault(closest(p, v[p])[1], []).append(v[p])
            for k, own in near.items():
                books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = [[closest(p, x) for p, x in enumerate(v)] for v in cut]
    total = {}
    for (_, _, label), f in zip(kept, found):
        total[label] = total.get(label, 0) + sum(e for e, _ in f)
    return sorted((i, [k for _, k in f], sum(e for e, _ in f), total[label]) for (i, _, label), f in zip(kept, found)), books


def test_codes_equal_plain_integers(spark):
    draw = random.Random(5)
    vectors = [[round(draw.gauss(0, 1), 1) for _ in range(16)] for _ in range(60)]
    rows = [(k, vectors[draw.randrange(60)], draw.choice([None, 1, 2])) for k in range(300)]
    rows += [(300, None, 1), (301, [], 1), (302, [None] * 16, 1), (303, [float("nan")] * 16, 2), (304, [float("inf")] * 16, 2), (5, vectors[0], 1)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    codes, books = vector_codes(table.repartition(5))
    exact = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    want, want_books = plain(exact)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in codes.collect()) == want


@pytest.mark.parametrize("reach", [3, 10**6])
def test_the_tree_finds_the_first_nearest_entry(reach):
    draw = np.random.default_rng(reach)
    entries, x = draw.integers(-reach, reach, (200, 4)), draw.integers(-reach, reach, (3000, 4))
    away = ((x[:, None] - entries[None]) ** 2).sum(-1)
    at, best = nearest(build(entries), x)
    assert (at == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()


def test_few_vectors_and_none(spark):
    codes, books = vector_codes(spark.createDataFrame([(1, [0.5] * 8, None, "x", 7), (2, [0.5] * 4, None, "x", 7)], SCHEMA))
    assert [(r.vec_id, r.code, r.error) for r in codes.orderBy("vec_id").collect()] == [(1, [0] * 8, 0), (2, None, None)]
    assert books.shape == (8, 1, 1)
    codes, books = vector_codes(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and len(codebook_digest(books)) == 64
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark.createDataFrame([(1, [0.5] * 9, None, "x", 7)], SCHEMA))
