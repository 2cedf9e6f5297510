"""Correlations between the columns of two sparse matrices."""

import numpy as np
import pytest

from screenprep.operators import products
from tests.test_plans import formatted


def made_up_cells(spark, rng, rows, columns):
    cells = {(r, c): float(rng.normal()) for r in range(rows) for c in range(columns) if rng.random() < 0.7}
    return cells, spark.createDataFrame([(*k, v) for k, v in cells.items()], "row long, key long, value double")


def expected(left, right, least, own=False):
    found = {}
    for a in {c for _, c in left}:
        for b in {c for _, c in right}:
            common = [r for r, c in left if c == a and (r, b) in right]
            if len(common) >= least and (not own or a < b):
                found[a, b] = len(common), np.corrcoef([left[r, a] for r in common], [right[r, b] for r in common])[0, 1]
    return found


@pytest.mark.parametrize("pairs, wide", [(1 << 20, 1 << 16), (8, 4)])
def test_correlations_do_not_depend_on_the_blocks(spark, monkeypatch, pairs, wide):
    monkeypatch.setattr(products, "PAIRS", pairs)
    monkeypatch.setattr(products, "LEFT_COLUMNS", wide)
    rng = np.random.default_rng(5)
    (left, a), (right, b) = made_up_cells(spark, rng, 12, 7), made_up_cells(spark, rng, 15, 9)
    for other, want in ((b, expected(left, right, 6)), (None, expected(left, left, 6, own=True))):
        got = {(r.left_key, r.right_key): (r.n, r.pearson) for r in products.correlations(a, other, 6).collect()}
        assert got.keys() == want.keys() and want
        assert all(got[k][0] == n and got[k][1] == pytest.approx(r, abs=1e-9) for k, (n, r) in want.items())


def test_only_finished_correlations_leave_their_task(spark):
    rng = np.random.default_rng(6)
    _, a = made_up_cells(spark, rng, 10, 3)
    plan = formatted(products.correlations(a, a, 2))
    above = plan[: plan.index("FlatMapGroupsIn")]
    assert "Join" in above and "Exchange" not in above
