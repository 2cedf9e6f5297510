"""Refitted dose-response curves against a dense search over slopes and midpoints."""

import math
import re

import numpy as np
import pytest

from screenprep import jobs
from screenprep.plans import curves
from tests import tables as tb
from tests.test_plans import formatted


def well(dose, v, dataset="a", sample=1, drug="A", time=24, study="s"):
    return {"dataset": dataset, "improve_sample_id": sample, "improve_drug_id": drug, "study": study, "time": time, "dose_um": dose, "viability": v}


def height(dose, einf, hs, ec50):
    return einf + (1 - einf) / (1 + (dose / ec50) ** hs)


def least_error(wells):
    """Smallest squared error on a dense grid, with the best plateau for every grid point."""
    x, v = (np.array(c) for c in zip(*wells))
    mids = np.geomspace(x.min() / 100, x.max() * 100, 2000)[:, None, None]
    fallen = 1 - 1 / (1 + np.exp(np.clip(np.geomspace(0.1, 10, 100)[None, :, None] * np.log(x / mids), -500, 500)))
    einf = np.clip(1 + ((v - 1) * fallen).sum(-1) / np.maximum((fallen**2).sum(-1), 1e-300), 0, 1)
    return ((v - 1 + (1 - einf[..., None]) * fallen) ** 2).sum(-1).min()


def test_curves_come_close_to_the_least_error(spark, scratch):
    rng, wells = np.random.default_rng(3), {}
    for sample in range(40):
        doses = np.geomspace(0.01, 10, 4 + sample % 6)
        einf, hs, mid, noise = rng.random(), 10 ** rng.uniform(-1, 1), 10 ** rng.uniform(-3, 2), rng.choice([0, 0.05, 0.5])
        wells[sample] = [(float(x), float(height(x, einf, hs, mid) + noise * rng.normal())) for x in doses for _ in range(1 + sample % 2)]
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", [well(*w, sample=s) for s, own in wells.items() for w in own])
    rows = jobs.dose_curve_refit(spark, root).collect()
    assert len(rows) == 40
    for r in rows:
        own = wells[r.improve_sample_id]
        assert r.sse <= 1.01 * least_error(own) + 1e-6
        assert r.sse == pytest.approx(sum((v - height(x, r.fit_einf, r.fit_hs, r.ec50_um)) ** 2 for x, v in own), abs=1e-9)
        grid = np.geomspace(own[0][0], own[-1][0], 200_001)
        assert r.fit_auc == pytest.approx(height((grid[1:] * grid[:-1]) ** 0.5, r.fit_einf, r.fit_hs, r.ec50_um).mean(), abs=1e-6)
        mean = sum(v for _, v in own) / len(own)
        assert r.fit_r2 == pytest.approx(1 - r.sse / sum((v - mean) ** 2 for _, v in own), abs=1e-6)


# Made up for the test: doses at uneven distances, for which a search easily ends above the least error.
UNEVEN = [(9.1, 0.88), (19.3, 0.82), (20.2, 0.85), (22.7, 0.63), (76.3, 0.46)]


def test_shipped_fits_are_checked_against_the_least_error(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", [well(*w) for w in UNEVEN])
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a"))
    tb.write_table(spark, root, "experiments", [tb.experiment("a", 1, "A", "fit_r2", 0.5)])
    rows = jobs.shipped_fit_check(spark, root).where("metric = 'fit_r2' and has_wells").collect()
    viability = np.array([v for _, v in UNEVEN])
    assert (1 - rows[0].refit_value) * ((viability - viability.mean()) ** 2).sum() <= 1.01 * least_error(UNEVEN) + 1e-6


def test_unusable_wells_and_few_doses(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [well(1.0, 0.5), well(1.0, 0.5), well(2.0, nan), well(None, 0.5), well(0.0, 0.5), well(-1.0, 0.5), well(inf, 0.5), well(3.0, inf), well(4.0, 0.4)]
    rows += [well(None, None, sample=2, time=None, study=None)]
    rows += [well(float(10**k), 0.75, sample=3) for k in range(5)]
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", rows)
    found = {r.improve_sample_id: r for r in jobs.dose_curve_refit(spark, root).collect()}
    assert [(found[s].wells, found[s].doses, found[s].fit_einf, found[s].fit_auc) for s in (1, 2)] == [(3, 2, None, None), (0, 0, None, None)]
    assert found[2].time is None and found[2].study is None
    assert found[3].fit_r2 is None and found[3].sse < 1e-3


def test_fits_go_to_all_tasks(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", [well(1.0, 0.5)])
    plan = formatted(jobs.dose_curve_refit(spark, root))
    # The last exchange before the fits has a fixed number of partitions, which adaptive execution leaves alone.
    exchanges = re.findall(r"hashpartitioning\(.*?\), (\w+)", plan)
    assert exchanges and exchanges[-1] == "REPARTITION_BY_NUM"


def test_wells_are_shuffled_once_before_the_fits(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", [well(1.0, 0.5)])
    plan = formatted(jobs.dose_curve_refit(spark, root))
    assert len(re.findall(r"hashpartitioning\(", plan)) == 1


def test_grid_finds_the_error_of_doses_at_any_distance():
    rng = np.random.default_rng(7)
    above, lack, n = np.sort(rng.uniform(4, 14, (5, 300)), 0), rng.uniform(-0.2, 1, (5, 300)), rng.integers(1, 4, (5, 300)).astype(float)
    mids, log_slopes, _ = curves._grid(180)
    real = ~np.isnan(mids)
    found = curves._grid_errors(above, n, lack, mids, log_slopes)
    assert np.isinf(found[~real]).all()
    fallen = 1 / (1 + np.exp(np.clip(np.exp(log_slopes[real, None, None]) * (mids[real, None, None] - above), -500, 500)))
    depth = np.clip((n * fallen * lack).sum(1) / (n * fallen**2).sum(1), 0, 1)
    error = (n * ((lack - depth[:, None] * fallen) ** 2 - lack**2)).sum(1) / n.max(0)
    assert np.abs(found[real] - error).max() < 0.01


def test_common_range_spans_what_all_datasets_tested(spark, scratch):
    doses = {"a": (0.01, 0.1, 1.0, 10.0), "b": (0.1, 1.0, 10.0, 100.0)}
    rows = [well(x, height(x, 0.2, 1.0, 1.0), dataset=d) for d, own in doses.items() for x in own]
    rows += [well(x, 0.5, dataset="a", drug="B") for x in (1.0, 2.0, 3.0, 4.0)] + [well(x, 0.5, dataset="b", drug="B") for x in (4.0, 5.0, 6.0, 7.0)]
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", rows)
    found = {(r.dataset, r.improve_drug_id): r for r in jobs.common_dose_range_auc(spark, root).collect()}
    for dataset in "ab":
        r = found[dataset, "A"]
        assert (r.common_low_um, r.common_high_um, r.extrapolated) == (0.1, 10.0, False)
        assert r.common_auc == pytest.approx(0.6, abs=1e-3)  # the curve is symmetric about its midpoint
        assert (found[dataset, "B"].common_auc, found[dataset, "B"].extrapolated) == (None, None)


def test_common_range_is_taken_under_the_curve_of_least_error(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", [well(*w) for w in UNEVEN])
    r = jobs.common_dose_range_auc(spark, root).first()
    assert sum((v - height(x, r.fit_einf, r.fit_hs, r.ec50_um)) ** 2 for x, v in UNEVEN) <= 1.01 * least_error(UNEVEN) + 1e-6
    grid = np.geomspace(r.common_low_um, r.common_high_um, 100_001)
    assert r.common_auc == pytest.approx(height(grid, r.fit_einf, r.fit_hs, r.ec50_um).mean(), abs=1e-4)


def test_shipped_fits_stand_beside_refitted_ones(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dose_wells", [well(x, height(x, 0.2, 1.0, 1.0), time=None) for x in (0.01, 0.1, 1.0, 10.0, 100.0)] + [well(1.0, 0.5, sample=2)])
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a"))
    tb.write_table(spark, root, "experiments", [tb.experiment("a", 1, "A", "fit_hs", 1.5, time=None), tb.experiment("a", 3, "A", "fit_auc", 0.5)])
    found = {(r.improve_sample_id, r.metric): r for r in jobs.shipped_fit_check(spark, root).collect()}
    assert len(found) == 12
    r = found[1, "fit_hs"]
    assert r.shipped_value == 1.5 and r.refit_value == pytest.approx(1.0, abs=1e-2) and r.difference == pytest.approx(-0.5, abs=1e-2) and r.has_wells
    assert found[1, "fit_auc"].shipped_value is None and found[1, "fit_auc"].refit_value == pytest.approx(0.6, abs=1e-3)
    assert (found[2, "fit_hs"].refit_value, found[2, "fit_hs"].has_wells) == (None, True)
    assert (found[3, "fit_auc"].shipped_value, found[3, "fit_auc"].difference, found[3, "fit_auc"].has_wells) == (0.5, None, False)


def test_mean_height_of_steep_and_flat_curves(spark):
    from pyspark.sql import functions as F

    for einf, hs, mid, low, high in ((0.0, 10.0, 1e-3, 1.0, 10.0), (0.5, 0.1, 1e4, 0.1, 10.0), (0.1, 10.0, 3.0, 0.1, 1e3)):
        got = spark.range(1).select(curves.mean_height(*map(F.lit, (einf, hs, mid, low, high)))).first()[0]
        grid = np.exp(np.linspace(math.log(low), math.log(high), 100_001))
        assert got == pytest.approx(height(grid, einf, hs, mid).mean(), abs=1e-4)
