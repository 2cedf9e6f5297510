"""Estimates against brute-force answers: error bounds on counts and ranks."""

import math
from collections import defaultdict

import numpy as np
import pytest

from screenprep import jobs
from screenprep.plans.model import ridge_weights
from screenprep.constants import METRICS
from screenprep.sources.tables import read_typed
from tests.tables import catalog, drug, experiment, gene, new_root, omics, write_table


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, tables, odd_tables):
    return tables if request.param == "small" else odd_tables


def _rank_ok(values, estimate, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= slack for r in ranks)


def test_distinct_units_within_bounds(spark, root):
    exp = read_typed(spark, root, "experiments").collect()
    exact = defaultdict(lambda: defaultdict(set))
    for r in exp:
        exact[r.dataset]["samples"].add(r.improve_sample_id)
        exact[r.dataset]["drugs"].add(r.improve_drug_id)
        exact[r.dataset]["pairs"].add((r.improve_sample_id, r.improve_drug_id))
        exact[r.dataset]["keys"].add((r.improve_sample_id, r.improve_drug_id, r.time, r.study))
    got = jobs.approx_distinct_units(spark, root).collect()
    assert {r.dataset for r in got} == set(exact)
    for r in got:
        for col in ("samples", "drugs", "pairs", "keys"):
            true = len(exact[r.dataset][col])
            if true < 1000:
                assert r[col] == true
            else:
                assert abs(r[col] - true) <= 0.05 * true


def test_metric_quantiles_within_rank_bounds(spark, root):
    exp = read_typed(spark, root, "experiments").collect()
    values = defaultdict(list)
    for r in exp:
        if r.dose_response_metric in METRICS and r.dose_response_value is not None:
            values[(r.dataset, r.dose_response_metric)].append(r.dose_response_value)
    got = jobs.approx_metric_quantiles(spark, root).collect()
    assert {(r.dataset, r.metric) for r in got} == set(values)
    for r in got:
        v = values[(r.dataset, r.metric)]
        assert r.n == len(v)
        for col, p in (("q05", 0.05), ("q50", 0.5), ("q95", 0.95)):
            assert _rank_ok(v, r[col], p), (r, col)


def test_gene_median_within_rank_bounds(spark, root):
    cells = defaultdict(list)
    for r in jobs.merged_expression_cells(spark, root).collect():
        cells[r.entrez_id].append(r.transcriptomics)
    for r in jobs.approx_expression_gene_median(spark, root).collect():
        assert r.n == len(cells[r.entrez_id])
        assert _rank_ok(cells[r.entrez_id], r.median, 0.5)


def test_heavy_hitters(spark, root):
    counts = defaultdict(lambda: defaultdict(int))
    for r in read_typed(spark, root, "experiments").select("dataset", "improve_drug_id").collect():
        counts[r.dataset][r.improve_drug_id] += 1
    got = {(r.dataset, r.improve_drug_id): r.est_rows for r in jobs.heavy_hitter_drugs(spark, root).collect()}
    for dataset, per in counts.items():
        n = sum(per.values())
        for drug_id, c in per.items():
            if c >= 0.01 * n:
                assert (dataset, drug_id) in got
                assert abs(got[(dataset, drug_id)] - c) <= 0.001 * n
            elif c < 0.009 * n:
                assert (dataset, drug_id) not in got


def test_model_scores_every_held_out_row(spark, tables):
    seeds = [4, 5]
    rows = jobs.split_response_tables(spark, tables, num_splits=2, seeds=seeds).collect()
    held = defaultdict(int)
    for r in rows:
        if r.part != "train" and r.auc is not None:
            held[(r.dataset, r.split_id, r.part)] += 1
    got = jobs.response_model_per_split(spark, tables, num_splits=2, seeds=seeds).collect()
    assert {(r.dataset, r.split_id, r.part): r.scored_rows for r in got} == dict(held)
    for r in got:
        assert math.isfinite(r.rmse) and r.rmse >= 0


@pytest.mark.parametrize("ridge", [0.1, 10.0])
def test_weights_equal_an_independent_solve(ridge):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(3, 2, (50, 3)), np.ones(50)])  # the last feature never varies
    y = x @ [1.0, -2.0, 0.0, 0.0] + rng.normal(0, 1, 50)
    z = np.column_stack([np.ones(50), x, y])
    start, weights = ridge_weights(z.T @ z, ridge)
    scaled = (x[:, :3] - x[:, :3].mean(0)) / x[:, :3].std(0)
    want = np.linalg.lstsq(np.vstack([scaled, np.sqrt(ridge * 50) * np.eye(3)]), np.append(y - y.mean(), [0, 0, 0]), rcond=None)[0]
    assert weights == pytest.approx([*(want / x[:, :3].std(0)), 0])
    assert start + x @ weights == pytest.approx(y.mean() + scaled @ want)


def _planted(spark, scratch):
    """Made-up screens in which a sample's first gene and a drug's structure set the response."""
    rng, root = np.random.default_rng(2), new_root(scratch)
    level = {s: float(rng.normal()) for s in range(120)}
    smiles = {f"D{k}": ("CCCC" if k % 2 else "NONO") * (1 + k % 3) for k in range(12)}
    cells = [omics("transcriptomics", "ab"[s % 2], s, 1 + g, v if g == 0 else float(rng.normal(0, 0.1))) for s, v in level.items() for g in range(5)]
    auc = lambda s, d: 0.5 + 0.1 * level[s] + (0.1 if "C" in smiles[d] else -0.1)
    write_table(spark, root, "dataset_catalog", catalog("a", "b"))
    write_table(spark, root, "experiments", [experiment("ab"[s % 2], s, d, value=auc(s, d)) for s in level for d in smiles] + [experiment("b", 0, "D0", value=9.0)])
    write_table(spark, root, "genes", [gene(1, "G", "E", 0)])
    write_table(spark, root, "transcriptomics", cells)
    write_table(spark, root, "drugs", [drug("a", d, s) for d, s in smiles.items()])
    return root


def test_models_find_a_planted_effect(spark, scratch):
    root = _planted(spark, scratch)
    for r in jobs.response_model_per_split(spark, root, "cancer_blind", num_splits=1, seeds=[1]).where("dataset = 'a'").collect():
        assert r.rmse < 0.6 * r.baseline_rmse and r.r2 > 0.6
    found = {(r.train_dataset, r.test_dataset): r for r in jobs.cross_dataset_model_scores(spark, root).collect()}
    assert set(found) == {("a", "b"), ("b", "a")}
    r = found["a", "b"]
    assert (r.train_rows, r.test_rows) == (720, 720)  # the pair that both screens tested is left out
    assert r.rmse < 0.5 * r.baseline_rmse
