"""Ranking of untested drugs against a direct ranking of all pairs; all responses are made up."""

import random
from collections import defaultdict

import pytest

from screenprep import jobs
from screenprep.plans.ranking import fit_effects
from tests import tables as tb


def _root(spark, scratch, experiments):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a", "b"))
    tb.write_table(spark, root, "experiments", experiments)
    return root


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Responses with an effect of sample and drug, some pairs untested, some tested without an auc."""
    draw = random.Random(4)
    rows = [
        tb.experiment(draw.choice("ab"), s, f"D{g:02}", value=0.5 + 0.01 * g + 0.02 * (s % 5) + draw.gauss(0, 0.02))
        for s in range(40) for g in range(30) if draw.random() < 0.7
    ]
    rows += [tb.experiment("a", s, "D00", metric="dss") for s in range(0, 40, 2)]
    rows += [tb.experiment("a", 3, None), tb.experiment("a", 3, "D01", value=float("nan")), tb.experiment("a", 99, "D05", metric="dss")]
    rows += [tb.experiment("a", 3, "only dss", metric="dss"), tb.experiment("a", 50, "tie 1"), tb.experiment("a", 50, "tie 2")]
    return _root(spark, str(tmp_path_factory.mktemp("planted")), rows)


@pytest.mark.parametrize("k", [3, 100])
def test_same_as_ranking_all_pairs(spark, planted, k):
    known, tested = defaultdict(list), set()
    for r in jobs.response_table(spark, planted).collect():
        tested.add((r.improve_sample_id, r.improve_chem_id))
        if r.improve_chem_id is not None and r.auc is not None and r.auc == r.auc:
            known[int(r.improve_sample_id[10:]), r.improve_chem_id].append(r.auc)
    pairs = spark.createDataFrame([(*key, sum(v) / len(v)) for key, v in known.items()], "improve_sample_id long, improve_drug_id string, response double")
    mean, samples, drugs = fit_effects(pairs)
    of_drug = {r.improve_drug_id: r.effect for r in drugs.collect()}
    wanted = set()
    for s in samples.collect():
        label = f"SAMPLE_ID_{s.improve_sample_id}"
        left = sorted((mean + s.effect + e, d) for d, e in of_drug.items() if (label, d) not in tested)
        wanted |= {(label, i + 1, d, round(p, 6)) for i, (p, d) in enumerate(left[:k])}
    found = jobs.untested_drug_ranking(spark, planted, k).collect()
    assert len(found) == len(wanted)
    assert {(r.improve_sample_id, r.rank, r.improve_chem_id, round(r.predicted_auc, 6)) for r in found} == wanted


def test_planted_effects_are_learned(spark, planted):
    errors = jobs.drug_ranking_errors(spark, planted).first()
    assert errors.pairs > 50 and errors.model_error < 0.6 * errors.mean_error


def test_little_is_lost_where_there_is_nothing_to_learn(spark, scratch):
    draw = random.Random(5)
    root = _root(spark, scratch, [tb.experiment("a", s, f"D{g}", value=draw.random()) for s in range(100) for g in range(12)])
    errors = jobs.drug_ranking_errors(spark, root).first()
    assert errors.model_error <= 1.02 * errors.mean_error


def test_no_known_pair_gives_no_row(spark, scratch):
    root = _root(spark, scratch, [tb.experiment("a", 1, "D1", metric="dss")])
    assert jobs.untested_drug_ranking(spark, root).collect() == []
