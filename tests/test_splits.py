"""Laws of the split lists: disjoint parts, exact sizes, blindness and repeatability."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screenprep import jobs
from screenprep.inputs import Inputs
from screenprep.operators.splits import split_cuts, unit_parts
from tests import tables as tb

SEEDS = [3, 1, 4, 1, 5]


@pytest.fixture(scope="module")
def lists(spark, tables):
    return {(r.dataset, r.row_id) for r in jobs.dataset_row_lists(spark, tables).collect()}


@pytest.mark.parametrize("split_type", ["mixed_set", "drug_blind", "cancer_blind"])
def test_parts_partition_each_list(spark, tables, lists, split_type):
    rows = getattr(jobs, f"{split_type}_splits")(spark, tables, num_splits=5, seeds=SEEDS).collect()
    per_split = defaultdict(list)
    for r in rows:
        per_split[(r.dataset, r.split_id)].append(r)
    assert {k[1] for k in per_split} == set(range(5))
    for (dataset, _), part_rows in per_split.items():
        ids = Counter(r.row_id for r in part_rows)
        assert all(c == 1 for c in ids.values())
        assert set(ids) == {row for d, row in lists if d == dataset}
        owner = defaultdict(set)
        for r in part_rows:
            unit = {
                "mixed_set": (r.improve_sample_id, r.improve_chem_id),
                "drug_blind": r.improve_chem_id,
                "cancer_blind": r.improve_sample_id,
            }[split_type]
            owner[unit].add(r.part)
        assert all(len(p) == 1 for p in owner.values())


@pytest.mark.parametrize("split_type", ["mixed_set", "drug_blind", "cancer_blind"])
def test_unit_counts_follow_the_ratio(spark, tables, split_type):
    sizes = jobs.split_part_sizes(spark, tables, split_type, num_splits=4, seeds=SEEDS[:4]).collect()
    groups = defaultdict(dict)
    for r in sizes:
        groups[(r.dataset, r.split_id)][r.part] = r.units
    for parts in groups.values():
        n = sum(parts.values())
        assert parts["train"] in (int(0.8 * n), -(-8 * n // 10))
        assert abs(parts["test"] - 0.1 * n) <= 1 and abs(parts["val"] - 0.1 * n) <= 1


def test_assignment_ignores_row_order_and_partitioning(spark, tables):
    inp = Inputs(spark, tables)
    units = ("improve_sample_id", "improve_drug_id")
    base = inp.experiments.select("dataset", *units)

    def parts(df):
        cuts = split_cuts(df, units, [7, 9])
        return sorted(tuple(r) for r in unit_parts(df, cuts, units).collect())

    shuffled = base.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(6))
    assert parts(base) == parts(shuffled) == parts(base.coalesce(1))


def test_seeds_repeat_and_split_ids_differ(spark, tables):
    a = jobs.mixed_set_splits(spark, tables, num_splits=2, seeds=[10, 20]).collect()
    b = jobs.mixed_set_splits(spark, tables, num_splits=2, seeds=[10, 20]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_split = defaultdict(dict)
    for r in a:
        by_split[r.split_id][(r.dataset, r.row_id)] = r.part
    assert by_split[0] != by_split[1]


def test_overlap_check_laws(spark, tables):
    rows = jobs.split_overlap_check(spark, tables, num_splits=3, seeds=[1, 2, 3]).collect()
    assert {r.split_type for r in rows} == {"mixed_set", "drug_blind", "cancer_blind"}
    for r in rows:
        assert r.pairs_in_two_parts == 0 and r.rows_in_two_parts == 0
        if r.split_type == "drug_blind":
            assert r.drugs_in_two_parts == 0
        if r.split_type == "cancer_blind":
            assert r.samples_in_two_parts == 0


def test_split_response_tables_carry_metrics(spark, tables):
    resp = {r.row_id: r for r in jobs.response_table(spark, tables).collect()}
    rows = jobs.split_response_tables(spark, tables, num_splits=2, seeds=[5, 6]).collect()
    assert rows
    for r in rows:
        assert r.auc == resp[r.row_id].auc and r.fit_ic50 == resp[r.row_id].fit_ic50


def test_baseline_matches_brute_force(spark, scratch):
    exp = []
    for s in range(1, 21):
        for d in ("A", "B", "C"):
            exp.append(tb.experiment("a", s, d, "auc", 0.01 * s + (0.3 if d == "A" else 0.0)))
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a"))
    tb.write_table(spark, root, "experiments", exp)
    rows = jobs.split_response_tables(spark, root, "cancer_blind", 1, [42]).collect()
    train = [r for r in rows if r.part == "train"]
    test = [r for r in rows if r.part == "test"]
    by_drug = defaultdict(list)
    for r in train:
        by_drug[r.improve_chem_id].append(r.auc)
    overall = sum(r.auc for r in train) / len(train)
    errs = [(r.auc - (sum(by_drug[r.improve_chem_id]) / len(by_drug[r.improve_chem_id])
                      if by_drug[r.improve_chem_id] else overall)) ** 2 for r in test]
    (got,) = jobs.drug_mean_baseline_error(spark, root, "cancer_blind", 1, [42]).collect()
    assert got.test_rows == len(test)
    assert abs(got.rmse - (sum(errs) / len(errs)) ** 0.5) < 1e-12


def test_ratio_and_metrics_are_parameters(spark, tables):
    rows = jobs.split_response_tables(spark, tables, "drug_blind", 1, [3], ratio=(2, 1, 1), metrics=["fit_auc", "auc"])
    assert rows.columns[-2:] == ["fit_auc", "auc"]
    whole = {r.row_id: (r.fit_auc, r.auc) for r in jobs.response_table(spark, tables, ["fit_auc", "auc"]).collect()}
    drugs = {}
    for r in rows.collect():
        assert (r.fit_auc, r.auc) == whole[r.row_id]
        if r.dataset == r.source_dataset:
            drugs.setdefault(r.dataset, {}).setdefault(r.part, set()).add(r.improve_chem_id)
    for parts in drugs.values():
        sizes = {k: len(v) for k, v in parts.items()}
        assert abs(sizes["train"] - sum(sizes.values()) / 2) <= 2
