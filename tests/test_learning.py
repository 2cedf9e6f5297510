"""Nested training subsets: sizes, nesting, whole units, and the files they are written to."""

from collections import defaultdict
from math import ceil

import pytest

from screenprep import jobs
from tests import tables as tb

UNIT = {
    "mixed_set": lambda r: (r.improve_sample_id, r.improve_chem_id),
    "drug_blind": lambda r: r.improve_chem_id,
    "cancer_blind": lambda r: r.improve_sample_id,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [tb.experiment("a", s, f"D{g}", time=t) for s in range(7) for g in range(9) for t in (24, 48)]
    rows += [tb.experiment("b", 1, None), tb.experiment("b", 1, None, metric="not listed", time=1)]
    rows += [tb.experiment("a", s, "only unlisted", metric="not listed") for s in range(7)]
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a", "b"))
    tb.write_table(spark, root, "experiments", rows)
    return root


@pytest.mark.parametrize("split_type", UNIT)
def test_subsets_halve_and_keep_units_whole(spark, root, split_type):
    options = dict(num_splits=3, seeds=[5, 6, 6])
    found = jobs.learning_curve_splits(spark, root, split_type=split_type, **options).collect()
    split = getattr(jobs, f"{split_type}_splits")(spark, root, **options).where("part = 'train'").collect()
    row = lambda r: (r.dataset, r.split_id, r.source_dataset, r.row_id, r.improve_sample_id, r.improve_chem_id, r.time, r.study)
    assert sorted(map(row, found), key=repr) == sorted(map(row, split), key=repr)
    units = defaultdict(lambda: defaultdict(set))
    for r in found:
        units[r.dataset, r.split_id][UNIT[split_type](r)].add(r.smallest_subset)
    for of in units.values():
        assert all(len(subsets) == 1 for subsets in of.values())
        smallest = [min(subsets) for subsets in of.values()]
        assert [sum(s >= k for s in smallest) for k in range(6)] == [ceil(len(of) / 2**k) for k in range(6)]
    assert split_type != "mixed_set" or units["a", 1] != units["a", 2]


def test_more_subsets_leave_the_earlier_ones(spark, root):
    options = dict(num_splits=1, seeds=[5])
    few, many = (
        {r.row_id: r.smallest_subset for r in jobs.learning_curve_splits(spark, root, n, **options).where("dataset = 'a'").collect()}
        for n in (3, 5)
    )
    assert few == {row: min(k, 2) for row, k in many.items()}
    alone = jobs.learning_curve_splits(spark, root, 1, **options)
    assert {r.smallest_subset for r in alone.collect()} == {0}


def test_lists_and_seeds_are_written(spark, root, scratch):
    rows = jobs.learning_curve_splits(spark, root, 2, num_splits=1, out=f"{scratch}/out").where("dataset = 'a'").collect()
    assert len(spark.read.csv(f"{scratch}/out/seeds", header=True).collect()) == 1
    for k in (0, 1):
        lines = [int(r.value) for r in spark.read.text(f"{scratch}/out/lists/name=a_split_0_train_{k}").collect()]
        assert lines == sorted(r.row_id for r in rows if r.smallest_subset >= k)


def test_wrong_parameters_fail(spark, root):
    with pytest.raises(ValueError, match="seeds"):
        jobs.learning_curve_splits(spark, root, num_splits=2, seeds=[1])
    with pytest.raises(ValueError, match="subsets"):
        jobs.learning_curve_splits(spark, root, subsets=0)
