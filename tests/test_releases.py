"""Extended splits keep old units in place; the seed report makes splits again."""

import datetime as dt

import pytest

from screenprep import jobs
from tests import tables as tb

OLD, NEW = dt.datetime(2024, 6, 1), dt.datetime(2025, 6, 1)


def _root(spark, scratch, experiments):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a", "b"))
    tb.write_table(spark, root, "experiments", experiments)
    return root


@pytest.fixture(scope="module")
def experiments():
    old = [tb.experiment(d, s, f"D{g}", loaded=OLD) for d in "ab" for s in range(5) for g in range(9)]
    new = [tb.experiment("a", s, f"D{g}", loaded=NEW) for s in range(3, 9) for g in range(9)]
    return old, new


@pytest.mark.parametrize("split_type", ["mixed_set", "drug_blind", "cancer_blind"])
def test_old_units_keep_their_part(spark, scratch, experiments, split_type):
    old, new = experiments
    before = jobs.extend_splits(spark, _root(spark, scratch, old), split_type=split_type, num_splits=2, seeds=[4, 5]).collect()
    rows = jobs.extend_splits(spark, _root(spark, scratch, new + old), split_type=split_type, num_splits=2, seeds=[4, 5]).collect()
    unit = lambda r: (r.dataset, r.split_id, r.improve_sample_id, r.improve_drug_id)
    parts = {unit(r): r.part for r in rows}
    assert len(parts) == len(rows)
    assert {unit(r): r.part for r in rows if not r.is_new} == {unit(r): r.part for r in before}
    root = _root(spark, scratch, old)
    listed = getattr(jobs, f"{split_type}_splits")(spark, root, num_splits=2, seeds=[4, 5]).where("dataset = source_dataset").collect()
    for r in listed:
        sample, drug = int(r.improve_sample_id[10:]), r.improve_chem_id
        key = (r.dataset, r.split_id, None if split_type == "drug_blind" else sample, None if split_type == "cancer_blind" else drug)
        assert parts[key] == r.part
    fresh = [r for r in rows if r.is_new and r.split_id == 0]
    m = len(fresh)
    assert m == {"mixed_set": 36, "drug_blind": 0, "cancer_blind": 4}[split_type]
    sizes = [sum(r.part == p for r in fresh) for p in ("train", "test", "val")]
    assert abs(sizes[0] - 0.8 * m) < 1 and all(abs(s - 0.1 * m) <= 1 for s in sizes[1:])


def test_extended_lists_are_written(spark, scratch, experiments):
    old, new = experiments
    root, out = _root(spark, scratch, old + new), tb.new_root(scratch)
    jobs.extend_splits(spark, root, num_splits=2, seeds=[4, 5], out=out)
    lines = spark.read.text(f"{out}/lists").collect()
    response = jobs.response_table(spark, root)
    everywhere = jobs.dataset_row_lists(spark, root).count()
    assert len(lines) == 2 * everywhere
    assert {int(r.value) for r in lines} == {r.row_id for r in response.collect()}
    assert [(r.split_id, r.seed) for r in spark.read.csv(f"{out}/seeds", header=True).orderBy("split_id").collect()] == [("0", "4"), ("1", "5")]


def test_the_seed_report_makes_the_splits_again(spark, tables):
    report = jobs.split_seed_report(spark, tables, "drug_blind", num_splits=3, ratio=(6, 2, 2)).collect()
    seeds = [s for _, s in sorted({(r.split_id, r.seed) for r in report})]
    assert len(seeds) == 3 and {r.ratio for r in report} == {"6:2:2"}
    again = jobs.split_seed_report(spark, tables, "drug_blind", num_splits=3, seeds=seeds, ratio=(6, 2, 2)).collect()
    assert sorted(report) == sorted(again)
    for r in report:
        assert r.units == r.train_units + r.test_units + r.val_units
        assert all(abs(n - share * r.units) <= 1 for n, share in ((r.train_units, 0.6), (r.test_units, 0.2), (r.val_units, 0.2)))
    with pytest.raises(ValueError, match="seeds"):
        jobs.split_seed_report(spark, tables, num_splits=3, seeds=[1])


def test_equal_cutoffs_differ_in_nothing(spark, tables):
    moment = dt.datetime(2025, 1, 1)
    assert jobs.response_release_diff(spark, tables, moment, moment).isEmpty()
    assert not jobs.response_release_diff(spark, tables, moment).isEmpty()
