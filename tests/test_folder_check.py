"""The folder check finds each kind of fault; the damaged lines are made up for the test."""

from pathlib import Path

import pytest

from screenprep.plans.folder_check import check_folder
from screenprep.plans.prepare import process_all
from tests import tables as tb


@pytest.fixture()
def folder(spark, scratch):
    root, out = tb.new_root(scratch), f"{scratch}/out"
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a:b", "c"))
    tb.write_table(spark, root, "experiments", [tb.experiment("a:b", s, f"D{g}") for s in range(4) for g in range(5)] + [tb.experiment("c", 9, "D1")])
    tb.write_table(spark, root, "genes", [tb.gene(10, "G", "ENSG10", 0)])
    for kind in ("transcriptomics", "copy_number"):
        tb.write_table(spark, root, kind, [tb.omics(kind, "a:b", s, 10, 1.5) for s in range(4)])
    tb.write_table(spark, root, "mutations", [tb.mutation("a:b", 1, 10, "p.V1A")])
    tb.write_table(spark, root, "drugs", [tb.drug("a:b", f"D{g}", "C" * (g + 1)) for g in range(5)])
    manifest = {r.output: r.rows for r in process_all(spark, root, out, num_splits=2).manifest.collect()}
    return out, manifest


def _append(spark, folder, text):
    """Text after the last line of an output, in a part file of its own."""
    (Path(folder) / "part-99999-more.txt").write_text(text)


def test_untouched_folder_is_fine(spark, folder):
    out, manifest = folder
    rows = check_folder(spark, out).collect()
    assert {r.output: r.lines for r in rows} == manifest
    assert {(r.status, r.bad_lines, r.first_bad_line, r.fault) for r in rows} == {("ok", 0, None, None)}


def test_faults_are_found_and_named(spark, folder):
    out, manifest = folder
    lists = Path(out) / "splits"
    part = {p: lists / f"name=a%3Ab_split_1_{p}" for p in ("train", "test", "val")}
    first = spark.read.text(str(part["train"])).first().value
    _append(spark, lists / "name=a%3Ab_all", "19\n21\nx\n")
    _append(spark, part["test"], "20\n")
    _append(spark, part["val"], f"{first}\n")
    _append(spark, f"{out}/x_data/cancer_copy_number.tsv", "SAMPLE_ID_77\nSAMPLE_ID_78\t1\t2\n")
    (Path(out) / "x_data/drug_SMILES.tsv").rename(f"{out}/elsewhere")
    (lists / "name=c_split_0_val").rename(f"{out}/elsewhere_too")
    found = {r.output: r for r in check_folder(spark, out).collect()}
    assert set(found) == set(manifest)
    state = lambda name: (found[name].status, found[name].bad_lines, found[name].first_bad_line, found[name].fault)
    n = lambda name: manifest[name]
    assert state("drug_SMILES") == state("c_split_0_val") == ("missing", None, None, None)
    assert state("a:b_all") == ("bad", 3, 21, "does not exceed the line before")
    assert state("a:b_split_1_test") == ("bad", 1, n("a:b_split_1_test") + 1, "missing from the dataset's list")
    assert state("a:b_split_1_train") == ("bad", 1, 1, "also in another part of the split")
    assert found["a:b_split_1_val"].bad_lines == 1
    assert state("cancer_copy_number") == ("bad", 2, 8, "fewer fields than the header")
    named = {"drug_SMILES", "c_split_0_val", "a:b_all", "a:b_split_1_test", "a:b_split_1_train", "a:b_split_1_val", "cancer_copy_number"}
    assert {found[name].status for name in set(found) - named} == {"ok"}


def test_empty_folder_lacks_every_file(spark, scratch):
    rows = check_folder(spark, f"{scratch}/none").collect()
    assert len(rows) == 6 and {(r.status, r.lines) for r in rows} == {("missing", None)}
