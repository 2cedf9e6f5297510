"""Datasets added to a finished run leave row numbers and split parts as they were."""

import pytest

from screenprep.plans.additions import add_datasets
from screenprep.plans.prepare import process_all
from tests import tables as tb


def _root(spark, scratch, names):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("new", "a:b", "c"))  # the new dataset comes first by name and order
    sizes = {"a:b": 5, "c": 4, "new": 6}
    at = {"a:b": 0, "c": 3, "new": 2}
    tb.write_table(spark, root, "experiments", [tb.experiment(d, at[d] + s, f"D{g}") for d in names for s in range(sizes[d]) for g in range(4)])
    tb.write_table(spark, root, "genes", [tb.gene(10, "G", "ENSG10", 0), tb.gene(20, "H", "ENSG20", 1)])
    for kind in ("transcriptomics", "copy_number"):
        tb.write_table(spark, root, kind, [tb.omics(kind, d, at[d] + s, 20 if d == "new" else 10, 1.5) for d in names for s in range(3)])
    tb.write_table(spark, root, "mutations", [tb.mutation("a:b", 1, 10, "p.V1A")])
    tb.write_table(spark, root, "drugs", [tb.drug("a:b", f"D{g}", "C" * (g + 1)) for g in range(4)])
    return root


def _lines(spark, out, rel):
    return [r.value for r in spark.read.text(f"{out}/{rel}").collect()]


def _lists(spark, out):
    rows = spark.read.option("basePath", f"{out}/splits").schema("value string, name string").text(f"{out}/splits").collect()
    found = {}
    for r in rows:
        found.setdefault(r.name, []).append(int(r.value))
    return {name: sorted(values) for name, values in found.items()}


def test_old_rows_and_parts_stay(spark, scratch):
    out = f"{scratch}/out"
    process_all(spark, _root(spark, scratch, ["a:b", "c"]), out, num_splits=2)
    response, lists = _lines(spark, out, "y_data/response.tsv"), _lists(spark, out)
    root = _root(spark, scratch, ["a:b", "c", "new"])
    with pytest.raises(ValueError, match="aren't the datasets"):
        add_datasets(spark, root, out, ["c"])
    found = {r.output: (r.rows_before, r.rows_after, r.changed) for r in add_datasets(spark, root, out, ["new"]).collect()}

    after = _lists(spark, out)
    old = len(response) - 1
    assert _lines(spark, out, "y_data/response.tsv")[: len(response)] == response
    assert {name: [v for v in after[name] if v < old] for name in lists} == lists
    assert found["response"] == (36, 60, True)
    assert found["new_all"][0] is None and found["new_split_1"][0] is None and found["new_all"][2]
    assert found["drug_SMILES"] == (4, 4, False)
    assert found["cancer_mutation_count"] == (1, 1, False)
    assert found["cancer_gene_expression"] == (6, 6, True)  # no new sample, but a gene that only the new dataset measured
    for name in lists:
        if name.endswith("_all"):
            assert found[name] == (len(lists[name]), len(after[name]), lists[name] != after[name])
    assert {n for n in found if "split" in n} == {f"{d}_split_{i}" for d in ("a:b", "c", "new") for i in range(2)}
