"""Preparation from one folder per dataset, and inputs that a run must refuse or survive."""

import pytest

from screenprep import jobs
from screenprep.plans import prepare
from screenprep.sources.tables import MissingColumnsError
from tests import tables as tb


def _folders(spark, scratch, names, **lacking):
    """One folder per dataset with a table of each kind; ``lacking`` names columns left out, by dataset and kind."""
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", list(reversed(tb.catalog(*names))))
    for name in names:
        tables = {
            "experiments": [tb.experiment(name, s, d, m, 0.5) for s in range(1, 6) for d in "AB" for m in ("auc", "dss")],
            "genes": [tb.gene(1, f"Gene of {name}", "E1", 0)],
            "drugs": [tb.drug(name, "A", f"C{name}")],
            "transcriptomics": [tb.omics("transcriptomics", name, 1, 1, 2.0)],
            "copy_number": [tb.omics("copy_number", name, 1, 1, 1.0)],
            "mutations": [tb.mutation(name, 1, 1, "p.A")],
        }
        for kind, rows in tables.items():
            gone = {"dataset", *lacking.get(f"{name}_{kind}", ())}
            if gone != {"dataset", "all"}:
                tb.write_table(spark, root, kind, [{k: v for k, v in r.items() if k not in gone} for r in rows], f"{root}/{name}/{kind}.parquet")
    return root


def test_tables_lacking_columns_are_skipped_and_told(spark, scratch):
    root = _folders(spark, scratch, ("z", "y", "x"), y_drugs=["canSMILES"], y_genes=["gene_symbol"], x_experiments=["all"], z_mutations=["mutation"])
    out = tb.new_root(scratch)
    rows = prepare.prepare_from_folders(spark, root, out, num_splits=1, seeds=[1], metrics=("auc",), ratio=(6, 2, 2)).collect()
    status = {(r.dataset, r.table_name): (r.status, r.missing_columns, r.rows) for r in rows}
    assert len(rows) == 18
    assert status["z", "genes"] == ("used", None, 1) and status["y", "genes"] == ("unused", None, None)
    assert status["y", "drugs"] == ("skipped", "canSMILES", None) and status["z", "mutations"] == ("skipped", "mutation", None)
    assert status["x", "experiments"] == ("absent", None, None) and status["x", "drugs"] == ("unused", None, None)
    assert status["z", "experiments"] == ("used", None, 20)
    lines = [r.value for r in spark.read.text(f"{out}/y_data/response.tsv").collect()]
    assert "dataset\timprove_sample_id\timprove_chem_id\ttime\tstudy\tauc" in lines and len(lines) == 21
    assert any("Gene of z" in r.value for r in spark.read.text(f"{out}/x_data/cancer_gene_expression.tsv").collect())
    sizes = {r.output: r.rows for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert (sizes["z_split_0_train"], sizes["z_split_0_test"], sizes["z_split_0_val"]) == (12, 4, 4)  # half of them the other dataset's, which share all keys


def test_genes_of_the_first_dataset_need_their_columns(spark, scratch):
    root = _folders(spark, scratch, ("z", "y"), z_genes=["gene_symbol"])
    with pytest.raises(MissingColumnsError, match="gene_symbol"):
        prepare.process_all(spark, root, tb.new_root(scratch), num_splits=1)


def test_dataset_names_may_hold_any_character(spark, scratch):
    name = "a:b%3A=c"
    root, out = tb.new_root(scratch), tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog(name))
    tb.write_table(spark, root, "experiments", [tb.experiment(name, 1, "A"), tb.experiment(name, 2, "A")])
    tb.write_table(spark, root, "genes", [tb.gene(1, "G", "E1", 0)])
    rows = {r.output: r.rows for r in prepare.process_all(spark, root, out, num_splits=1, seeds=[1]).manifest.collect()}
    assert rows == {"response": 2, f"{name}_all": 2, f"{name}_split_0_train": 2, f"{name}_split_0_test": 0, f"{name}_split_0_val": 0}


def test_a_null_gene_id_fails(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "genes", [tb.gene(None, "G", "E1", 0), tb.gene(None, "G", "alias", 1, "alias_symbol")])
    with pytest.raises(Exception, match="entrez_id is null"):
        jobs.gene_reference(spark, root).collect()
