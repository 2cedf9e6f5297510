"""Hand-computed cases: each builds a few made-up rows and checks the exact answer."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.errors.exceptions.captured import CapturedException

from screenprep import jobs
from screenprep.plans import response
from screenprep.sources.tables import MissingColumnsError
from tests import tables as tb


def _root(spark, scratch, experiments, names=("a", "b"), **others):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog(*names))
    tb.write_table(spark, root, "experiments", experiments)
    if "genes" not in others:
        others["genes"] = [tb.gene(101, "GeneA", "E1", 0)]
    for kind, rows in others.items():
        tb.write_table(spark, root, kind, rows)
    return root


def test_pivot_averages_listed_metrics_only(spark, scratch):
    root = _root(spark, scratch, [
        tb.experiment("a", 1, "A", "auc", 0.25),
        tb.experiment("a", 1, "A", "auc", 0.75),
        tb.experiment("a", 1, "A", "auc", float("nan")),
        tb.experiment("a", 2, "B", "AUC ", 0.9),
    ])
    rows = jobs.response_table(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.row_id, r.improve_sample_id, r.improve_chem_id, r.auc) == (0, "SAMPLE_ID_1", "A", 0.5)
    assert all(r[m] is None for m in ("fit_auc", "fit_ic50", "fit_r2", "fit_ec50se", "fit_einf", "fit_hs", "aac", "dss"))


def test_row_ids_are_dense_and_follow_dataset_order(spark, scratch):
    exp = [tb.experiment("b", s, "A") for s in range(1, 40)] + [tb.experiment("a", s, "B") for s in range(1, 30)]
    root = _root(spark, scratch, exp)
    rows = jobs.response_table(spark, root).collect()
    ids = sorted(r.row_id for r in rows)
    assert ids == list(range(68))
    last_a = max(r.row_id for r in rows if r.dataset == "a")
    first_b = min(r.row_id for r in rows if r.dataset == "b")
    assert last_a < first_b


def test_shared_key_lists_rows_of_both_datasets(spark, scratch):
    root = _root(spark, scratch, [
        tb.experiment("a", 1, "A", time=None),
        tb.experiment("b", 1, "A", time=None),
    ])
    lists = jobs.dataset_row_lists(spark, root).collect()
    got = sorted((r.dataset, r.row_id) for r in lists)
    assert got == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]
    from screenprep.inputs import Inputs

    inp = Inputs(spark, root)
    numbered = response.numbered_response(inp.experiments, inp.order)
    own = response.row_lists(numbered, inp.experiments, same_dataset=True).collect()
    assert sorted((r.dataset, r.row_id) for r in own) == [("a", 0), ("b", 1)]


@pytest.mark.parametrize("n,expected", [(10, (8, 1, 1)), (25, (20, 3, 2)), (3, (3, 0, 0)), (1, (1, 0, 0))])
def test_split_sizes_hold_over_units(spark, scratch, n, expected):
    root = _root(spark, scratch, [tb.experiment("a", 1, f"D{i}") for i in range(n)])
    sizes = jobs.split_part_sizes(spark, root, "drug_blind", num_splits=2, seeds=[7, 8]).collect()
    for split in (0, 1):
        got = {r.part: r.units for r in sizes if r.split_id == split}
        assert (got["train"], got["test"], got["val"]) == expected


def test_seed_count_must_match(spark, scratch):
    root = _root(spark, scratch, [tb.experiment("a", 1, "A")])
    with pytest.raises(ValueError, match="seeds"):
        jobs.mixed_set_splits(spark, root, num_splits=3, seeds=[1, 2])


def test_first_dataset_wins_whole_sample(spark, scratch):
    root = _root(
        spark, scratch, [tb.experiment("a", 1, "A"), tb.experiment("b", 1, "A")],
        genes=[tb.gene(101, "G101", "E101", 0), tb.gene(102, "G102", "E102", 1)],
        transcriptomics=[
            tb.omics("transcriptomics", "a", 1, 101, 5.0),
            tb.omics("transcriptomics", "b", 1, 101, 9.0),
            tb.omics("transcriptomics", "b", 1, 102, 7.0),
            tb.omics("transcriptomics", "b", 2, 101, 3.0),
        ],
    )
    got = {(r.improve_sample_id, r.entrez_id): r.transcriptomics for r in jobs.expression_matrix(spark, root).collect()}
    assert got == {("SAMPLE_ID_1", 101): 5.0, ("SAMPLE_ID_1", 102): 0.0, ("SAMPLE_ID_2", 101): 3.0, ("SAMPLE_ID_2", 102): 0.0}


def test_keep_first_row_per_gene_and_symbol(spark, scratch):
    genes = [tb.gene(101, "GeneA", "E9", 0), tb.gene(101, "GeneA", "E1", 1), tb.gene(101, "Alt", "E5", 2),
             tb.gene(101, "GeneA", "A1", 3, source="alias_symbol")]
    root = _root(spark, scratch, [tb.experiment("a", 1, "A")], genes=genes,
                 copy_number=[tb.omics("copy_number", "a", 1, 101, 1.5)])
    ref = sorted((r.gene_symbol, r.ensembl_gene_id) for r in jobs.gene_reference(spark, root).collect())
    assert ref == [("Alt", "E5"), ("GeneA", "E9")]
    cols = sorted((r.gene_pos, r.gene_symbol) for r in jobs.copy_number_matrix(spark, root).collect())
    assert cols == [(0, "GeneA"), (1, "Alt")]


def test_unannotated_gene_and_gene_zero(spark, scratch):
    rows = {
        "transcriptomics": [tb.omics("transcriptomics", "a", 1, 999, 2.0), tb.omics("transcriptomics", "a", 1, 0, 1.0),
                            tb.omics("transcriptomics", "a", 1, 101, 4.0)],
        "copy_number": [tb.omics("copy_number", "a", 1, 999, 2.0), tb.omics("copy_number", "a", 1, 0, 1.0)],
        "mutations": [tb.mutation("a", 1, 999, "p.A1B"), tb.mutation("a", 1, 101, "p.C2D")],
    }
    root = _root(spark, scratch, [tb.experiment("a", 1, "A")], **rows)
    expr = {r.entrez_id: (r.ensembl_gene_id, r.gene_symbol) for r in jobs.expression_matrix(spark, root).collect()}
    assert expr == {101: ("E1", "GeneA"), 999: ("0", "0")}
    cn = {r.entrez_id: (r.ensembl_gene_id, r.gene_symbol) for r in jobs.copy_number_matrix(spark, root).collect()}
    assert cn == {0: (None, None), 999: (None, None)}
    muts = {r.entrez_id for r in jobs.mutation_count_matrix(spark, root).collect()}
    assert muts == {101}


def test_bin_edges(spark, scratch):
    values = [-0.1, 0.0, 0.5210507, 0.7311832, 1.214125, 1.422233, 2.0, 2.1, None]
    genes = [tb.gene(100 + i, f"G{i}", f"E{i}", i) for i in range(len(values))]
    cn = [tb.omics("copy_number", "a", 1, 100 + i, v) for i, v in enumerate(values) if v is not None]
    cn.append(tb.omics("copy_number", "a", 2, 100 + len(values) - 1, 1.0))
    cn.append(tb.omics("copy_number", "a", 1, 100 + len(values) - 1, None))
    root = _root(spark, scratch, [tb.experiment("a", 1, "A")], genes=genes, copy_number=cn)
    got = {r.entrez_id: r.copy_number_class for r in jobs.discretized_copy_number_matrix(spark, root).collect()
           if r.improve_sample_id == "SAMPLE_ID_1"}
    assert [got[100 + i] for i in range(len(values))] == [None, -2, -2, -1, 0, 1, 2, None, 0]


def test_mutation_counts_and_label_order(spark, scratch):
    muts = [tb.mutation("a", 1, 101, "m1"), tb.mutation("b", 1, 101, "m1"), tb.mutation("b", 1, 101, "m2"),
            tb.mutation("b", 1, 101, None), tb.mutation("a", 2, 101, None), tb.mutation("a", 10, 101, "m3"),
            tb.mutation("a", 10, None, "m9")]
    root = _root(spark, scratch, [tb.experiment("a", 1, "A"), tb.experiment("b", 1, "A")], mutations=muts,
                 genes=[tb.gene(101, "G101", "E101", 0)])
    long = {(r.entrez_id, r.improve_sample_id): r.mutation_count for r in jobs.mutation_counts_long(spark, root).collect()}
    assert long == {(101, 1): 2, (101, 2): 0, (101, 10): 1}
    matrix = sorted((r.sample_pos, r.improve_sample_id) for r in jobs.mutation_count_matrix(spark, root).collect())
    assert matrix == [(0, "SAMPLE_ID_1"), (1, "SAMPLE_ID_10"), (2, "SAMPLE_ID_2")]


def test_smiles_keeps_every_structure(spark, scratch):
    drugs = [tb.drug("a", "A", "CC"), tb.drug("a", "A", "CC"), tb.drug("b", "A", "CO"), tb.drug("a", "B", None),
             tb.drug("c", "C", "N")]
    root = _root(spark, scratch, [tb.experiment("a", 1, "A"), tb.experiment("b", 1, "A")], names=("a", "b", "c"),
                 drugs=drugs)
    got = sorted((r.improve_chem_id, r.canSMILES) for r in jobs.smiles_table(spark, root).collect())
    assert got == [("A", "CC"), ("A", "CO")]


def test_missing_column_skips_dataset_in_per_dataset_layout(spark, scratch):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a", "b"))
    tb.write_table(spark, root, "experiments", [tb.experiment("a", 1, "A"), tb.experiment("b", 1, "B")])
    tb.write_table(spark, root, "genes", [tb.gene(101, "G", "E", 0)])
    tb.write_table(spark, root, "drugs", [{"improve_drug_id": "A", "canSMILES": "CC"}], path=f"{root}/a/drugs.parquet")
    tb.write_table(spark, root, "drugs", [{"improve_drug_id": "B", "chem_name": "x"}], path=f"{root}/b/drugs.parquet")
    from screenprep.inputs import Inputs

    inp = Inputs(spark, root)
    got = [(r.improve_drug_id, r.dataset) for r in inp.drugs.collect()]
    assert got == [("A", "a")]
    assert any("b" in m and "canSMILES" in m for m in inp.report.skipped)


def test_null_sample_id_fails(spark, scratch):
    root = _root(spark, scratch, [tb.experiment("a", 1, "A"), tb.experiment("a", None, "A")])
    with pytest.raises((CapturedException, PySparkException, Exception), match="improve_sample_id is null"):
        jobs.response_table(spark, root).collect()


def test_empty_experiments_fails(spark, scratch):
    root = _root(spark, scratch, [])
    with pytest.raises(ValueError, match="empty"):
        jobs.response_table(spark, root)


def test_missing_required_experiment_column_is_named(spark, scratch):
    root = tb.new_root(scratch)
    rows = [{k: v for k, v in tb.experiment("a", 1, "A").items() if k not in ("study", "time")}]
    tb.write_table(spark, root, "experiments", rows)
    with pytest.raises(MissingColumnsError, match="study, time"):
        jobs.typed_experiments_scan(spark, root)


def test_nan_becomes_null_in_typed_scan(spark, scratch):
    root = _root(spark, scratch, [tb.experiment("a", 1, "A", value=float("nan"))])
    (row,) = jobs.typed_experiments_scan(spark, root).collect()
    assert row.dose_response_value is None


def test_quarantine_reasons_in_order(spark, scratch):
    root = _root(spark, scratch, [
        tb.experiment("a", None, None, "bad", None),
        tb.experiment("a", 1, None, "auc", 1.0),
        tb.experiment("a", 1, "A", "AUC", 1.0),
        tb.experiment("a", 1, "A", "auc", float("nan")),
        tb.experiment("a", 1, "A", "auc", 1.0),
    ])
    reasons = sorted(r.reason for r in jobs.experiments_quarantine(spark, root).collect())
    assert reasons == ["null_drug", "null_sample", "null_value", "unlisted_metric"]


def test_near_miss_metric_names(spark, scratch):
    root = _root(spark, scratch, [tb.experiment("a", 1, "A", "AUC "), tb.experiment("a", 1, "A", "ic50"),
                                  tb.experiment("a", 1, "A", "auc")])
    got = sorted((r.dose_response_metric, r.rows, r.near_miss) for r in jobs.unlisted_metric_names(spark, root).collect())
    assert got == [("AUC ", 1, "auc"), ("ic50", 1, None)]


def test_correlation_is_null_without_variance(spark, scratch):
    exp = []
    for s in range(1, 5):
        exp += [tb.experiment("a", s, "A", "auc", 0.1 * s), tb.experiment("a", s, "A", "fit_auc", 0.2 * s),
                tb.experiment("a", s, "A", "aac", 0.5)]
    root = _root(spark, scratch, exp)
    got = {r.metric: (r.n, r.pearson) for r in jobs.response_metric_correlation(spark, root).collect()}
    assert got["aac"] == (4, None)
    assert got["fit_auc"][0] == 4 and math.isclose(got["fit_auc"][1], 1.0)
    assert got["fit_ic50"] == (0, None)


def test_response_outliers_flag_values_outside_their_range(spark, scratch):
    root = _root(spark, scratch, [
        tb.experiment("a", 1, "A", "auc", 1.2),
        tb.experiment("a", 1, "A", "fit_r2", -0.5),
        tb.experiment("a", 1, "A", "fit_ic50", -7.0),
        tb.experiment("a", 2, "A", "auc", 0.4),
        tb.experiment("a", 2, "A", "dss", -1.0),
    ])
    got = sorted((r.improve_sample_id, r.metric, r.value) for r in jobs.response_outlier_rows(spark, root).collect())
    assert got == [("SAMPLE_ID_1", "auc", 1.2), ("SAMPLE_ID_2", "dss", -1.0)]


def test_sample_feature_coverage_counts_each_matrix(spark, scratch):
    root = _root(
        spark, scratch, [tb.experiment("a", s, "A") for s in (1, 2, 3)] + [tb.experiment("b", 4, "A")],
        transcriptomics=[tb.omics("transcriptomics", "a", 1, 101, 1.0), tb.omics("transcriptomics", "b", 2, 101, None)],
        copy_number=[tb.omics("copy_number", "a", 1, 101, 1.0)],
        mutations=[tb.mutation("a", 1, 101, "m"), tb.mutation("a", 3, None, "m")],
    )
    got = {r.dataset: tuple(r)[1:] for r in jobs.sample_feature_coverage(spark, root).collect()}
    assert got == {"a": (3, 2, 1, 1, 1), "b": (1, 0, 0, 0, 0)}


def test_run_omits_files_without_input_and_reports_them(spark, scratch):
    from screenprep.plans.prepare import process_all

    root = _root(
        spark, scratch, [tb.experiment("a", s, "A") for s in range(1, 12)],
        transcriptomics=[tb.omics("transcriptomics", "a", 1, 101, 1.0)],
        copy_number=[tb.omics("copy_number", "a", 1, 101, 1.0)],
    )
    result = process_all(spark, root, f"{scratch}/out-omit", num_splits=2, seeds=[1, 2])
    outputs = {r.output for r in result.manifest.collect()}
    assert {"response", "cancer_gene_expression", "cancer_copy_number", "cancer_discretized_copy_number"} <= outputs
    assert "cancer_mutation_count" not in outputs and "drug_SMILES" not in outputs
    assert any("cancer_mutation_count" in m for m in result.report.omitted)
    assert any("drug_SMILES" in m for m in result.report.omitted)
    assert {"a_all", "a_split_0_train", "a_split_0_test", "a_split_0_val", "a_split_1_val"} <= outputs
    report = [r.value for r in spark.read.text(f"{scratch}/out-omit/report").collect()]
    assert "seeds\t1,2" in report
    assert any(line.startswith("omitted\t") and "drug_SMILES" in line for line in report)


def test_run_fails_when_genes_lack_columns(spark, scratch):
    from screenprep.plans.prepare import process_all

    root = _root(spark, scratch, [tb.experiment("a", 1, "A")],
                 genes=[{"entrez_id": 1, "gene_symbol": "G", "other_id": "E"}])
    with pytest.raises(MissingColumnsError, match="other_id_source"):
        process_all(spark, root, f"{scratch}/out-genes", num_splits=1, seeds=[1])


def test_run_writes_empty_files_for_empty_parts(spark, scratch):
    import glob
    import os

    from screenprep.plans.prepare import process_all

    root = _root(spark, scratch, [tb.experiment("a", s, "A") for s in (1, 2, 3)])
    out = f"{scratch}/out-empty"
    result = process_all(spark, root, out, num_splits=1, seeds=[5])
    manifest = {r.output: r.rows for r in result.manifest.collect()}
    assert (manifest["a_split_0_train"], manifest["a_split_0_test"], manifest["a_split_0_val"]) == (3, 0, 0)
    for part in ("test", "val"):
        files = glob.glob(os.path.join(out, "splits", f"name=a_split_0_{part}", "part-*"))
        assert files and all(os.path.getsize(f) == 0 for f in files)


def test_per_dataset_text_files_are_typed_by_name(spark, scratch):
    import os

    from screenprep.inputs import Inputs

    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a", "b"))
    tb.write_table(spark, root, "genes", [tb.gene(101, "G", "E", 0)])
    os.makedirs(f"{root}/a", exist_ok=True)
    os.makedirs(f"{root}/b", exist_ok=True)
    # Made-up screening rows; columns in a different order than declared, ids as text.
    with open(f"{root}/a/experiments.tsv", "w") as f:
        f.write("dose_response_value\tdose_response_metric\timprove_drug_id\timprove_sample_id\ttime\tstudy\n")
        f.write("0.25\tauc\tA\t12.0\t24\ts\n")
        f.write("0.75\tauc\tA\t12\t24\ts\n")
        f.write("\tauc\tB\t3\t\t\n")
    with open(f"{root}/b/experiments.csv", "w") as f:
        f.write("improve_sample_id,improve_drug_id,time,study,dose_response_metric,dose_response_value,extra\n")
        f.write("12,A,24,s,auc,NaN,x\n")
    inp = Inputs(spark, root)
    rows = sorted(inp.experiments.collect(), key=lambda r: (r.dataset, r.improve_drug_id, r.dose_response_value or 0))
    assert [(r.dataset, r.improve_sample_id, r.improve_drug_id, r.time, r.dose_response_value) for r in rows] == [
        ("a", 12, "A", 24, 0.25), ("a", 12, "A", 24, 0.75), ("a", 3, "B", None, None), ("b", 12, "A", 24, None),
    ]
    resp = {(r.dataset, r.improve_chem_id): r.auc for r in jobs.response_table(spark, root).collect()}
    assert resp == {("a", "A"): 0.5, ("a", "B"): None, ("b", "A"): None}


def test_expression_with_only_gene_zero_gives_an_empty_matrix(spark, scratch):
    root = _root(spark, scratch, [tb.experiment("a", 1, "A")],
                 transcriptomics=[tb.omics("transcriptomics", "a", 1, 0, 2.0)])
    df = jobs.expression_matrix(spark, root)
    assert df.columns == ["improve_sample_id", "gene_pos", "entrez_id", "ensembl_gene_id", "gene_symbol", "transcriptomics"]
    assert df.count() == 0


def test_genes_come_from_the_first_dataset_that_ships_them(spark, scratch):
    from screenprep.sources.tables import read_raw

    root = tb.new_root(scratch)
    for name, other_id in (("b", "E1"), ("c", "E2")):
        tb.write_table(spark, root, "genes", [tb.gene(101, "G", other_id, 0)], path=f"{root}/{name}/genes.parquet")
    assert [r.other_id for r in read_raw(spark, root, "genes", ["a", "b", "c"]).collect()] == ["E1"]
