"""Written outputs: layouts read back, manifest counts, overwrite rules and restart after a stop."""

import glob
import os

import pytest

from screenprep import jobs
from screenprep.plans.prepare import export_features, process_all
from tests.tables import catalog, drug, experiment, gene, mutation, new_root, omics, write_table


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            out += f.read().splitlines()
    return out


def _tree(folder):
    files = {}
    for path in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        rel = os.path.relpath(os.path.dirname(path), folder)
        with open(path, "rb") as f:
            content = f.read()
        if rel == "manifest":
            continue
        files.setdefault(rel, []).extend(content.splitlines())
    return files


SEEDS = [1, 2, 3]


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run") / "out")
    result = process_all(spark, tables, out, num_splits=3, seeds=SEEDS)
    return out, {r.output: r.rows for r in result.manifest.collect()}


def test_response_file_lines_follow_row_ids(spark, tables, run):
    out, manifest = run
    lines = _lines(f"{out}/y_data/response.tsv")
    assert lines[0].split("\t")[:3] == ["dataset", "improve_sample_id", "improve_chem_id"]
    resp = sorted(jobs.response_table(spark, tables).collect(), key=lambda r: r.row_id)
    assert len(lines) - 1 == len(resp) == manifest["response"]
    for line, row in zip(lines[1:], resp):
        fields = line.split("\t")
        assert fields[1] == row.improve_sample_id and fields[2] == row.improve_chem_id
        assert fields[4] == ("" if row.study is None else row.study)


def test_lists_ascend_and_match_queries(spark, tables, run):
    out, manifest = run
    expected = {}
    for r in jobs.dataset_row_lists(spark, tables).collect():
        expected.setdefault(f"{r.dataset}_all", []).append(r.row_id)
    for r in jobs.mixed_set_splits(spark, tables, num_splits=3, seeds=SEEDS).collect():
        expected.setdefault(f"{r.dataset}_split_{r.split_id}_{r.part}", []).append(r.row_id)
    for name, ids in expected.items():
        got = [int(x) for x in _lines(f"{out}/splits/name={name}")]
        assert got == sorted(ids)
        assert manifest[name] == len(ids)


def test_matrix_files_have_gene_headers_and_one_line_per_sample(spark, tables, run):
    out, manifest = run
    lines = _lines(f"{out}/x_data/cancer_gene_expression.tsv")
    assert [l.split("\t")[0] for l in lines[:3]] == ["ensembl_gene_id", "entrez_id", "gene_symbol"]
    matrix = jobs.expression_matrix(spark, tables).collect()
    n_genes = len({r.gene_pos for r in matrix})
    samples = {r.improve_sample_id for r in matrix}
    assert all(len(l.split("\t")) == n_genes + 1 for l in lines)
    assert {l.split("\t")[0] for l in lines[3:]} == samples
    assert manifest["cancer_gene_expression"] == len(samples)
    cells = {(r.improve_sample_id, r.gene_pos): r.transcriptomics for r in matrix}
    for line in lines[3:]:
        label, *values = line.split("\t")
        assert [float(v) for v in values] == [cells[(label, p)] for p in range(n_genes)]
    mut = _lines(f"{out}/x_data/cancer_mutation_count.tsv")
    labels = [l.split("\t")[0] for l in mut[3:]]
    assert labels == sorted(labels)
    disc = _lines(f"{out}/x_data/cancer_discretized_copy_number.tsv")
    assert [l.split("\t")[0] for l in disc[:3]] == ["entrez_id", "gene_symbol", "ensembl_gene_id"]


def test_existing_folder_fails_without_overwrite(spark, tables, run):
    out, _ = run
    before = _tree(out)
    with pytest.raises(FileExistsError):
        process_all(spark, tables, out, num_splits=3, seeds=SEEDS)
    assert _tree(out) == before


def test_rerun_after_stop_equals_uninterrupted_run(spark, tables, run, tmp_path):
    out, manifest = run

    class Stop(RuntimeError):
        pass

    def stop(name):
        if name == "cancer_gene_expression":
            raise Stop(name)

    stopped = str(tmp_path / "stopped")
    process_all(spark, tables, stopped, num_splits=5, seeds=[9, 9, 9, 9, 9], overwrite=True)
    with pytest.raises(Stop):
        process_all(spark, tables, stopped, num_splits=3, seeds=SEEDS, overwrite=True, progress=stop)
    result = process_all(spark, tables, stopped, num_splits=3, seeds=SEEDS, overwrite=True)
    assert {r.output: r.rows for r in result.manifest.collect()} == manifest
    clean, again = _tree(out), _tree(stopped)
    clean.pop(".", None)
    again.pop(".", None)
    assert clean == again


def test_matrix_files_read_back_to_the_long_matrix(spark, tables, run):
    from screenprep.sources.matrix_files import read_matrix

    out, _ = run
    cells, genes = read_matrix(spark, f"{out}/x_data/cancer_copy_number.tsv", ["entrez_id", "gene_symbol", "ensembl_gene_id"])
    got = {(r.improve_sample_id, r.gene_pos): float(r.value) for r in cells.collect()}
    want = {(r.improve_sample_id, r.gene_pos): r.copy_number for r in jobs.copy_number_matrix(spark, tables).collect()}
    assert got == want
    axis = {r.gene_pos: (int(r.entrez_id), r.gene_symbol, r.ensembl_gene_id) for r in genes.collect()}
    want_axis = {r.gene_pos: (r.entrez_id, r.gene_symbol, r.ensembl_gene_id)
                 for r in jobs.matrix_gene_axis(spark, tables).collect() if r.matrix == "copy_number"}
    assert axis == want_axis
    classes, _ = read_matrix(spark, f"{out}/x_data/cancer_discretized_copy_number.tsv", ["entrez_id", "gene_symbol", "ensembl_gene_id"])
    got = {(r.improve_sample_id, r.gene_pos): (None if r.value is None else int(r.value)) for r in classes.collect()}
    want = {(r.improve_sample_id, r.gene_pos): r.copy_number_class
            for r in jobs.discretized_copy_number_matrix(spark, tables).collect()}
    assert got == want


def test_feature_export_writes_response_and_five_feature_files(spark, tables, run, tmp_path):
    _, manifest = run
    result = export_features(spark, tables, str(tmp_path / "export"))
    got = {r.output: r.rows for r in result.manifest.collect()}
    assert got == {k: v for k, v in manifest.items() if "_all" not in k and "_split_" not in k}
    assert len(got) == 6


def _small_root(spark, scratch, genes):
    root = new_root(str(scratch))
    write_table(spark, root, "dataset_catalog", catalog("A"))
    write_table(spark, root, "experiments", [experiment("A", 1, "d")])
    write_table(spark, root, "genes", genes)
    return root


def test_matrix_lines_fill_gaps_and_keep_samples_without_gene_columns(spark, tmp_path):
    root = _small_root(spark, tmp_path, [gene(2, "B", "E2", 0), gene(2, "B2", "E2b", 1), gene(5, None, "E5", 2)])
    cells = [(1, 0, 0.5), (1, 2, 3.0), (2, 7, None), (3, 7, 0.1), (3, 5, 1.3)]
    write_table(spark, root, "copy_number", [omics("copy_number", "A", *c) for c in cells])
    write_table(spark, root, "mutations", [mutation("A", 2, 5, "x"), mutation("A", 10, 5, "y")])
    out = str(tmp_path / "small")
    export_features(spark, root, out)
    assert _lines(f"{out}/x_data/cancer_copy_number.tsv") == [
        "entrez_id\t0\t2\t2\t5\t7",
        "gene_symbol\t\tB\tB2\t\t",
        "ensembl_gene_id\t\tE2\tE2b\tE5\t",
        "SAMPLE_ID_1\t0.5\t3.0\t3.0\t1.0\t1.0",
        "SAMPLE_ID_2\t1.0\t1.0\t1.0\t1.0\t1.0",
        "SAMPLE_ID_3\t1.0\t1.0\t1.0\t1.3\t0.1",
    ]
    classes = _lines(f"{out}/x_data/cancer_discretized_copy_number.tsv")
    assert classes[3:] == ["SAMPLE_ID_1\t-2\t\t\t0\t0", "SAMPLE_ID_2\t0\t0\t0\t0\t0", "SAMPLE_ID_3\t0\t0\t0\t1\t-2"]
    # Gene 5 has no symbol, so the mutation file has no gene column left.
    assert _lines(f"{out}/x_data/cancer_mutation_count.tsv") == [
        "entrez_id", "gene_symbol", "ensembl_gene_id", "SAMPLE_ID_10", "SAMPLE_ID_2",
    ]


def test_tables_lacking_columns_are_reported_or_fail_before_writing(spark, tmp_path):
    root = _small_root(spark, tmp_path, [gene(2, "B", "E2", 0)])
    without = lambda row, name: {k: v for k, v in row.items() if k != name}
    write_table(spark, root, "drugs", [without(drug("A", "d", "C"), "canSMILES")])
    out = str(tmp_path / "lacking")
    result = export_features(spark, root, out)
    assert [r.output for r in result.manifest.collect()] == ["response"]
    assert any("canSMILES" in m for m in result.report.skipped)
    assert any("drug_SMILES" in m for m in result.report.omitted)
    before = _tree(out)
    write_table(spark, root, "copy_number", [without(omics("copy_number", "A", 1, 2, 1.0), "entrez_id")])
    with pytest.raises(ValueError, match="entrez_id"):
        export_features(spark, root, out, overwrite=True)
    assert _tree(out) == before


def test_experiments_are_summed_up_once_for_response_and_lists(spark, tables, tmp_path):
    from screenprep.plans import prepare

    seen = []
    def counted(experiments, metrics):
        seen.append(metrics)
        return response_keys(experiments, metrics)

    response_keys = prepare.response.response_keys
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(prepare.response, "response_keys", counted)
        patched.setattr(prepare.response, "row_lists", lambda numbered, keys, f=prepare.response.row_lists: seen.append("listed" in keys.columns) or f(numbered, keys))
        process_all(spark, tables, str(tmp_path / "once"), num_splits=1, seeds=[1])
    assert seen == [prepare.METRICS, True]
