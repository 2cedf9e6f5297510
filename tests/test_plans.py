"""Physical plans: no Python in the hot path, pruned scans, pushed filters, split joins independent of split count."""

import contextlib
import io
import re

from screenprep import jobs


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


plan = formatted


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_core_jobs_run_without_python_udfs(spark, tables):
    for name in ("response_table", "dataset_row_lists", "expression_matrix", "mutation_count_matrix", "smiles_table"):
        text = formatted(getattr(jobs, name)(spark, tables))
        assert not any(node in text for node in PYTHON_NODES), name


def test_experiments_scan_reads_only_needed_columns(spark, tables):
    text = formatted(jobs.metric_completeness(spark, tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for s in schemas:
        assert "time_unit" not in s and "assay_date" not in s and "loaded_at" not in s


def test_eligible_datasets_are_pushed_into_the_omics_scan(spark, tables):
    text = formatted(jobs.merged_expression_cells(spark, tables))
    assert re.search(r"PushedFilters: \[[^\]]*In\(dataset", text)


def test_split_joins_do_not_grow_with_split_count(spark, tables):
    def joins(n):
        df = jobs.mixed_set_splits(spark, tables, num_splits=n, seeds=list(range(n)))
        return len(re.findall(r"^\(\d+\) \w*Join", plan(df), re.M))

    two = joins(2)
    assert two > 0
    assert two == joins(10)
