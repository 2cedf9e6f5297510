"""The preparation run: response, split lists and feature files, with a manifest.

Layout under the output folder::

    y_data/response.tsv/                         response table, header, row_id order
    splits/name=<DATASET>_all/                   response rows listed for a dataset
    splits/name=<DATASET>_split_<i>_<part>/      the same per split and part
    x_data/cancer_gene_expression.tsv/           gene header lines, then one line per sample
    x_data/cancer_copy_number.tsv/
    x_data/cancer_discretized_copy_number.tsv/
    x_data/cancer_mutation_count.tsv/
    x_data/drug_SMILES.tsv/
    manifest/                                    (output, rows) of every file written
    report/                                      skipped datasets, omitted files, seeds used

Each output is a folder of ordered part files.  The run first writes its
parameters into the output folder itself; with ``overwrite`` that write
replaces the whole folder, so a rerun never keeps files of an earlier,
possibly stopped run.  Without ``overwrite`` an existing folder fails the run
before anything is written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenprep.constants import COPY_NUMBER_FILL, EXPRESSION_FILL, METRICS, MUTATION_FILL, SPLIT_PARTS, SPLIT_RATIO
from screenprep.functions.columns import copy_number_class
from screenprep.inputs import Inputs
from screenprep.operators.relational import eligible_rows, union_by_name
from screenprep.operators.splits import resolve_seeds, unit_columns
from screenprep.plans import features, response
from screenprep.session import at_once, scratch_path
from screenprep.sinks import storage
from screenprep.sinks.text import write_index_lists, write_matrix, write_tsv
from screenprep.sources.tables import DATASET_TABLES, RunReport, missing_columns, read_dataset_table

RESPONSE_FILE = "y_data/response.tsv"
SPLITS_DIR = "splits"
FEATURE_FILES = {
    "cancer_gene_expression": "x_data/cancer_gene_expression.tsv",
    "cancer_copy_number": "x_data/cancer_copy_number.tsv",
    "cancer_discretized_copy_number": "x_data/cancer_discretized_copy_number.tsv",
    "cancer_mutation_count": "x_data/cancer_mutation_count.tsv",
    "drug_SMILES": "x_data/drug_SMILES.tsv",
}
EXPRESSION_HEADER = ("ensembl_gene_id", "entrez_id", "gene_symbol")
COPY_NUMBER_HEADER = ("entrez_id", "gene_symbol", "ensembl_gene_id")


@dataclass
class RunResult:
    manifest: DataFrame
    report: RunReport
    seeds: list[int] = field(default_factory=list)
    inputs: Inputs | None = None


class _Run:
    def __init__(self, spark, out, overwrite, progress):
        self.spark = spark
        self.out = out.rstrip("/")
        self.mode = "overwrite" if overwrite else "errorifexists"
        self.progress = progress
        self.header_lines: dict[str, int] = {}

    def path(self, rel: str) -> str:
        return f"{self.out}/{rel}"

    def done(self, output: str) -> None:
        if self.progress is not None:
            self.progress(output)


def _start(spark: SparkSession, out: str, overwrite: bool, params: dict) -> None:
    """Claim the output folder: fail if it exists without overwrite, else replace it."""
    if storage.exists(spark, out) and not overwrite:
        raise FileExistsError(f"{out} exists; pass overwrite=True to replace it")
    lines = [f"{k}={v}" for k, v in params.items()]
    info = spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1)
    info.write.mode("overwrite" if overwrite else "errorifexists").text(out)


def _write_response(run: _Run, numbered: DataFrame, metrics: Sequence[str]) -> str:
    out = response.response_output(numbered, metrics)
    cols = [c for c in out.columns if c != "row_id"]
    write_tsv(out, cols, ["row_id"], run.path(RESPONSE_FILE), "overwrite")
    return "response"


def _write_lists(run: _Run, inp: Inputs, keys: DataFrame, numbered: DataFrame, split_type, num_splits, seeds, ratio) -> str:
    # Both the dataset lists and every split list are cut from these rows: computed once.
    lists = response.row_lists(numbered, keys).checkpoint(eager=True)
    parts, _ = response.split_lists(lists, keys, split_type, num_splits, seeds, ratio)
    named = lists.select(F.concat(F.col("dataset"), F.lit("_all")).alias("name"), "row_id").unionByName(
        parts.select(
            F.concat_ws("_", "dataset", F.lit("split"), F.col("split_id").cast("string"), "part").alias("name"),
            "row_id",
        )
    )
    expected = [f"{d}_all" for d in inp.order.eligible] + [
        f"{d}_split_{i}_{p}" for d in inp.order.eligible for i in range(num_splits) for p in SPLIT_PARTS
    ]
    path = run.path(SPLITS_DIR)
    write_index_lists(named, path, "overwrite")
    present = set(storage.partition_values(run.spark, path, "name"))
    missing = [n for n in expected if n not in present]
    if missing:
        blank = run.spark.createDataFrame([], "value string").coalesce(1)
        for name in missing:
            blank.write.mode("overwrite").text(f"{path}/{storage.partition_folder(run.spark, 'name', name)}")
    return "splits"


def _has_rows(df: DataFrame | None, inp: Inputs) -> bool:
    return df is not None and not eligible_rows(df, inp.order).limit(1).isEmpty()


def _write_matrix(run: _Run, name: str, packed: tuple[DataFrame, DataFrame], text, fill, header, order) -> None:
    write_matrix(*packed, text, fill, header, order, run.path(FEATURE_FILES[name]), "overwrite")
    run.header_lines[name] = len(header)


def _write_features(run: _Run, inp: Inputs, report: RunReport) -> None:
    # Small (one row per gene and symbol) and used by all three matrices: computed once.
    gref = features.gene_reference(inp.genes).checkpoint(eager=True)
    order = inp.order

    same = lambda value: value
    merged = ["_rank", "improve_sample_id"]

    # Each step returns the names of the files it wrote and why it left any out.
    def expression():
        if not _has_rows(inp.transcriptomics, inp):
            return [], "no eligible expression rows; cancer_gene_expression not written"
        packed = features.expression_lines(inp.transcriptomics, gref, order)
        _write_matrix(run, "cancer_gene_expression", packed, same, F.lit(EXPRESSION_FILL), EXPRESSION_HEADER, merged)
        return ["cancer_gene_expression"], None

    def copy_number():
        if not _has_rows(inp.copy_number, inp):
            return [], "no eligible copy-number rows; cancer_copy_number and cancer_discretized_copy_number not written"
        samples, genes = features.copy_number_lines(inp.copy_number, gref, order)
        packed = samples.checkpoint(eager=True), genes  # measured cells only, for both files
        fill = F.lit(COPY_NUMBER_FILL)
        _write_matrix(run, "cancer_copy_number", packed, same, fill, COPY_NUMBER_HEADER, merged)
        _write_matrix(run, "cancer_discretized_copy_number", packed, copy_number_class, copy_number_class(fill), COPY_NUMBER_HEADER, merged)
        return ["cancer_copy_number", "cancer_discretized_copy_number"], None

    def mutation_count():
        if not _has_rows(inp.mutations, inp):
            return [], "no eligible mutations; cancer_mutation_count not written"
        packed = features.mutation_lines(inp.mutations, gref, order)
        _write_matrix(run, "cancer_mutation_count", packed, same, F.lit(MUTATION_FILL), COPY_NUMBER_HEADER, ["label"])
        return ["cancer_mutation_count"], None

    def drug_smiles():
        smiles = None if inp.drugs is None else features.smiles_table(inp.drugs, order)
        if smiles is None or smiles.limit(1).isEmpty():
            return [], "no eligible drugs; drug_SMILES not written"
        write_tsv(smiles, ["improve_chem_id", "canSMILES"], ["improve_chem_id", "canSMILES"],
                  run.path(FEATURE_FILES["drug_SMILES"]), "overwrite")
        run.header_lines["drug_SMILES"] = 1
        return ["drug_SMILES"], None

    def tell(found):
        written, omitted = found
        for name in written:
            run.done(name)
        if omitted:
            report.omit(omitted)

    at_once(run.spark, [expression, copy_number, mutation_count, drug_smiles], tell)


def _manifest(run: _Run, with_lists: bool) -> DataFrame:
    """Count the lines each written file holds after its header lines, reading the files back."""
    spark = run.spark
    files = [("response", RESPONSE_FILE, 1)] + [
        (name, rel, run.header_lines[name]) for name, rel in FEATURE_FILES.items() if name in run.header_lines
    ]
    counts = None
    for name, rel, header in files:
        one = spark.read.text(run.path(rel)).agg((F.count(F.lit(1)) - F.lit(header)).alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    rows: list[tuple[str, int]] = [(r["output"], int(r["rows"])) for r in counts.collect()]
    if with_lists:
        path = run.path(SPLITS_DIR)
        names = storage.partition_values(spark, path, "name")
        counts = {
            r["name"]: r["count"]
            for r in spark.read.option("basePath", path).text(path).groupBy("name").count().collect()
        }
        rows += [(n, int(counts.get(n, 0))) for n in names]
    schema = T.StructType([T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())])
    path = run.path("manifest")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _run(
    spark: SparkSession,
    root: str,
    out: str,
    with_lists: bool,
    split_type: str,
    num_splits: int,
    seeds: Sequence[int] | None,
    overwrite: bool,
    progress: Callable[[str], None] | None,
    metrics: Sequence[str] = METRICS,
    ratio: Sequence[int] = SPLIT_RATIO,
    added: Sequence[str] = (),
) -> RunResult:
    report = RunReport()
    response.check_metrics(metrics)
    unit_columns(split_type)
    used = resolve_seeds(num_splits, seeds) if with_lists else []
    if with_lists and seeds is None:
        report.note(f"seeds used: {','.join(map(str, used))}")
    inp = Inputs(spark, root, report, added)
    inp.check()
    if not inp.order.eligible:
        raise ValueError("no experiments: nothing to prepare")
    params = {"run_id": uuid.uuid4().hex, "root": root, "split_type": split_type, "num_splits": num_splits,
              "seeds": ",".join(map(str, used)), "ratio": ":".join(map(str, ratio)), "metrics": ",".join(metrics),
              "added": json.dumps(list(added))}
    _start(spark, out, overwrite, params)
    run = _Run(spark, out, overwrite, progress)
    keys = response.response_keys(inp.experiments, metrics)
    if with_lists:
        keys = keys.checkpoint(eager=True)  # far fewer than experiments rows; the lists and their splits need them as well
    numbered = response.numbered_keys(keys, inp.order, metrics)
    steps = [lambda: _write_response(run, numbered, metrics)]
    if with_lists:
        steps.append(lambda: _write_lists(run, inp, keys, numbered, split_type, num_splits, used, ratio))
    at_once(spark, steps, run.done)
    _write_features(run, inp, report)
    manifest = _manifest(run, with_lists)
    _write_report(run, report, used)
    return RunResult(manifest, report, used, inp)


def _write_report(run: _Run, report: RunReport, seeds: Sequence[int]) -> None:
    """Keep the run's messages with its files: skipped datasets, omitted files, seeds used."""
    lines = [f"skipped\t{m}" for m in report.skipped] + [f"omitted\t{m}" for m in report.omitted]
    lines.append("seeds\t" + ",".join(map(str, seeds)))
    run.spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(
        run.path("report")
    )


def process_all(
    spark: SparkSession,
    root: str,
    out: str,
    split_type: str = "mixed_set",
    num_splits: int = 10,
    seeds: Sequence[int] | None = None,
    overwrite: bool = False,
    progress: Callable[[str], None] | None = None,
    metrics: Sequence[str] = METRICS,
    ratio: Sequence[int] = SPLIT_RATIO,
    added: Sequence[str] = (),
) -> RunResult:
    """Write every output of a preparation run and return its manifest.

    ``progress`` is called with each output's name once it is written.  The
    response file has the columns ``metrics``; ``ratio`` gives the shares of
    train, test and val.  The datasets ``added`` come after all others, in the
    given order.
    """
    return _run(spark, root, out, True, split_type, num_splits, seeds, overwrite, progress, metrics, ratio, added)


def prepare_from_folders(spark: SparkSession, root: str, out: str, **options) -> DataFrame:
    """Run ``process_all`` on one folder per dataset and tell what became of every table.

    ``root`` holds ``dataset_catalog`` and a folder per dataset.  Returns a row
    per catalog dataset and table: ``status`` is 'absent' (no file), 'unused'
    (genes after the first dataset that ships them, tables of a dataset without experiments),
    'skipped' (``missing_columns`` names what it lacks) or 'used'; ``rows``
    counts the rows of a used file.  ``options`` are those of ``process_all``.
    """
    inp = process_all(spark, root, out, **options).inputs
    found, annotated = [], False
    for dataset in inp.catalog_names:
        for kind in DATASET_TABLES:
            table = read_dataset_table(spark, inp.root, dataset, kind)
            missing = [] if table is None else missing_columns(table, kind)
            wanted = not annotated if kind == "genes" else kind == "experiments" or dataset in inp.order.eligible
            status = "absent" if table is None else "unused" if not wanted else "skipped" if missing else "used"
            annotated |= kind == "genes" and table is not None
            found.append((dataset, kind, status, ", ".join(missing) if status == "skipped" else None, table if status == "used" else None))
    # One small aggregate per used file, all in one job.
    rows = [table.agg(F.count("*").alias("rows")).select(F.lit(d).alias("dataset"), F.lit(k).alias("table_name"), "rows") for d, k, _, _, table in found if table is not None]
    states = spark.createDataFrame([f[:4] for f in found], "dataset string, table_name string, status string, missing_columns string")
    return states.join(union_by_name(rows), ["dataset", "table_name"], "left")


def export_features(
    spark: SparkSession, root: str, out: str, overwrite: bool = False, progress: Callable[[str], None] | None = None
) -> RunResult:
    """Write the response and the five feature files (no split lists) and return the manifest."""
    return _run(spark, root, out, False, "mixed_set", 1, None, overwrite, progress)


def process_all_job(spark: SparkSession, root: str) -> DataFrame:
    """A full run with default parameters into a new folder under the shared checkpoint folder."""
    return process_all(spark, root, scratch_path(spark, "run")).manifest


def feature_files_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature-file export into a new folder under the shared checkpoint folder."""
    return export_features(spark, root, scratch_path(spark, "export")).manifest
