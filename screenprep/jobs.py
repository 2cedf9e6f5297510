"""Job entry points: each takes a session and a storage root and returns a DataFrame.

The root holds the raw tables (see ``screenprep.sources``).  These functions
are what a scheduler or notebook calls; the logic lives in ``screenprep.plans``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenprep.constants import EXPRESSION_FILL, METRICS, SPLIT_RATIO, SPLIT_TYPES
from screenprep.functions.columns import copy_number_class, sample_label
from screenprep.inputs import Inputs
from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import eligible_rows
from screenprep.operators.splits import assign_parts, resolve_seeds, split_cuts, unit_columns, unit_parts
from screenprep.plans import associations, batches, components as directions, curves, estimates, features, learning, model, ranking, releases, reports, response
from screenprep.plans.prepare import EXPRESSION_HEADER
from screenprep.sinks.text import write_index_lists, write_matrix
from screenprep.sources.tables import read_raw


# Experiments loaded from this moment on count as new unless a job is told otherwise.
NEW_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


# Response table and split lists


def response_table(spark: SparkSession, root: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Wide response table: one column per metric, one row per (dataset, experiment key), dense row ids."""
    inp = _inputs(spark, root)
    return response.response_output(response.numbered_response(inp.experiments, inp.order, metrics), metrics)


def dataset_row_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset with experiments, the response rows whose experiment key it reports."""
    inp = _inputs(spark, root)
    numbered = response.numbered_response(inp.experiments, inp.order)
    return response.list_output(response.row_lists(numbered, inp.experiments))


def _splits(spark, root, split_type, num_splits, seeds, ratio, metrics=()):
    """Split lists; the metrics are attached before the rows are repeated for every split."""
    inp = _inputs(spark, root)
    numbered = response.numbered_response(inp.experiments, inp.order, metrics or METRICS)
    lists = response.row_lists(numbered, inp.experiments, values=metrics)
    parts, _ = response.split_lists(lists, inp.experiments, split_type, num_splits, seeds, ratio, metrics)
    return response.split_output(parts, metrics)


def mixed_set_splits(
    spark: SparkSession, root: str, num_splits: int = 10, seeds: Sequence[int] | None = None, ratio: Sequence[int] = SPLIT_RATIO
) -> DataFrame:
    """Repeated 8:1:1 splits over each dataset's (sample, drug) pairs, as response row lists."""
    return _splits(spark, root, "mixed_set", num_splits, seeds, ratio)


def drug_blind_splits(
    spark: SparkSession, root: str, num_splits: int = 10, seeds: Sequence[int] | None = None, ratio: Sequence[int] = SPLIT_RATIO
) -> DataFrame:
    """Repeated 8:1:1 splits in which no drug appears in two parts."""
    return _splits(spark, root, "drug_blind", num_splits, seeds, ratio)


def cancer_blind_splits(
    spark: SparkSession, root: str, num_splits: int = 10, seeds: Sequence[int] | None = None, ratio: Sequence[int] = SPLIT_RATIO
) -> DataFrame:
    """Repeated 8:1:1 splits in which no sample appears in two parts."""
    return _splits(spark, root, "cancer_blind", num_splits, seeds, ratio)


def split_response_tables(
    spark: SparkSession,
    root: str,
    split_type: str = "mixed_set",
    num_splits: int = 10,
    seeds: Sequence[int] | None = None,
    ratio: Sequence[int] = SPLIT_RATIO,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Every split part as a response table: listed rows with their metrics."""
    return _splits(spark, root, split_type, num_splits, seeds, ratio, metrics)


# Feature tables


def gene_reference(spark: SparkSession, root: str) -> DataFrame:
    """Gene annotation: Ensembl rows, first row per gene and symbol."""
    return features.gene_reference(_inputs(spark, root).genes).drop("source_row")


def expression_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense merged expression, long form, gaps 0."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    m = features.expression_matrix(inp.require("transcriptomics"), gref, inp.order)
    return features.matrix_output(m, "transcriptomics")


def copy_number_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense merged copy number, long form, gaps 1."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    m = features.copy_number_matrix(inp.require("copy_number"), gref, inp.order)
    return features.matrix_output(m, "copy_number")


def discretized_copy_number_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The filled copy-number matrix as classes -2..2."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    m = features.copy_number_matrix(inp.require("copy_number"), gref, inp.order)
    return features.discretized_output(m)


def merged_expression_cells(spark: SparkSession, root: str) -> DataFrame:
    """Measured expression cells of each sample's winning dataset."""
    inp = _inputs(spark, root)
    return features.sparse_cells(inp.require("transcriptomics"), "transcriptomics", inp.order)


def batch_adjusted_expression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged expression cells without the level and spread of the dataset that measured them.

    With ``out``, also writes them there as an expression file with the samples
    and genes of the usual one.
    """
    inp = _inputs(spark, root)
    measured = inp.require("transcriptomics")
    cells = batches.batch_adjusted(features.sparse_cells(measured, "transcriptomics", inp.order))
    if out is not None:
        values = cells.select("improve_sample_id", "entrez_id", "dataset", F.col("adjusted").alias("transcriptomics"))
        packed = features.expression_lines(measured, features.gene_reference(inp.genes), inp.order, values)
        write_matrix(*packed, lambda value: value, F.lit(EXPRESSION_FILL), EXPRESSION_HEADER, ["_rank", "improve_sample_id"], out)
    return cells


def expression_components(spark: SparkSession, root: str, components: int = 10, out: str | None = None) -> DataFrame:
    """Every sample's scores along the main directions of variation of the expression matrix.

    With ``out``, also writes the gene columns there with their mean and their
    weight in every component, so that new samples can be scored.
    """
    inp = _inputs(spark, root)
    packed, axis = features.expression_lines(inp.require("transcriptomics"), features.gene_reference(inp.genes), inp.order)
    axis = axis.checkpoint()
    scores, means, weights = directions.principal_components(packed, axis.count(), components)
    if out is not None:
        rows = [(i, float(mean), own.tolist()) for i, (mean, own) in enumerate(zip(means, weights))]
        axis.join(spark.createDataFrame(rows, "gene_pos int, mean double, weights array<double>"), "gene_pos").write.parquet(out)
    return scores.withColumn("improve_sample_id", sample_label("improve_sample_id"))


def merged_copy_number_cells(spark: SparkSession, root: str) -> DataFrame:
    """Measured copy-number cells of each sample's winning dataset, unfilled."""
    inp = _inputs(spark, root)
    return features.sparse_cells(inp.require("copy_number"), "copy_number", inp.order)


def smiles_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drug structures of datasets with experiments."""
    inp = _inputs(spark, root)
    return features.smiles_table(inp.require("drugs"), inp.order)


def mutation_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mutation calls per gene and sample, before filling and annotation."""
    inp = _inputs(spark, root)
    return features.mutation_counts(inp.require("mutations"), inp.order)


def mutation_count_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled mutation counts over annotated genes, samples in label order."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    return features.mutation_output(features.mutation_matrix(inp.require("mutations"), gref, inp.order))


# Reports over the response table


def _wide(spark, root):
    inp = _inputs(spark, root)
    if not inp.order.eligible:
        raise ValueError("experiments is empty")
    return inp, reports.wide_response(inp.experiments)


def metric_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and metric, how many response rows carry a value."""
    _, wide = _wide(spark, root)
    return reports.metric_completeness(wide)


def drug_response_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per drug: rows, samples, datasets and mean responses."""
    _, wide = _wide(spark, root)
    return reports.drug_response_summary(wide)


def exposure_time_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and exposure time: rows, samples, drugs and mean auc."""
    _, wide = _wide(spark, root)
    return reports.exposure_time_summary(wide)


def response_by_cancer_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean auc per normalised cancer type and drug."""
    inp, wide = _wide(spark, root)
    return reports.response_by_cancer_type(wide, inp.require("samples"))


def response_metric_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, Pearson correlation of auc with fit_auc, aac and fit_ic50."""
    _, wide = _wide(spark, root)
    return reports.response_metric_correlation(wide)


def cross_dataset_response_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For dataset pairs sharing experiment keys, how far their auc values differ."""
    inp, wide = _wide(spark, root)
    return reports.cross_dataset_response_agreement(wide, inp.order)


def drug_smiles_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, response drugs with and without a structure, and with several."""
    inp, wide = _wide(spark, root)
    return reports.drug_smiles_coverage(wide, features.smiles_table(inp.require("drugs"), inp.order))


def model_ready_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per response row, which feature tables cover its sample and drug."""
    inp = _inputs(spark, root)
    numbered = response.numbered_response(inp.experiments, inp.order)

    def winners(df):
        if df is None:
            return None
        return eligible_rows(df, inp.order).select("improve_sample_id")

    muts = inp.mutations
    mut_samples = None if muts is None else features.mutation_rows(muts, inp.order).select("improve_sample_id")
    drugs = inp.drugs
    smiles = None if drugs is None else features.smiles_table(drugs, inp.order)
    return reports.model_ready_rows(
        numbered, winners(inp.transcriptomics), winners(inp.copy_number), mut_samples, smiles
    )


# Split reports


def _split_parts(inp, split_type, num_splits, seeds, lists=None):
    if lists is None:
        numbered = response.numbered_response(inp.experiments, inp.order)
        lists = response.row_lists(numbered, inp.experiments)
    units = unit_columns(split_type)
    used = resolve_seeds(num_splits, seeds)
    unit_rows = inp.experiments.select("dataset", *units)
    cuts = split_cuts(unit_rows, units, used)
    parts = assign_parts(lists, cuts, units)
    return parts, unit_parts(unit_rows, cuts, units), cuts


def split_part_sizes(
    spark: SparkSession, root: str, split_type: str = "mixed_set", num_splits: int = 10, seeds: Sequence[int] | None = None
) -> DataFrame:
    """Units and response rows per dataset, split and part, empty parts included."""
    inp = _inputs(spark, root)
    parts, units, cuts = _split_parts(inp, split_type, num_splits, seeds)
    return reports.split_part_sizes(parts, units, cuts)


def split_overlap_check(
    spark: SparkSession, root: str, num_splits: int = 10, seeds: Sequence[int] | None = None
) -> DataFrame:
    """Leakage check of all three split types: entities listed under two or more parts."""
    inp = _inputs(spark, root)
    used = resolve_seeds(num_splits, seeds)
    numbered = response.numbered_response(inp.experiments, inp.order)
    # The three split types cut the same row lists: computed once.
    lists = response.row_lists(numbered, inp.experiments).checkpoint(eager=True)
    frames = []
    for split_type in SPLIT_TYPES:
        parts, _, cuts = _split_parts(inp, split_type, num_splits, used, lists)
        frames.append(reports.split_overlap(parts, split_type, cuts))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _auc_per_split(spark, root, split_type, num_splits, seeds):
    """Split rows with their auc only, computed once for the several passes of a model."""
    rows = split_response_tables(spark, root, split_type, num_splits, seeds)
    return rows.select("dataset", "split_id", "part", "improve_sample_id", "improve_chem_id", "auc").checkpoint()


def drug_mean_baseline_error(
    spark: SparkSession, root: str, split_type: str = "mixed_set", num_splits: int = 10, seeds: Sequence[int] | None = None
) -> DataFrame:
    """Test RMSE per split of predicting auc by the drug's train mean."""
    rows = _auc_per_split(spark, root, split_type, num_splits, seeds)
    return reports.drug_mean_baseline_error(rows)


# Reports over experiments


def typed_experiments_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw experiments with declared types, NaN as NULL."""
    return _inputs(spark, root).experiments.select(*reports.CLEAN_COLUMNS)


def shared_experiment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Experiment keys reported by more than one dataset."""
    inp = _inputs(spark, root)
    return reports.shared_experiment_keys(inp.experiments, inp.order)


def replicate_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Keys and metrics measured more than once in one dataset."""
    return reports.replicate_measurements(_inputs(spark, root).experiments)


def experiments_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Experiments rows that cannot feed the response table, with their reason."""
    return reports.experiments_quarantine(_inputs(spark, root).experiments)


def unlisted_metric_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and metric name outside the nine, with near-miss spellings."""
    return reports.unlisted_metric_names(_inputs(spark, root).experiments)


def study_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and study: rows, keys, samples, drugs and assay date range."""
    return reports.study_summary(_inputs(spark, root).experiments)


def approx_distinct_units(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct samples, drugs, pairs and keys per dataset."""
    return estimates.approx_distinct_units(_inputs(spark, root).experiments)


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 5th, 50th and 95th percentiles per dataset and metric."""
    return estimates.approx_metric_quantiles(_inputs(spark, root).experiments)


def heavy_hitter_drugs(spark: SparkSession, root: str) -> DataFrame:
    """Drugs holding at least one percent of a dataset's experiments rows."""
    return estimates.heavy_hitter_drugs(_inputs(spark, root).experiments)


# Reports over omics and mutations


def typed_omics_scan(spark: SparkSession, root: str) -> DataFrame:
    """Expression and copy number in one long typed table."""
    inp = _inputs(spark, root)
    frames = []
    for kind in ("transcriptomics", "copy_number"):
        df = inp.table(kind)
        if df is None:
            continue
        frames.append(
            df.select(
                F.lit(kind).alias("kind"), "dataset", "improve_sample_id", "entrez_id",
                F.col(kind).alias("value"), "source", "study",
            )
        )
    if not frames:
        raise FileNotFoundError(f"no omics tables under {root}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def typed_mutations_scan(spark: SparkSession, root: str) -> DataFrame:
    """Mutation calls with declared types, the columns the counts need."""
    return _inputs(spark, root).require("mutations").select("dataset", "improve_sample_id", "entrez_id", "mutation")


def sample_dataset_precedence(spark: SparkSession, root: str) -> DataFrame:
    """Per omics kind and sample, the winning dataset and what the others lose."""
    inp = _inputs(spark, root)
    frames = [
        reports.sample_dataset_precedence(df, kind, inp.order)
        for kind, df in (("transcriptomics", inp.transcriptomics), ("copy_number", inp.copy_number))
        if df is not None
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _copy_number_classes(spark, root):
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    return features.copy_number_matrix(inp.require("copy_number"), gref, inp.order).cells.withColumn(
        "copy_number_class", copy_number_class("copy_number")
    )


def copy_number_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, matrix cells in each copy-number class."""
    out = reports.copy_number_class_distribution(_copy_number_classes(spark, root))
    return out.select(sample_label("improve_sample_id").alias("improve_sample_id"), "copy_number_class", "cells")


def copy_number_gene_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Per gene position, the share of samples with deep loss or high gain."""
    return reports.copy_number_gene_recurrence(_copy_number_classes(spark, root))


def expression_gene_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per expression column: samples, measured cells and summary statistics."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    m = features.expression_matrix(inp.require("transcriptomics"), gref, inp.order)
    return reports.expression_gene_summary(m.cells)


def expression_sample_qc(spark: SparkSession, root: str) -> DataFrame:
    """Per expression sample: winning dataset, measured and filled cells, mean."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    m = features.expression_matrix(inp.require("transcriptomics"), gref, inp.order)
    return reports.expression_sample_qc(m.cells)


def copy_number_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Per supplying dataset, merged cells that lose their class or sit on an edge."""
    return reports.copy_number_out_of_range(merged_copy_number_cells(spark, root))


def approx_expression_gene_median(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median merged expression per gene."""
    return estimates.approx_gene_median(merged_expression_cells(spark, root), "transcriptomics")


def unannotated_measured_genes(spark: SparkSession, root: str) -> DataFrame:
    """Measured genes without a gene-reference row, per data kind."""
    inp = _inputs(spark, root)
    tables = {
        k: df
        for k, df in (
            ("transcriptomics", inp.transcriptomics),
            ("copy_number", inp.copy_number),
            ("mutations", inp.mutations),
        )
        if df is not None
    }
    return reports.unannotated_measured_genes(tables, features.gene_reference(inp.genes), inp.order)


def mutation_burden(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: distinct calls, mutated genes and reporting datasets."""
    inp = _inputs(spark, root)
    return reports.mutation_burden(inp.require("mutations"), inp.order)


def gene_mutation_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per gene: mutated samples and distinct calls, with its symbol."""
    inp = _inputs(spark, root)
    return reports.gene_mutation_frequency(inp.require("mutations"), features.gene_reference(inp.genes), inp.order)


def matrix_gene_axis(spark: SparkSession, root: str) -> DataFrame:
    """The gene columns of each feature matrix in order: its header lines."""
    inp = _inputs(spark, root)
    gref = features.gene_reference(inp.genes)
    frames = []
    if inp.transcriptomics is not None:
        axis = features.expression_axis(inp.transcriptomics, gref, inp.order)
        frames.append(axis.select(F.lit("expression").alias("matrix"), "*"))
    if inp.copy_number is not None:
        axis = features.copy_number_axis(inp.copy_number, gref, inp.order)
        frames.append(axis.select(F.lit("copy_number").alias("matrix"), "*"))
        frames.append(axis.select(F.lit("discretized_copy_number").alias("matrix"), "*"))
    if inp.mutations is not None:
        axis = features.mutation_gene_axis(inp.mutations, gref, inp.order)
        frames.append(axis.select(F.lit("mutation_count").alias("matrix"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def matrix_sample_axis(spark: SparkSession, root: str) -> DataFrame:
    """The samples of each feature matrix, their line order and supplying dataset."""
    inp = _inputs(spark, root)
    frames = []
    for kind, names in (("transcriptomics", ["expression"]), ("copy_number", ["copy_number", "discretized_copy_number"])):
        df = inp.table(kind)
        if df is None:
            continue
        winners = reports.sample_dataset_precedence(df, kind, inp.order).select(
            "improve_sample_id", F.col("winner").alias("dataset")
        )
        ranked = winners.withColumn("_rank", inp.order.rank("dataset"))
        numbered = dense_row_ids(ranked, ["_rank", "improve_sample_id"], "sample_pos")
        for name in names:
            frames.append(
                numbered.select(
                    F.lit(name).alias("matrix"),
                    sample_label("improve_sample_id").alias("improve_sample_id"),
                    "dataset",
                    F.col("sample_pos").cast("int").alias("sample_pos"),
                )
            )
    if inp.mutations is not None:
        samples = features.mutation_sample_axis(inp.mutations, inp.order)
        frames.append(
            samples.select(
                F.lit("mutation_count").alias("matrix"),
                sample_label("improve_sample_id").alias("improve_sample_id"),
                F.lit(None).cast("string").alias("dataset"),
                "sample_pos",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reports over the reference tables


def gene_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Genes whose Ensembl rows give several symbols or several Ensembl ids."""
    return reports.gene_id_conflicts(_inputs(spark, root).genes)


def drug_structure_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Drugs listed with more than one structure, eligible or not."""
    return reports.drug_structure_conflicts(_inputs(spark, root).require("drugs"))


def sample_cancer_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose datasets disagree on the normalised cancer type."""
    return reports.sample_cancer_type_conflicts(_inputs(spark, root).require("samples"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose sample, drug or gene id the reference tables do not know."""
    inp = _inputs(spark, root)
    tables = {
        "experiments": inp.experiments,
        "transcriptomics": inp.transcriptomics,
        "copy_number": inp.copy_number,
        "mutations": inp.mutations,
    }
    return reports.orphan_references(tables, inp.samples, inp.drugs, inp.genes)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating another row in every column, per raw table and dataset."""
    inp = _inputs(spark, root)
    raw = {}
    for t in ("experiments", "drugs", "samples", "transcriptomics", "copy_number", "mutations"):
        raw[t] = read_raw(spark, root, t)
        if raw[t] is None and inp.catalog_names:
            raw[t] = read_raw(spark, root, t, inp.catalog_names)
    return reports.duplicate_row_report(raw)


def dataset_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, rows of each raw table and whether it is eligible."""
    inp = _inputs(spark, root)
    tables = {t: inp.table(t) for t in reports.INVENTORY_TABLES}
    return reports.dataset_inventory(inp.catalog, tables)


def _model_features(inp):
    """Features of all profiled samples, and the structures of all drugs."""
    expr = None if inp.transcriptomics is None else features.sparse_cells(inp.transcriptomics, "transcriptomics", inp.order)
    cn = None if inp.copy_number is None else features.sparse_cells(inp.copy_number, "copy_number", inp.order)
    muts = None if inp.mutations is None else features.mutation_counts(inp.mutations, inp.order).where("mutation_count > 0")
    return model.sample_features(expr, cn, muts), None if inp.drugs is None else features.smiles_table(inp.drugs, inp.order)


def response_model_per_split(
    spark: SparkSession, root: str, split_type: str = "mixed_set", num_splits: int = 10, seeds: Sequence[int] | None = None
) -> DataFrame:
    """Model of auc per split from drug and sample features; test and val scores."""
    rows = _auc_per_split(spark, root, split_type, num_splits, seeds)
    return model.response_model_per_split(rows, *_model_features(_inputs(spark, root)))


def cross_dataset_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """A response model per dataset, scored on every other dataset."""
    inp, wide = _wide(spark, root)
    return model.cross_dataset_scores(wide, *_model_features(inp))


def sample_feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, how many response samples each feature matrix covers."""
    inp, wide = _wide(spark, root)

    def axis(df):
        return None if df is None else eligible_rows(df, inp.order).select("improve_sample_id")

    muts = None if inp.mutations is None else features.mutation_rows(inp.mutations, inp.order)
    return reports.sample_feature_coverage(wide, axis(inp.transcriptomics), axis(inp.copy_number), muts)


def response_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Response values outside their metric's valid range, with the range."""
    inp = _inputs(spark, root)
    return reports.response_outliers(response.numbered_response(inp.experiments, inp.order))


# Dose-response curves


def dose_curve_refit(spark: SparkSession, root: str) -> DataFrame:
    """Dose-response curve of every experiment, fitted anew to its wells."""
    return curves.refitted_curves(_inputs(spark, root).require("dose_wells")).drop("low_um", "high_um")


def shipped_fit_check(spark: SparkSession, root: str) -> DataFrame:
    """Shipped fit values beside those of the refitted curves, experiment by experiment."""
    inp, wide = _wide(spark, root)
    return curves.fit_differences(wide, curves.refitted_curves(inp.require("dose_wells")))


def common_dose_range_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under every refitted curve over the doses that all datasets tested for its drug."""
    refitted = curves.refitted_curves(_inputs(spark, root).require("dose_wells")).checkpoint()
    return curves.common_range_curves(refitted)


# Associations with drug response


def _responses(spark, root, metric):
    inp, wide = _wide(spark, root)
    return inp, associations.sample_responses(wide, metric).checkpoint()


def expression_response_association(spark: SparkSession, root: str, metric: str = "auc", min_samples: int = 5) -> DataFrame:
    """Correlation of every gene's expression with the response to every drug."""
    inp, responses = _responses(spark, root, metric)
    cells = features.sparse_cells(inp.require("transcriptomics"), "transcriptomics", inp.order)
    return associations.expression_response_association(responses, cells, min_samples)


def mutation_response_association(spark: SparkSession, root: str, metric: str = "auc", min_samples: int = 3) -> DataFrame:
    """Response of mutated samples against that of the others, per drug and gene."""
    inp, responses = _responses(spark, root, metric)
    counts = features.mutation_counts(inp.require("mutations"), inp.order).checkpoint()
    return associations.mutation_response_association(responses, counts, min_samples)


def drug_response_similarity(spark: SparkSession, root: str, metric: str = "auc", min_samples: int = 5) -> DataFrame:
    """Correlation of the responses to every two drugs over the samples tested with both."""
    _, responses = _responses(spark, root, metric)
    return associations.drug_response_similarity(responses, min_samples)


def _known_pairs(spark, root):
    """All response rows, and the mean auc of every sample and drug that has one."""
    _, wide = _wide(spark, root)
    wide = wide.select("improve_sample_id", "improve_drug_id", "auc").where("improve_drug_id IS NOT NULL").checkpoint()
    return wide, associations.sample_responses(wide, "auc").checkpoint()


def untested_drug_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every sample the ``k`` untested drugs with the strongest expected effect, which is the lowest auc.

    Logs the prediction's error on held-out pairs, which ``drug_ranking_errors`` returns.
    """
    wide, pairs = _known_pairs(spark, root)
    ranking.log_errors(pairs)
    found = ranking.untested_drugs(pairs, wide, k)
    return found.select(
        sample_label("improve_sample_id").alias("improve_sample_id"), "rank",
        F.col("improve_drug_id").alias("improve_chem_id"), F.col("predicted").alias("predicted_auc"),
    )


def drug_ranking_errors(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Errors of the ranking's prediction, and of the mean, on a random tenth of the pairs kept out of learning."""
    return ranking.held_out_errors(_known_pairs(spark, root)[1], seed)


# New data: changed values, extended splits


def response_release_diff(
    spark: SparkSession, root: str, old_cutoff: dt.datetime = NEW_FROM, new_cutoff: dt.datetime | None = None
) -> DataFrame:
    """Response values that were added or changed between two loading dates."""
    return releases.release_differences(_inputs(spark, root).experiments, old_cutoff, new_cutoff)


def extend_splits(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = NEW_FROM,
    split_type: str = "mixed_set",
    num_splits: int = 10,
    seeds: Sequence[int] | None = None,
    ratio: Sequence[int] = SPLIT_RATIO,
    out: str | None = None,
) -> DataFrame:
    """Parts of all units where those loaded before ``cutoff`` keep theirs.

    With ``out``, also writes the response rows of every dataset, split and part
    there as ``lists``, and the seeds as ``seeds``.
    """
    inp = _inputs(spark, root)
    used = resolve_seeds(num_splits, seeds)
    parts = releases.extended_splits(inp.experiments, cutoff, split_type, used, ratio)
    if out is not None:
        lists = response.row_lists(response.numbered_response(inp.experiments, inp.order), inp.experiments)
        rows = releases.extended_lists(lists, parts, split_type)
        name = F.concat_ws("_", "dataset", F.lit("split"), F.col("split_id").cast("string"), "part").alias("name")
        write_index_lists(rows.select(name, "row_id"), f"{out}/lists")
        _write_seeds(spark, used, out)
    return parts


def _write_seeds(spark, seeds, out):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(seeds)], "split_id int, seed long")
    rows.coalesce(1).write.csv(f"{out}/seeds", header=True)


def learning_curve_splits(
    spark: SparkSession,
    root: str,
    subsets: int = 6,
    split_type: str = "mixed_set",
    num_splits: int = 10,
    seeds: Sequence[int] | None = None,
    ratio: Sequence[int] = SPLIT_RATIO,
    out: str | None = None,
) -> DataFrame:
    """Train rows of every split with the smallest of ``subsets`` nested subsets, each half the one before, that holds them.

    With ``out``, also writes every subset's response rows there as ``lists``,
    and the seeds as ``seeds``; seeds that were drawn are logged as well.
    """
    inp = _inputs(spark, root)
    used = resolve_seeds(num_splits, seeds)
    lists = response.row_lists(response.numbered_response(inp.experiments, inp.order), inp.experiments).checkpoint()
    rows = learning.training_subsets(lists, inp.experiments, split_type, used, subsets, ratio)
    if out is not None:
        each = rows.withColumn("subset", F.explode(F.sequence(F.lit(0), F.col("smallest_subset"))))
        name = F.concat_ws("_", "dataset", F.lit("split"), F.col("split_id").cast("string"), F.lit("train"), F.col("subset").cast("string"))
        write_index_lists(each.select(name.alias("name"), "row_id"), f"{out}/lists")
        _write_seeds(spark, used, out)
    return rows.select(
        "dataset", "split_id", "smallest_subset", "source_dataset", "row_id",
        sample_label("improve_sample_id").alias("improve_sample_id"), F.col("improve_drug_id").alias("improve_chem_id"), "time", "study",
    )


def split_seed_report(
    spark: SparkSession,
    root: str,
    split_type: str = "mixed_set",
    num_splits: int = 10,
    seeds: Sequence[int] | None = None,
    ratio: Sequence[int] = SPLIT_RATIO,
) -> DataFrame:
    """Seed and unit counts of every dataset and split, given or drawn."""
    return releases.split_seed_report(_inputs(spark, root).experiments, split_type, resolve_seeds(num_splits, seeds), ratio)
