"""Feature tables: gene reference, expression, copy number, classes, mutation counts, SMILES.

Matrices are returned long, one row per (sample, gene position); ``gene_pos``
fixes the column order of the packed file and the annotation columns are the
content of its gene header lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.constants import COPY_NUMBER_FILL, ENSEMBL_SOURCE, EXPRESSION_FILL, MUTATION_FILL
from screenprep.functions.columns import checked_not_null, copy_number_class, sample_label
from screenprep.operators.merge import dense_grid, gene_axis, merged_cells, packed_samples, winning_cells
from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import DatasetOrder, bounded_join, eligible_rows, keep_first

GRID_COLUMNS = ("improve_sample_id", "gene_pos", "entrez_id", "ensembl_gene_id", "gene_symbol")


def gene_reference(genes: DataFrame) -> DataFrame:
    """Ensembl rows only; per (entrez_id, gene_symbol) the row of smallest source_row.

    Returns entrez_id, ensembl_gene_id, gene_symbol and the source_row kept.
    A NULL symbol is a group of its own; text is compared exactly.  A NULL gene
    id fails the job.
    """
    ensembl = genes.where(F.col("other_id_source") == F.lit(ENSEMBL_SOURCE)).select(
        checked_not_null("entrez_id", "genes: entrez_id is null").alias("entrez_id"), "gene_symbol", "other_id", "source_row"
    )
    first = keep_first(ensembl, ["entrez_id", "gene_symbol"], "source_row")
    return first.select(
        "entrez_id", F.col("other_id").alias("ensembl_gene_id"), "gene_symbol", "source_row"
    )


@dataclass(frozen=True)
class Matrix:
    """A long matrix and its axes."""

    cells: DataFrame  # one row per sample and gene position
    genes: DataFrame  # gene_pos, entrez_id, ensembl_gene_id, gene_symbol
    samples: DataFrame  # improve_sample_id (numeric), dataset


def _omics_matrix(
    omics: DataFrame,
    value_col: str,
    gene_ref: DataFrame,
    order: DatasetOrder,
    fill: float,
    drop_gene_zero: bool,
    unannotated: str | None,
) -> Matrix:
    cells = winning_cells(omics, value_col, order)
    axis = omics_gene_axis(omics, gene_ref, order, drop_gene_zero, unannotated)
    grid = dense_grid(cells, ["improve_sample_id", "dataset"], value_col, axis, fill)
    samples = cells.select("improve_sample_id", "dataset").distinct()
    return Matrix(grid, axis, samples)


def omics_gene_axis(
    omics: DataFrame, gene_ref: DataFrame, order: DatasetOrder, drop_gene_zero: bool, unannotated: str | None
) -> DataFrame:
    """Gene columns of an omics matrix: every gene id in eligible rows, annotated and numbered."""
    ids = eligible_rows(omics, order).select("entrez_id").distinct()
    if drop_gene_zero:
        ids = ids.where(F.col("entrez_id") != F.lit(0))
    return gene_axis(ids, gene_ref, unannotated)


def expression_axis(transcriptomics: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> DataFrame:
    return omics_gene_axis(transcriptomics, gene_ref, order, True, "0")


def copy_number_axis(copy_number: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> DataFrame:
    return omics_gene_axis(copy_number, gene_ref, order, False, None)


def expression_matrix(transcriptomics: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> Matrix:
    """Merged expression: gene 0 dropped, unannotated genes labelled '0', gaps 0."""
    return _omics_matrix(transcriptomics, "transcriptomics", gene_ref, order, EXPRESSION_FILL, True, "0")


def copy_number_matrix(copy_number: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> Matrix:
    """Merged copy number: gene 0 kept, unannotated genes with NULL annotation, gaps 1."""
    return _omics_matrix(copy_number, "copy_number", gene_ref, order, COPY_NUMBER_FILL, False, None)


def expression_lines(
    transcriptomics: DataFrame, gene_ref: DataFrame, order: DatasetOrder, values: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Merged expression with one row per sample, and its gene axis.

    ``values`` holds merged cells to write in place of the measured ones; samples and genes stay.
    """
    axis = expression_axis(transcriptomics, gene_ref, order)
    if values is not None:
        unmeasured = transcriptomics.withColumn("transcriptomics", F.lit(None).cast("double"))
        transcriptomics = unmeasured.unionByName(values, allowMissingColumns=True)
    return _packed_omics(transcriptomics, "transcriptomics", axis, order), axis


def copy_number_lines(copy_number: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> tuple[DataFrame, DataFrame]:
    """Merged copy number with one row per sample, and its gene axis."""
    axis = copy_number_axis(copy_number, gene_ref, order)
    return _packed_omics(copy_number, "copy_number", axis, order), axis


def mutation_lines(mutations: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> tuple[DataFrame, DataFrame]:
    """Mutation counts with one row per sample, and their gene axis."""
    counts = mutation_counts(mutations, order)
    axis = _mutation_gene_axis(counts, gene_ref)
    packed = packed_samples(counts, ["improve_sample_id"], "mutation_count", axis)
    return packed.withColumn("label", sample_label("improve_sample_id")), axis


def _packed_omics(omics: DataFrame, value_col: str, axis: DataFrame, order: DatasetOrder) -> DataFrame:
    packed = packed_samples(winning_cells(omics, value_col, order), ["improve_sample_id", "dataset"], value_col, axis)
    return packed.select(
        "improve_sample_id", order.rank("dataset").alias("_rank"), sample_label("improve_sample_id").alias("label"), "cells"
    )


def matrix_output(matrix: Matrix, value_col: str) -> DataFrame:
    return matrix.cells.select(
        sample_label("improve_sample_id").alias("improve_sample_id"),
        "gene_pos",
        "entrez_id",
        "ensembl_gene_id",
        "gene_symbol",
        value_col,
    )


def discretized_output(copy_numbers: Matrix) -> DataFrame:
    """The filled copy-number values as classes -2..2 (NULL outside [0, 2])."""
    return copy_numbers.cells.select(
        sample_label("improve_sample_id").alias("improve_sample_id"),
        "gene_pos",
        "entrez_id",
        "ensembl_gene_id",
        "gene_symbol",
        copy_number_class("copy_number").alias("copy_number_class"),
    )


def sparse_cells(omics: DataFrame, value_col: str, order: DatasetOrder) -> DataFrame:
    return merged_cells(omics, value_col, order)


def mutation_rows(mutations: DataFrame, order: DatasetOrder) -> DataFrame:
    """Eligible mutation calls with a gene, origin discarded."""
    return eligible_rows(mutations, order).where(F.col("entrez_id").isNotNull()).select(
        "entrez_id", "improve_sample_id", "mutation"
    )


def mutation_counts(mutations: DataFrame, order: DatasetOrder) -> DataFrame:
    """Distinct non-null mutation texts per (gene, sample); 0 when all calls are NULL."""
    return (
        mutation_rows(mutations, order)
        .groupBy("entrez_id", "improve_sample_id")
        .agg(F.count_distinct("mutation").alias("mutation_count"))
    )


def mutation_matrix(mutations: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> Matrix:
    """Zero-filled counts over annotated genes; every sample with calls keeps a line.

    Gene columns with no symbol (including genes missing from the gene reference)
    are removed before numbering.  Samples are numbered in binary order of
    their label, so SAMPLE_ID_10 precedes SAMPLE_ID_2.
    """
    counts = mutation_counts(mutations, order)
    axis = _mutation_gene_axis(counts, gene_ref)
    samples = _mutation_sample_axis(counts)
    positioned = bounded_join(counts, samples, "improve_sample_id")
    grid = dense_grid(
        positioned, ["improve_sample_id", "sample_pos"], "mutation_count", axis, MUTATION_FILL
    ).withColumn("mutation_count", F.col("mutation_count").cast("long"))
    return Matrix(grid, axis, samples.withColumn("dataset", F.lit(None).cast("string")))


def _mutation_gene_axis(counts: DataFrame, gene_ref: DataFrame) -> DataFrame:
    ids = counts.select("entrez_id").distinct()
    annotated = ids.join(
        gene_ref.select("entrez_id", "ensembl_gene_id", "gene_symbol", "source_row"), "entrez_id", "inner"
    ).where(F.col("gene_symbol").isNotNull())
    return dense_row_ids(annotated, ["entrez_id", "source_row"], "gene_pos").select(
        F.col("gene_pos").cast("int").alias("gene_pos"), "entrez_id", "ensembl_gene_id", "gene_symbol"
    )


def _mutation_sample_axis(counts: DataFrame) -> DataFrame:
    labels = counts.select("improve_sample_id").distinct().withColumn("_label", sample_label("improve_sample_id"))
    return dense_row_ids(labels, ["_label"], "sample_pos").select(
        "improve_sample_id", F.col("sample_pos").cast("int").alias("sample_pos")
    )


def mutation_gene_axis(mutations: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> DataFrame:
    """Gene columns of the mutation-count matrix."""
    return _mutation_gene_axis(mutation_counts(mutations, order), gene_ref)


def mutation_sample_axis(mutations: DataFrame, order: DatasetOrder) -> DataFrame:
    """Samples of the mutation-count matrix with their line positions (label order)."""
    return _mutation_sample_axis(mutation_counts(mutations, order))


def mutation_output(matrix: Matrix) -> DataFrame:
    return matrix.cells.select(
        sample_label("improve_sample_id").alias("improve_sample_id"),
        "sample_pos",
        "gene_pos",
        "entrez_id",
        "ensembl_gene_id",
        "gene_symbol",
        "mutation_count",
    )


def smiles_table(drugs: DataFrame, order: DatasetOrder) -> DataFrame:
    """Distinct (drug, SMILES) of eligible datasets, both present; every SMILES of a drug kept."""
    return (
        eligible_rows(drugs, order)
        .where(F.col("improve_drug_id").isNotNull() & F.col("canSMILES").isNotNull())
        .select(F.col("improve_drug_id").alias("improve_chem_id"), "canSMILES")
        .distinct()
    )
