"""First-dataset merge of omics cells, gene axes and dense sample-by-gene grids.

Omics tables are long: one row per (dataset, sample, gene).  A sample profiled
by several datasets takes *all* its cells from the dataset of highest
precedence; the others are ignored and never fill its gaps.  Matrices stay long
(one row per sample and gene position) until a sink packs them into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import BROADCAST_ROWS, DatasetOrder, bounded_join, eligible_rows


def winning_cells(omics: DataFrame, value_col: str, order: DatasetOrder) -> DataFrame:
    """Cells of each sample's winning dataset, one per (sample, gene), NULL-valued cells kept.

    The winner is the eligible dataset of highest precedence holding any row for
    the sample.  A cell's value is the mean of its non-null values.  Cells are
    aggregated first (combined map-side, shuffled by the whole cell key, so
    repeated rows of one sample never meet in one task); each sample's winner
    comes from a second small aggregate and is applied by a semi join that is
    broadcast when the sample count allows.  After this a sample holds at
    most one cell per gene.
    """
    rows = eligible_rows(omics, order).select(
        "improve_sample_id", "entrez_id", "dataset", order.rank("dataset").alias("_rank"), value_col
    )
    cells = rows.groupBy("improve_sample_id", "entrez_id", "dataset", "_rank").agg(
        F.avg(value_col).alias(value_col)
    )
    winners = rows.groupBy("improve_sample_id").agg(F.min("_rank").alias("_rank"))
    return bounded_join(cells, winners, ["improve_sample_id", "_rank"], "left_semi")


def merged_cells(omics: DataFrame, value_col: str, order: DatasetOrder) -> DataFrame:
    """Sparse merge result: the winning dataset's measured cells only."""
    return (
        winning_cells(omics, value_col, order)
        .where(F.col(value_col).isNotNull())
        .select("improve_sample_id", "entrez_id", "dataset", value_col)
    )


def gene_axis(gene_ids: DataFrame, gene_ref: DataFrame, unannotated: str | None) -> DataFrame:
    """Matrix columns: each gene id joined to its gene-reference rows, one column per match.

    ``gene_ids`` holds distinct ``entrez_id``; ``gene_ref`` is the gene reference
    with ``source_row``.  Unmatched genes keep one column whose annotation is
    ``unannotated`` (or NULL).  ``gene_pos`` numbers columns by gene id, then by
    source row.  Both inputs are bounded by the gene reference, which does not
    grow with the screening data.
    """
    axis = gene_ids.join(
        gene_ref.select("entrez_id", "ensembl_gene_id", "gene_symbol", "source_row"), "entrez_id", "left"
    )
    if unannotated is not None:
        axis = axis.select(
            "entrez_id",
            F.coalesce("ensembl_gene_id", F.lit(unannotated)).alias("ensembl_gene_id"),
            F.coalesce("gene_symbol", F.lit(unannotated)).alias("gene_symbol"),
            "source_row",
        )
    numbered = dense_row_ids(axis, ["entrez_id", "source_row"], "gene_pos")
    return numbered.select(
        F.col("gene_pos").cast("int").alias("gene_pos"), "entrez_id", "ensembl_gene_id", "gene_symbol"
    )


def dense_grid(
    sample_cells: DataFrame,
    sample_cols: list[str],
    value_col: str,
    axis: DataFrame,
    fill,
    out_col: str | None = None,
) -> DataFrame:
    """One row per sample and gene position: the cell's value, or ``fill`` when unmeasured.

    ``sample_cells`` holds (sample columns..., entrez_id, value) for the samples
    of the matrix; a sample whose cells are all NULL still needs one row.  Each
    sample's cells are gathered into a map (at most one entry per gene), the
    sample is expanded over the gene positions and the map is probed, so the
    grid itself is never shuffled.  Adds ``measured``: whether the value came
    from the data.
    """
    out_col = out_col or value_col
    n_genes = axis.count()
    per_sample = sample_cells.groupBy(*sample_cols).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("entrez_id").isNotNull(), F.struct("entrez_id", value_col)))
        ).alias("_cells")
    )
    if n_genes == 0:
        value_type = sample_cells.schema[value_col].dataType
        return per_sample.limit(0).select(
            *sample_cols,
            F.lit(None).cast("int").alias("gene_pos"),
            F.lit(None).cast("long").alias("entrez_id"),
            F.lit(None).cast("string").alias("ensembl_gene_id"),
            F.lit(None).cast("string").alias("gene_symbol"),
            F.lit(None).cast(value_type).alias(out_col),
            F.lit(None).cast("boolean").alias("measured"),
        )
    expanded = per_sample.select(
        *sample_cols, "_cells", F.explode(F.sequence(F.lit(0), F.lit(n_genes - 1))).alias("gene_pos")
    )
    side = F.broadcast(axis) if n_genes <= BROADCAST_ROWS else axis
    probed = F.try_element_at(F.col("_cells"), F.col("entrez_id"))
    return expanded.join(side, "gene_pos").select(
        *sample_cols,
        F.col("gene_pos").cast("int").alias("gene_pos"),
        "entrez_id",
        "ensembl_gene_id",
        "gene_symbol",
        F.coalesce(probed, F.lit(fill)).alias(out_col),
        probed.isNotNull().alias("measured"),
    )


def packed_samples(sample_cells: DataFrame, sample_cols: list[str], value_col: str, axis: DataFrame) -> DataFrame:
    """One row per sample with its measured ``cells``: (gene_pos, value) structs in column order.

    A gene with several columns gives a cell in each; a sample without any
    measured gene of the axis keeps its row, with an empty array.
    """
    placed = bounded_join(sample_cells, axis.select("entrez_id", "gene_pos"), "entrez_id", "left", small_rows=axis.count())
    cell = F.when(
        F.col("gene_pos").isNotNull() & F.col(value_col).isNotNull(), F.struct("gene_pos", F.col(value_col).alias("value"))
    )
    return placed.groupBy(*sample_cols).agg(F.array_sort(F.collect_list(cell)).alias("cells"))
