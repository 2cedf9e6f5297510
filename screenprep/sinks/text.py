"""Tab-separated and line-list outputs written by Spark in a given line order.

Spark writes a folder of part files per output.  Lines are range-partitioned
on their order and sorted within each partition, so reading the part files in
name order yields the lines in order; no single task holds a whole output.
Missing values are written as empty fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def tsv_line(columns: Sequence[str | Column]) -> Column:
    """One tab-separated line; NULL becomes an empty field (concat_ws alone would drop it)."""
    return F.concat_ws("\t", *[_text(c) for c in columns])


def write_lines(
    lines: DataFrame, order: Sequence[str], path: str, mode: str = "errorifexists", line: str | Column = "value"
) -> None:
    """Write ``line`` of every row as text in ``order``; it is computed after the rows are sorted."""
    line = F.col(line) if isinstance(line, str) else line
    cols = [F.col(c) for c in order]
    (
        lines.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .select(line.alias("value"))
        .write.mode(mode)
        .text(path)
    )


def write_tsv(df: DataFrame, columns: Sequence[str], order: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Header line, then one line per row in ``order``; the order columns are not written unless listed."""
    spark = df.sparkSession
    header = spark.range(1).select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order],
        F.lit(0).alias("_block"),
        F.lit("\t".join(columns)).alias("value"),
    )
    body = df.select(*order, F.lit(1).alias("_block"), tsv_line(columns).alias("value"))
    write_lines(header.unionByName(body), ["_block", *order], path, mode)


def write_index_lists(lists: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One headerless, ascending list of row numbers per ``name``: ``path/name=<name>/part-*``."""
    (
        lists.select("name", "row_id")
        .repartitionByRange("name", "row_id")
        .sortWithinPartitions("name", "row_id")
        .select("name", F.col("row_id").cast("string").alias("value"))
        .write.mode(mode)
        .partitionBy("name")
        .text(path)
    )


def matrix_line(label: str, cells: str, text: Callable[[Column], Column], fill: Column, columns: int) -> Column:
    """A sample's label, then its value in each of ``columns`` gene columns, tab-separated.

    ``cells`` holds the measured (gene_pos, value) structs in column order, at
    most one per position; ``text`` turns a value into what is written.  The
    positions between two measured ones take ``fill``, so the line costs one
    step per measured cell and no dense array is built.
    """
    gap = F.concat(F.lit("\t"), _text(fill))
    before = lambda i: F.coalesce(F.get(cells, i - 1)["gene_pos"], F.lit(-1))
    one = lambda cell, i: F.concat(F.repeat(gap, cell["gene_pos"] - before(i) - 1), F.lit("\t"), _text(text(cell["value"])))
    rest = F.repeat(gap, F.lit(columns - 1) - before(F.size(cells)))
    return F.concat(F.col(label), F.array_join(F.transform(cells, one), ""), rest)


def write_matrix(
    samples: DataFrame,
    genes: DataFrame,
    text: Callable[[Column], Column],
    fill: Column,
    header_order: Sequence[str],
    sample_order: Sequence[str],
    path: str,
    mode: str = "errorifexists",
) -> None:
    """Gene header lines, then one line per sample: its label, then its values in gene order.

    ``samples`` has one row per sample: ``label``, the measured ``cells`` and
    the ``sample_order`` columns; ``genes`` is the gene axis.  Each header line
    starts with the annotation's name.  Rows are brought into order with their
    measured cells only; the lines are made afterwards, just before writing.
    Without gene columns every sample still has its line.
    """
    axis = genes.agg(F.array_sort(F.collect_list(F.struct("gene_pos", *[_text(h).alias(h) for h in header_order]))).alias("_g"))
    rows = samples.select(*dict.fromkeys([*sample_order, "label"]), F.lit(len(header_order)).alias("_block"), "cells")
    for i, h in enumerate(header_order):
        line = F.array_join(F.concat(F.array(F.lit(h)), F.col(f"_g.{h}")), "\t")
        rows = rows.unionByName(axis.select(F.lit(i).alias("_block"), line.alias("header")), allowMissingColumns=True)
    line = matrix_line("label", "cells", text, fill, genes.count())
    write_lines(rows, ["_block", *sample_order], path, mode, F.coalesce("header", line))
