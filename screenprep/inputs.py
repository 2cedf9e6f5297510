"""Typed inputs of one preparation run, read lazily from a storage root."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenprep.operators.relational import DatasetOrder
from screenprep.sources.tables import MissingColumnsError, RunReport, read_typed


class Inputs:
    """The raw tables under ``root`` with declared types, plus the dataset order.

    Tables are read on first use; the dataset order (a handful of names) is
    collected once per run.  The datasets ``added`` come after all others.
    """

    def __init__(self, spark: SparkSession, root: str, report: RunReport | None = None, added: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.report = report or RunReport()
        self.added = added

    def table(self, kind: str) -> DataFrame | None:
        """The typed table, from the long-form file or else from the per-dataset folders."""
        df = read_typed(self.spark, self.root, kind, None, self.report)
        if df is None and kind != "dataset_catalog" and self.catalog_names:
            df = read_typed(self.spark, self.root, kind, self.catalog_names, self.report)
        return df

    @cached_property
    def catalog_names(self) -> list[str]:
        """Dataset names in the catalog's order, needed only for the per-dataset layout."""
        if self.catalog is None:
            return []
        ranked = self.catalog.orderBy(F.col("dataset_ord").asc_nulls_last(), "dataset")
        names = [r[0] for r in ranked.select("dataset").collect()]
        return [n for n in names if n not in self.added] + [n for n in self.added if n in names]

    def check(self) -> None:
        """Open every table, so that an unusable one fails before anything is written.

        Drugs or mutations that lack columns are skipped and reported: their
        files are omitted, the others don't need them.
        """
        self.experiments, self.genes, self.transcriptomics, self.copy_number
        for kind in ("drugs", "mutations"):
            try:
                getattr(self, kind)
            except MissingColumnsError as missing:
                self.report.skip(f"{missing}; skipped for all datasets")
                self.__dict__[kind] = None

    def require(self, kind: str) -> DataFrame:
        df = self.table(kind)
        if df is None:
            raise FileNotFoundError(f"no {kind} table under {self.root}")
        return df

    @cached_property
    def catalog(self) -> DataFrame | None:
        return read_typed(self.spark, self.root, "dataset_catalog")

    @cached_property
    def experiments(self) -> DataFrame:
        df = self.table("experiments")
        if df is None:
            raise ValueError(f"no experiments under {self.root}")
        return df

    @cached_property
    def order(self) -> DatasetOrder:
        return DatasetOrder.from_tables(self.catalog, self.experiments).ending_with(self.added)

    @cached_property
    def genes(self) -> DataFrame:
        return self.require("genes")

    @cached_property
    def drugs(self) -> DataFrame | None:
        return self.table("drugs")

    @cached_property
    def samples(self) -> DataFrame | None:
        return self.table("samples")

    @cached_property
    def transcriptomics(self) -> DataFrame | None:
        return self.table("transcriptomics")

    @cached_property
    def copy_number(self) -> DataFrame | None:
        return self.table("copy_number")

    @cached_property
    def mutations(self) -> DataFrame | None:
        return self.table("mutations")
