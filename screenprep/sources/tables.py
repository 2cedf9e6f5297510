"""Declared schemas and typed scans of the raw input tables.

Two storage layouts are read:

* long form: ``<root>/<kind>.parquet`` holding all datasets, with a ``dataset``
  column (file or folder);
* one folder per dataset: ``<root>/<dataset>/<kind>.parquet`` (or ``.csv`` /
  ``.tsv``, optionally gzipped), where the dataset name is added from the path.

Columns are bound by name, checked against the declared schema and cast; types
are never inferred from the data.  Floating-point NaN becomes SQL NULL at the
scan so that every later aggregate treats it as missing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("screenprep")

S, L, D, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.TimestampType()


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False


# Declared columns per table kind; required ones must be present in the input.
SCHEMAS: dict[str, tuple[Col, ...]] = {
    "dataset_catalog": (
        Col("dataset", S, True),
        Col("dataset_ord", I, True),
        Col("source", S),
        Col("release", S),
        Col("description", S),
    ),
    "experiments": (
        Col("dataset", S, True),
        Col("source", S),
        Col("improve_sample_id", L, True),
        Col("improve_drug_id", S, True),
        Col("study", S, True),
        Col("time", L, True),
        Col("time_unit", S),
        Col("dose_response_metric", S, True),
        Col("dose_response_value", D, True),
        Col("assay_date", TS),
        Col("loaded_at", TS),
    ),
    "genes": (
        Col("entrez_id", L, True),
        Col("gene_symbol", S, True),
        Col("other_id", S, True),
        Col("other_id_source", S, True),
        Col("source_row", L),
    ),
    "drugs": (
        Col("improve_drug_id", S, True),
        Col("dataset", S, True),
        Col("chem_name", S),
        Col("canSMILES", S, True),
        Col("InChIKey", S),
        Col("formula", S),
        Col("weight", D),
    ),
    "samples": (
        Col("improve_sample_id", L, True),
        Col("dataset", S, True),
        Col("other_id", S),
        Col("common_name", S),
        Col("cancer_type", S),
        Col("model_type", S),
        Col("species", S),
    ),
    "transcriptomics": (
        Col("dataset", S, True),
        Col("improve_sample_id", L, True),
        Col("entrez_id", L, True),
        Col("transcriptomics", D, True),
        Col("source", S),
        Col("study", S),
    ),
    "copy_number": (
        Col("dataset", S, True),
        Col("improve_sample_id", L, True),
        Col("entrez_id", L, True),
        Col("copy_number", D, True),
        Col("source", S),
        Col("study", S),
    ),
    "mutations": (
        Col("dataset", S, True),
        Col("improve_sample_id", L, True),
        Col("entrez_id", L, True),
        Col("mutation", S, True),
        Col("variant_classification", S),
        Col("source", S),
        Col("study", S),
    ),
    "dose_wells": (
        Col("dataset", S, True),
        Col("improve_sample_id", L, True),
        Col("improve_drug_id", S, True),
        Col("study", S, True),
        Col("time", L, True),
        Col("dose_um", D, True),
        Col("viability", D, True),
    ),
}


# Tables that every dataset ships in a folder of its own.
DATASET_TABLES = ("experiments", "genes", "drugs", "transcriptomics", "copy_number", "mutations")


class MissingColumnsError(ValueError):
    """A table lacks columns the job needs; the message names them and the table."""

    def __init__(self, context: str, missing: list[str]):
        self.context = context
        self.missing = list(missing)
        super().__init__(f"{context}: missing required columns {', '.join(self.missing)}")


@dataclass
class RunReport:
    """Messages of one run: skipped datasets, omitted files and seeds used."""

    skipped: list[str] = field(default_factory=list)
    omitted: list[str] = field(default_factory=list)
    notes: list[str] = field(default_factory=list)

    def skip(self, message: str) -> None:
        log.warning(message)
        self.skipped.append(message)

    def omit(self, message: str) -> None:
        log.warning(message)
        self.omitted.append(message)

    def note(self, message: str) -> None:
        log.info(message)
        self.notes.append(message)


def missing_columns(df: DataFrame, kind: str, required: list[str] | None = None) -> list[str]:
    present = set(df.columns)
    names = required if required is not None else [c.name for c in SCHEMAS[kind] if c.required]
    return [n for n in names if n not in present]


def check_columns(df: DataFrame, kind: str, required: list[str] | None = None, context: str | None = None) -> None:
    missing = missing_columns(df, kind, required)
    if missing:
        raise MissingColumnsError(context or kind, missing)


def _cast(name: str, source: T.DataType, target: T.DataType) -> Column:
    col = F.col(name)
    if isinstance(target, T.LongType) and isinstance(source, T.StringType):
        # Text ids such as "12" or "12.0": read as a decimal, then truncate.
        col = col.cast("decimal(38,10)").cast("long")
    elif source != target:
        col = col.cast(target)
    if isinstance(target, T.DoubleType):
        col = F.nanvl(col, F.lit(None).cast("double"))
    return col.alias(name)


def typed(df: DataFrame, kind: str, required: list[str] | None = None, context: str | None = None) -> DataFrame:
    """Check required columns, then project the declared columns with declared types.

    Extra input columns are dropped; absent optional columns become NULL.
    """
    check_columns(df, kind, required, context)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in SCHEMAS[kind]:
        if c.name in types:
            cols.append(_cast(c.name, types[c.name], c.dtype))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def _read_any(spark: SparkSession, base: str) -> DataFrame | None:
    """Read ``base`` as parquet, or ``base`` + .csv/.tsv(.gz) as delimited text with a header."""
    for path, fmt in ((f"{base}.parquet", "parquet"), (base, "parquet")):
        try:
            return spark.read.format(fmt).load(path)
        except AnalysisException:
            pass
    for ext, sep in ((".tsv", "\t"), (".tsv.gz", "\t"), (".csv", ","), (".csv.gz", ",")):
        try:
            return (
                spark.read.option("header", True)
                .option("sep", sep)
                .option("inferSchema", False)
                .csv(f"{base}{ext}")
            )
        except AnalysisException:
            pass
    return None


def read_dataset_table(spark: SparkSession, root: str, dataset: str, kind: str) -> DataFrame | None:
    """One table of one dataset's own folder, tagged with the dataset; None when it isn't there."""
    part = _read_any(spark, f"{root}/{dataset}/{kind}")
    return part if part is None or "dataset" in part.columns else part.withColumn("dataset", F.lit(dataset))


def read_raw(
    spark: SparkSession,
    root: str,
    kind: str,
    datasets: list[str] | None = None,
    report: RunReport | None = None,
    required: list[str] | None = None,
) -> DataFrame | None:
    """Read one table kind for all datasets, or None when no dataset ships it.

    In the per-dataset layout a dataset whose file lacks required columns is
    skipped and reported; the others are combined by column name.  Genes are
    those of the first dataset that ships them alone, and columns missing there
    are an error.
    """
    root = root.rstrip("/")
    df = _read_any(spark, f"{root}/{kind}")
    if df is not None:
        return df
    if not datasets:
        return None
    frames = []
    for name in datasets:
        part = read_dataset_table(spark, root, name, kind)
        if part is None:
            continue
        missing = missing_columns(part, kind, required)
        if missing and kind == "genes":
            raise MissingColumnsError(f"{kind} of dataset {name}", missing)
        if missing:
            message = f"{kind} of dataset {name}: missing required columns {', '.join(missing)}; skipped"
            if report is not None:
                report.skip(message)
            else:
                log.warning(message)
            continue
        frames.append(part)
        if kind == "genes":
            break
    if not frames:
        return None
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def read_typed(
    spark: SparkSession,
    root: str,
    kind: str,
    datasets: list[str] | None = None,
    report: RunReport | None = None,
) -> DataFrame | None:
    """Read and type one table kind; genes get ``source_row`` when the input lacks it."""
    raw = read_raw(spark, root, kind, datasets, report)
    if raw is None:
        return None
    if kind == "genes" and "source_row" not in raw.columns:
        raw = raw.withColumn("source_row", F.monotonically_increasing_id())
    return typed(raw, kind)
