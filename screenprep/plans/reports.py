"""Quality and summary reports over the raw tables and the prepared outputs.

Each report is one or two aggregations; groups are keyed so that partial
aggregation combines rows map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.constants import COPY_NUMBER_EDGES, EXPERIMENT_KEY, METRICS, SPLIT_PARTS
from screenprep.functions.columns import normalised_text, sample_label
from screenprep.operators.relational import DatasetOrder, bounded_join, eligible_rows


def wide_response(experiments: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """The response rows without numbering: (dataset, key..., metrics), for reports that need no row ids."""
    metric = F.col("dose_response_metric")
    value = F.col("dose_response_value")
    return (
        experiments.groupBy("dataset", *EXPERIMENT_KEY)
        .agg(
            F.max(metric.isin(list(metrics)).cast("int")).alias("_listed"),
            *[F.avg(F.when(metric == F.lit(m), value)).alias(m) for m in metrics],
        )
        .where(F.col("_listed") == 1)
        .drop("_listed")
    )


# Response reports


def metric_completeness(wide: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    counts = wide.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("response_rows"), *[F.count(m).alias(m) for m in metrics]
    )
    long = counts.unpivot(["dataset", "response_rows"], list(metrics), "metric", "filled_rows")
    return long.select(
        "dataset",
        "metric",
        "response_rows",
        F.col("filled_rows").cast("long").alias("filled_rows"),
        (F.col("filled_rows") / F.col("response_rows")).alias("filled_fraction"),
    )


def drug_response_summary(wide: DataFrame) -> DataFrame:
    return wide.groupBy(F.col("improve_drug_id").alias("improve_chem_id")).agg(
        F.count(F.lit(1)).alias("response_rows"),
        F.count_distinct("improve_sample_id").alias("samples"),
        F.count_distinct("dataset").alias("datasets"),
        F.avg("auc").alias("mean_auc"),
        F.avg("fit_auc").alias("mean_fit_auc"),
        F.avg("fit_ic50").alias("mean_fit_ic50"),
    )


def exposure_time_summary(wide: DataFrame) -> DataFrame:
    return wide.groupBy("dataset", "time").agg(
        F.count(F.lit(1)).alias("response_rows"),
        F.count_distinct("improve_sample_id").alias("samples"),
        F.count_distinct("improve_drug_id").alias("drugs"),
        F.avg("auc").alias("mean_auc"),
    )


def response_by_cancer_type(wide: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean response per normalised cancer type and drug; rows without a type form one group."""
    types = samples.select(
        "dataset", "improve_sample_id", normalised_text("cancer_type").alias("cancer_type")
    ).distinct()
    # One row per (dataset, sample): broadcast when its counted size allows, so a hot sample
    # on the response side never concentrates in one shuffle partition.
    joined = bounded_join(wide, types, ["dataset", "improve_sample_id"], "left")
    return joined.groupBy("cancer_type", F.col("improve_drug_id").alias("improve_chem_id")).agg(
        F.count(F.lit(1)).alias("response_rows"),
        F.count_distinct("improve_sample_id").alias("samples"),
        F.avg("auc").alias("mean_auc"),
    )


def response_metric_correlation(wide: DataFrame, metrics: Sequence[str] = ("fit_auc", "aac", "fit_ic50")) -> DataFrame:
    aggs = []
    for m in metrics:
        both = F.col("auc").isNotNull() & F.col(m).isNotNull()
        a, b = F.when(both, F.col("auc")), F.when(both, F.col(m))
        aggs += [
            F.count(a).alias(f"{m}__n"),
            F.covar_pop(a, b).alias(f"{m}__c"),
            F.var_pop(a).alias(f"{m}__va"),
            F.var_pop(b).alias(f"{m}__vb"),
        ]
    per = wide.groupBy("dataset").agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"{m}__n").alias("n"),
            F.when(
                (F.col(f"{m}__n") >= 2) & (F.col(f"{m}__va") > 0) & (F.col(f"{m}__vb") > 0),
                F.try_divide(F.col(f"{m}__c"), F.sqrt(F.col(f"{m}__va") * F.col(f"{m}__vb"))),
            ).alias("pearson"),
        )
        for m in metrics
    ]
    return per.select("dataset", F.explode(F.array(*rows)).alias("_m")).select("dataset", "_m.*")


def cross_dataset_response_agreement(wide: DataFrame, order: DatasetOrder) -> DataFrame:
    """Pairs of datasets sharing experiment keys and how far their auc values differ."""
    a = wide.select(
        F.col("dataset").alias("dataset_a"), order.rank("dataset").alias("_ra"),
        *[F.col(k).alias(f"a_{k}") for k in EXPERIMENT_KEY], F.col("auc").alias("auc_a"),
    )
    b = wide.select(
        F.col("dataset").alias("dataset_b"), order.rank("dataset").alias("_rb"),
        *[F.col(k).alias(f"b_{k}") for k in EXPERIMENT_KEY], F.col("auc").alias("auc_b"),
    )
    cond = None
    for k in EXPERIMENT_KEY:
        part = a[f"a_{k}"].eqNullSafe(b[f"b_{k}"])
        cond = part if cond is None else cond & part
    pairs = a.join(b, cond & (a["_ra"] < b["_rb"]), "inner")
    both = F.col("auc_a").isNotNull() & F.col("auc_b").isNotNull()
    return pairs.groupBy("dataset_a", "dataset_b").agg(
        F.count(F.lit(1)).alias("shared_keys"),
        F.count(F.when(both, F.lit(1))).alias("auc_pairs"),
        F.avg(F.when(both, F.abs(F.col("auc_a") - F.col("auc_b")))).alias("mean_abs_auc_diff"),
    )


def model_ready_rows(
    numbered: DataFrame,
    expression_samples: DataFrame | None,
    copy_number_samples: DataFrame | None,
    mutation_samples: DataFrame | None,
    smiles: DataFrame | None,
) -> DataFrame:
    """Per response row, which feature tables cover its sample and drug."""
    out = numbered.select("row_id", "dataset", *EXPERIMENT_KEY)

    def flag(df, ids, key, name):
        if ids is None:
            return df.withColumn(name, F.lit(False))
        marks = ids.select(F.col(key).alias(key)).distinct().withColumn(name, F.lit(True))
        return bounded_join(df, marks, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))

    out = flag(out, expression_samples, "improve_sample_id", "has_expression")
    out = flag(out, copy_number_samples, "improve_sample_id", "has_copy_number")
    out = flag(out, mutation_samples, "improve_sample_id", "has_mutations")
    chem = None if smiles is None else smiles.select(F.col("improve_chem_id").alias("improve_drug_id"))
    out = flag(out, chem, "improve_drug_id", "has_smiles")
    return out.select(
        "row_id",
        "dataset",
        sample_label("improve_sample_id").alias("improve_sample_id"),
        F.col("improve_drug_id").alias("improve_chem_id"),
        "time",
        "study",
        "has_expression",
        "has_copy_number",
        "has_mutations",
        "has_smiles",
        (F.col("has_expression") & F.col("has_copy_number") & F.col("has_mutations") & F.col("has_smiles")).alias(
            "ready"
        ),
    )


def drug_smiles_coverage(wide: DataFrame, smiles: DataFrame) -> DataFrame:
    per_drug = smiles.groupBy(F.col("improve_chem_id").alias("improve_drug_id")).agg(
        F.count(F.lit(1)).alias("_smiles")
    )
    drugs = wide.select("dataset", "improve_drug_id").distinct()
    joined = bounded_join(drugs, per_drug, "improve_drug_id", "left")
    return joined.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("drugs"),
        F.count(F.when(F.col("_smiles") >= 1, F.lit(1))).alias("with_smiles"),
        F.count(F.when(F.col("_smiles").isNull(), F.lit(1))).alias("without_smiles"),
        F.count(F.when(F.col("_smiles") >= 2, F.lit(1))).alias("multi_smiles"),
    )


# Split reports


def split_part_sizes(parts: DataFrame, unit_parts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Units and listed rows per (dataset, split, part), empty parts included."""
    grid = cuts.select(
        "dataset", F.col("split_id").cast("int").alias("split_id"),
        F.explode(F.array(*[F.lit(p) for p in SPLIT_PARTS])).alias("part"),
    )
    units = unit_parts.groupBy("dataset", "split_id", "part").agg(F.count(F.lit(1)).alias("units"))
    rows = parts.groupBy("dataset", "split_id", "part").agg(F.count(F.lit(1)).alias("response_rows"))
    out = grid.join(units, ["dataset", "split_id", "part"], "left").join(rows, ["dataset", "split_id", "part"], "left")
    return out.select(
        "dataset",
        "split_id",
        "part",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("response_rows", F.lit(0)).cast("long").alias("response_rows"),
    )


def split_overlap(parts: DataFrame, split_type: str, cuts: DataFrame) -> DataFrame:
    """Per (dataset, split): drugs, samples, pairs and rows listed under two or more parts."""
    base = ["dataset", "split_id"]

    def leaked(cols, name):
        per = parts.groupBy(*base, *cols).agg(F.count_distinct("part").alias("_parts"))
        return per.where(F.col("_parts") > 1).groupBy(*base).agg(F.count(F.lit(1)).alias(name))

    grid = cuts.select("dataset", F.col("split_id").cast("int").alias("split_id"))
    out = grid
    for cols, name in (
        (["improve_drug_id"], "drugs_in_two_parts"),
        (["improve_sample_id"], "samples_in_two_parts"),
        (["improve_sample_id", "improve_drug_id"], "pairs_in_two_parts"),
        (["row_id"], "rows_in_two_parts"),
    ):
        out = out.join(leaked(cols, name), base, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out.select(F.lit(split_type).alias("split_type"), *out.columns)


def drug_mean_baseline_error(split_rows: DataFrame) -> DataFrame:
    """RMSE on test rows of predicting auc by the train mean of the same drug, else of all train rows."""
    base = ["dataset", "split_id"]
    train = split_rows.where((F.col("part") == "train") & F.col("auc").isNotNull())
    by_drug = train.groupBy(*base, "improve_chem_id").agg(F.avg("auc").alias("_drug_mean"))
    overall = train.groupBy(*base).agg(F.avg("auc").alias("_all_mean"))
    grid = split_rows.select(*base).distinct()
    test = split_rows.where((F.col("part") == "test") & F.col("auc").isNotNull()).select(*base, "improve_chem_id", "auc")
    # One row per (dataset, split, drug): bounded by the drug list, which does not grow with the data.
    scored = bounded_join(test, by_drug, [*base, "improve_chem_id"], "left").join(F.broadcast(overall), base, "left")
    pred = F.coalesce(F.col("_drug_mean"), F.col("_all_mean"))
    per = scored.groupBy(*base).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.col("_drug_mean")).alias("covered_rows"),
        F.avg(F.pow(F.col("auc") - pred, 2)).alias("_mse"),
        F.max(F.col("_all_mean").isNotNull().cast("int")).alias("_has_train"),
    )
    out = grid.join(per, base, "left")
    return out.select(
        *base,
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce("covered_rows", F.lit(0)).cast("long").alias("covered_rows"),
        F.when((F.col("test_rows") > 0) & (F.col("_has_train") == 1), F.sqrt("_mse")).alias("rmse"),
    )


# Experiments reports


def shared_experiment_keys(experiments: DataFrame, order: DatasetOrder) -> DataFrame:
    """Experiment keys reported by two or more datasets, datasets listed in precedence order."""
    # One set per key, holding at most one entry per dataset; it combines map-side.
    grouped = experiments.groupBy(*EXPERIMENT_KEY).agg(
        F.array_sort(F.collect_set(F.struct(order.rank("dataset").alias("r"), F.col("dataset").alias("d")))).alias("_ds")
    )
    return grouped.where(F.size("_ds") >= 2).select(
        *EXPERIMENT_KEY,
        F.size("_ds").cast("long").alias("dataset_count"),
        F.transform("_ds", lambda s: s["d"]).alias("datasets"),
    )


def replicate_measurements(experiments: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    rows = experiments.where(
        F.col("dose_response_metric").isin(list(metrics)) & F.col("dose_response_value").isNotNull()
    )
    grouped = rows.groupBy("dataset", *EXPERIMENT_KEY, F.col("dose_response_metric").alias("metric")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("dose_response_value").alias("min_value"),
        F.max("dose_response_value").alias("max_value"),
        F.avg("dose_response_value").alias("mean_value"),
    )
    return grouped.where(F.col("n_values") >= 2)


def quarantine_reason(metrics: Sequence[str] = METRICS):
    """The first reason an experiments row cannot feed the response table, or NULL."""
    return (
        F.when(F.col("improve_sample_id").isNull(), F.lit("null_sample"))
        .when(F.col("improve_drug_id").isNull(), F.lit("null_drug"))
        .when(~F.col("dose_response_metric").isin(list(metrics)) | F.col("dose_response_metric").isNull(), F.lit("unlisted_metric"))
        .when(F.col("dose_response_value").isNull(), F.lit("null_value"))
    )


QUARANTINE_COLUMNS = (
    "dataset", "improve_sample_id", "improve_drug_id", "time", "study",
    "dose_response_metric", "dose_response_value", "loaded_at",
)
CLEAN_COLUMNS = (
    "dataset", "improve_sample_id", "improve_drug_id", "time", "study",
    "dose_response_metric", "dose_response_value", "assay_date", "loaded_at",
)


def experiments_quarantine(experiments: DataFrame) -> DataFrame:
    tagged = experiments.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "reason")


def clean_experiments(experiments: DataFrame) -> DataFrame:
    return experiments.where(quarantine_reason().isNull()).select(*CLEAN_COLUMNS)


def unlisted_metric_names(experiments: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    name = F.col("dose_response_metric")
    folded = F.lower(F.trim(name))
    near = F.when(folded.isin(list(metrics)), folded)
    return (
        experiments.where(~name.isin(list(metrics)))
        .groupBy("dataset", "dose_response_metric")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("near_miss", near)
    )


def study_summary(experiments: DataFrame) -> DataFrame:
    return experiments.groupBy("dataset", "study").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("improve_sample_id", "improve_drug_id", "time")).alias("keys"),
        F.count_distinct("improve_sample_id").alias("samples"),
        F.count_distinct("improve_drug_id").alias("drugs"),
        F.min("assay_date").alias("first_assay_date"),
        F.max("assay_date").alias("last_assay_date"),
    )


# Omics reports


def sample_dataset_precedence(omics: DataFrame, kind: str, order: DatasetOrder) -> DataFrame:
    per = eligible_rows(omics, order).groupBy("improve_sample_id", "dataset").agg(F.count(F.lit(1)).alias("_rows"))
    per = per.withColumn("_rank", order.rank("dataset"))
    grouped = per.groupBy("improve_sample_id").agg(
        F.min_by("dataset", "_rank").alias("winner"),
        F.count(F.lit(1)).alias("dataset_count"),
        F.min_by("_rows", "_rank").alias("winner_rows"),
        F.sum("_rows").alias("_all"),
    )
    return grouped.select(
        F.lit(kind).alias("kind"),
        "improve_sample_id",
        "winner",
        "dataset_count",
        "winner_rows",
        (F.col("_all") - F.col("winner_rows")).alias("dropped_rows"),
    )


def copy_number_class_distribution(classes: DataFrame) -> DataFrame:
    return classes.groupBy("improve_sample_id", "copy_number_class").agg(F.count(F.lit(1)).alias("cells"))


def copy_number_gene_recurrence(classes: DataFrame) -> DataFrame:
    grouped = classes.groupBy("gene_pos", "entrez_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("copy_number_class") == -2, F.lit(1))).alias("loss_samples"),
        F.count(F.when(F.col("copy_number_class") == 2, F.lit(1))).alias("gain_samples"),
    )
    return grouped.select(
        "gene_pos",
        "entrez_id",
        "samples",
        "loss_samples",
        "gain_samples",
        (F.col("loss_samples") / F.col("samples")).alias("loss_fraction"),
        (F.col("gain_samples") / F.col("samples")).alias("gain_fraction"),
    )


def expression_gene_summary(grid: DataFrame) -> DataFrame:
    v = F.col("transcriptomics")
    return grid.groupBy("gene_pos", "entrez_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("measured"), F.lit(1))).alias("measured"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stddev_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def expression_sample_qc(grid: DataFrame) -> DataFrame:
    grouped = grid.groupBy("improve_sample_id", "dataset").agg(
        F.count(F.when(F.col("measured"), F.lit(1))).alias("measured"),
        F.count(F.when(~F.col("measured"), F.lit(1))).alias("filled"),
        F.avg(F.when(F.col("measured"), F.col("transcriptomics"))).alias("mean_value"),
    )
    return grouped.select(
        sample_label("improve_sample_id").alias("improve_sample_id"), "dataset", "measured", "filled", "mean_value"
    )


def copy_number_out_of_range(cells: DataFrame) -> DataFrame:
    v = F.col("copy_number")
    return cells.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(v < 0, F.lit(1))).alias("below_zero"),
        F.count(F.when(v > 2, F.lit(1))).alias("above_two"),
        F.count(F.when(v.isin(list(COPY_NUMBER_EDGES)), F.lit(1))).alias("on_edge"),
    )


def unannotated_measured_genes(tables: dict[str, DataFrame], gene_ref: DataFrame, order: DatasetOrder) -> DataFrame:
    """Measured genes with no gene-reference row, per data kind."""
    known = gene_ref.select("entrez_id").distinct()
    frames = []
    for kind, df in tables.items():
        rows = eligible_rows(df, order).where(F.col("entrez_id").isNotNull()).select("entrez_id", "improve_sample_id")
        unknown = bounded_join(rows, known, "entrez_id", "left_anti")
        frames.append(
            unknown.groupBy("entrez_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("improve_sample_id").alias("samples"))
            .select(F.lit(kind).alias("kind"), "entrez_id", "rows", "samples")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Mutation reports


def mutation_burden(mutations: DataFrame, order: DatasetOrder) -> DataFrame:
    calls = eligible_rows(mutations, order).where(F.col("entrez_id").isNotNull() & F.col("mutation").isNotNull())
    return calls.groupBy("improve_sample_id").agg(
        F.count_distinct("entrez_id", "mutation").alias("distinct_calls"),
        F.count_distinct("entrez_id").alias("mutated_genes"),
        F.count_distinct("dataset").alias("datasets"),
    )


def gene_mutation_frequency(mutations: DataFrame, gene_ref: DataFrame, order: DatasetOrder) -> DataFrame:
    calls = eligible_rows(mutations, order).where(F.col("entrez_id").isNotNull() & F.col("mutation").isNotNull())
    per_gene = calls.groupBy("entrez_id").agg(
        F.count_distinct("improve_sample_id").alias("mutated_samples"),
        F.count_distinct("mutation").alias("distinct_calls"),
    )
    symbols = (
        gene_ref.where(F.col("gene_symbol").isNotNull())
        .groupBy("entrez_id")
        .agg(F.min_by("gene_symbol", "source_row").alias("gene_symbol"))
    )
    joined = per_gene.join(symbols, "entrez_id", "left")
    return joined.select("entrez_id", "gene_symbol", "mutated_samples", "distinct_calls")


# Reference-table reports


def gene_id_conflicts(genes: DataFrame) -> DataFrame:
    ensembl = genes.where(F.col("other_id_source") == "ensembl_gene")
    grouped = ensembl.groupBy("entrez_id").agg(
        F.count_distinct("gene_symbol").alias("symbols"),
        F.count_distinct("other_id").alias("ensembl_ids"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where((F.col("symbols") >= 2) | (F.col("ensembl_ids") >= 2))


def drug_structure_conflicts(drugs: DataFrame) -> DataFrame:
    grouped = drugs.groupBy("improve_drug_id").agg(
        F.count_distinct("canSMILES").alias("smiles_count"),
        F.count_distinct("dataset").alias("datasets"),
        F.max(F.length("canSMILES")).alias("max_smiles_length"),
    )
    return grouped.where(F.col("smiles_count") >= 2)


def sample_cancer_type_conflicts(samples: DataFrame) -> DataFrame:
    grouped = samples.groupBy("improve_sample_id").agg(
        F.array_sort(F.collect_set(normalised_text("cancer_type"))).alias("cancer_types"),
        F.count_distinct("dataset").alias("datasets"),
    )
    return grouped.where(F.size("cancer_types") >= 2)


def orphan_references(
    tables: dict[str, DataFrame], samples: DataFrame | None, drugs: DataFrame | None, genes: DataFrame
) -> DataFrame:
    """Rows whose sample, drug or gene id no reference table knows, per raw table and dataset."""
    sample_ids = None if samples is None else samples.select("improve_sample_id").distinct().withColumn("_ks", F.lit(1))
    drug_ids = None if drugs is None else drugs.select("improve_drug_id").distinct().withColumn("_kd", F.lit(1))
    gene_ids = genes.select("entrez_id").distinct().withColumn("_kg", F.lit(1))
    frames = []
    for name, df in tables.items():
        if df is None:
            continue
        cols = ["dataset", "improve_sample_id"]
        has_drug = name == "experiments"
        has_gene = "entrez_id" in df.columns and name != "experiments"
        if has_drug:
            cols.append("improve_drug_id")
        if has_gene:
            cols.append("entrez_id")
        rows = df.select(*cols)
        if sample_ids is not None:
            rows = bounded_join(rows, sample_ids, "improve_sample_id", "left")
        else:
            rows = rows.withColumn("_ks", F.lit(None).cast("int"))
        if has_drug:
            rows = (
                bounded_join(rows, drug_ids, "improve_drug_id", "left")
                if drug_ids is not None
                else rows.withColumn("_kd", F.lit(None).cast("int"))
            )
        if has_gene:
            rows = bounded_join(rows, gene_ids, "entrez_id", "left")
        aggs = [
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_ks").isNull(), F.lit(1))).alias("unknown_sample_rows"),
            (F.count(F.when(F.col("_kd").isNull(), F.lit(1))) if has_drug else F.lit(None).cast("long")).alias(
                "unknown_drug_rows"
            ),
            (
                F.count(F.when(F.col("entrez_id").isNotNull() & F.col("_kg").isNull(), F.lit(1)))
                if has_gene
                else F.lit(None).cast("long")
            ).alias("unknown_gene_rows"),
        ]
        frames.append(rows.groupBy("dataset").agg(*aggs).select(F.lit(name).alias("table"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_row_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that repeat another row in every column, per raw table and dataset.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, so raw
    (untyped) rows are grouped on all their columns.
    """
    frames = []
    for name, df in raw_tables.items():
        if df is None:
            continue
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per = groups.groupBy("dataset").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        frames.append(
            per.select(
                F.lit(name).alias("table"),
                "dataset",
                F.col("rows").cast("long").alias("rows"),
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


INVENTORY_TABLES = ("experiments", "drugs", "transcriptomics", "copy_number", "mutations")
INVENTORY_COLUMNS = {
    "experiments": "experiments_rows",
    "drugs": "drug_rows",
    "transcriptomics": "transcriptomics_rows",
    "copy_number": "copy_number_rows",
    "mutations": "mutation_rows",
}


def dataset_inventory(catalog: DataFrame | None, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row counts of each raw table per dataset, catalogued or not, and eligibility."""
    counts = []
    for name in INVENTORY_TABLES:
        df = tables.get(name)
        if df is None:
            continue
        counts.append(df.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n")).withColumn("_t", F.lit(name)))
    long = counts[0]
    for c in counts[1:]:
        long = long.unionByName(c)
    wide = long.groupBy("dataset").pivot("_t", list(INVENTORY_TABLES)).agg(F.first("_n"))
    names = wide.select("dataset")
    if catalog is not None:
        names = catalog.select("dataset").unionByName(names).distinct()
        ords = catalog.select("dataset", "dataset_ord")
    out = names.join(wide, "dataset", "left")
    if catalog is not None:
        out = out.join(ords, "dataset", "left")
    else:
        out = out.withColumn("dataset_ord", F.lit(None).cast("int"))
    cols = [F.coalesce(F.col(t), F.lit(0)).cast("long").alias(INVENTORY_COLUMNS[t]) for t in INVENTORY_TABLES]
    return out.select("dataset", "dataset_ord", *cols).withColumn("eligible", F.col("experiments_rows") > 0)


def sample_feature_coverage(
    wide: DataFrame,
    expression_samples: DataFrame | None,
    copy_number_samples: DataFrame | None,
    mutation_samples: DataFrame | None,
) -> DataFrame:
    """Per dataset: its response samples and how many of them each feature matrix covers."""
    samples = wide.select("dataset", "improve_sample_id").distinct()
    flags = []
    for name, ids in (
        ("with_expression", expression_samples),
        ("with_copy_number", copy_number_samples),
        ("with_mutations", mutation_samples),
    ):
        if ids is None:
            samples = samples.withColumn(name, F.lit(False))
        else:
            marks = ids.select("improve_sample_id").distinct().withColumn(name, F.lit(True))
            samples = bounded_join(samples, marks, "improve_sample_id", "left").withColumn(
                name, F.coalesce(F.col(name), F.lit(False))
            )
        flags.append(name)
    every = F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2])
    return samples.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("response_samples"),
        *[F.count(F.when(F.col(f), F.lit(1))).alias(f) for f in flags],
        F.count(F.when(every, F.lit(1))).alias("with_all"),
    )


# Valid ranges of fitted metrics: (metric, lowest, highest); NULL means unbounded.
METRIC_RANGES = (
    ("fit_auc", 0.0, 1.0),
    ("auc", 0.0, 1.0),
    ("aac", 0.0, 1.0),
    ("fit_einf", 0.0, None),
    ("fit_r2", None, 1.0),
    ("fit_ec50se", 0.0, None),
    ("dss", 0.0, None),
)


def response_outliers(numbered: DataFrame) -> DataFrame:
    """Response values outside their metric's valid range, one row per row and metric."""
    checks = []
    for metric, low, high in METRIC_RANGES:
        v = F.col(metric)
        bad = F.lit(False)
        if low is not None:
            bad = bad | (v < F.lit(low))
        if high is not None:
            bad = bad | (v > F.lit(high))
        checks.append(
            F.when(v.isNotNull() & bad, F.struct(F.lit(metric).alias("metric"), v.alias("value"),
                                                 F.lit(low).cast("double").alias("lowest"),
                                                 F.lit(high).cast("double").alias("highest")))
        )
    exploded = numbered.select(
        "row_id", "dataset", "improve_sample_id", "improve_drug_id", "time", "study",
        F.explode(F.array(*checks)).alias("_o"),
    ).where(F.col("_o").isNotNull())
    return exploded.select(
        "row_id",
        "dataset",
        sample_label("improve_sample_id").alias("improve_sample_id"),
        F.col("improve_drug_id").alias("improve_chem_id"),
        "time",
        "study",
        "_o.metric",
        "_o.value",
        "_o.lowest",
        "_o.highest",
    )
