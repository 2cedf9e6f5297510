"""Small input tables written by tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import types as T

from screenprep.sources.tables import SCHEMAS

ASSAY = dt.datetime(2024, 1, 1, 0, 0, 0)
LOADED = dt.datetime(2024, 1, 2, 0, 0, 0)


def schema_for(kind: str, columns: list[str]) -> T.StructType:
    declared = {c.name: c.dtype for c in SCHEMAS[kind]}
    return T.StructType([T.StructField(c, declared[c], True) for c in columns])


def write_table(spark, root: str, kind: str, rows: list[dict], path: str | None = None) -> None:
    columns = list(rows[0].keys()) if rows else [c.name for c in SCHEMAS[kind]]
    df = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema_for(kind, columns))
    df.write.parquet(path or f"{root}/{kind}.parquet")


def catalog(*names: str) -> list[dict]:
    return [
        {"dataset": n, "dataset_ord": i, "source": n, "release": "v1", "description": "made-up dataset"}
        for i, n in enumerate(names)
    ]


def experiment(dataset, sample, drug, metric="auc", value=0.5, time=24, study="s", loaded=LOADED, assay=ASSAY):
    return {
        "dataset": dataset,
        "source": dataset,
        "improve_sample_id": sample,
        "improve_drug_id": drug,
        "study": study,
        "time": time,
        "time_unit": "hrs",
        "dose_response_metric": metric,
        "dose_response_value": value,
        "assay_date": assay,
        "loaded_at": loaded,
    }


def gene(entrez, symbol, other_id, source_row, source="ensembl_gene"):
    return {"entrez_id": entrez, "gene_symbol": symbol, "other_id": other_id, "other_id_source": source, "source_row": source_row}


def omics(kind, dataset, sample, entrez, value):
    return {"dataset": dataset, "improve_sample_id": sample, "entrez_id": entrez, kind: value, "source": dataset, "study": "s"}


def mutation(dataset, sample, entrez, call):
    return {
        "dataset": dataset,
        "improve_sample_id": sample,
        "entrez_id": entrez,
        "mutation": call,
        "variant_classification": "Missense_Mutation",
        "source": dataset,
        "study": "s",
    }


def drug(dataset, drug_id, smiles):
    return {"improve_drug_id": drug_id, "dataset": dataset, "canSMILES": smiles}


def new_root(scratch: str) -> str:
    return f"{scratch}/tables-{uuid.uuid4().hex}"
