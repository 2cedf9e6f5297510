"""Models of drug response from features of the sample and of the drug.

A row's features are

* the mean training response of its drug, drawn towards the overall mean where
  there are few rows; a training row's own response stays out of it;
* random projections of the sample's expression and copy number, each gene
  relative to its mean, and of its mutated genes;
* the same of the fragments of the drug's structure text;
* whether the sample has each kind of profile.

A projection adds every gene or fragment to one of a few sums, with a sign; a
hash of its name picks both.  Models are ridge regressions.  Their sums of
products add up over tasks, so many models are fitted in one pass.  The samples
are dealt into folds, and how much a model is held back is what predicts the
folds best that it has not seen; where nothing helps, it predicts the mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenprep.operators.relational import bounded_join

PROFILES = {"expression": 16, "copy_number": 8, "mutations": 8}  # sums per kind of profile
FRAGMENTS = 16  # sums for structures
LONGEST = 3  # characters of a fragment
DRAWN = 5.0  # rows that the overall mean counts for in a drug's mean
RIDGES = (0.1, 1.0, 10.0, 100.0, np.inf)  # relative to the features' variance
FOLDS = 5


def _projected(cells: DataFrame, owner: str, key: str | Column, value: Column, size: int, name: str) -> DataFrame:
    """``size`` signed sums of ``value`` per owner, as one array."""
    hashed = F.xxhash64(key)
    cells = cells.select(owner, F.pmod(hashed, F.lit(size)).alias("at"), F.when(hashed.bitwiseAND(1 << 40) == 0, value).otherwise(-value).alias("v"))
    sums = [F.coalesce(F.sum(F.when(F.col("at") == k, F.col("v"))), F.lit(0.0)) / F.sqrt(F.count("v")) for k in range(size)]
    return cells.where("v is not null").groupBy(owner).agg(F.array(*sums).alias(name))


def sample_features(expression: DataFrame | None, copy_number: DataFrame | None, mutated: DataFrame | None) -> DataFrame | None:
    """One row per profiled sample; ``mutated`` has a row per sample and mutated gene."""
    found = []
    for cells, value, name in ((expression, "transcriptomics", "expression"), (copy_number, "copy_number", "copy_number")):
        if cells is not None:
            means = cells.groupBy("entrez_id").agg(F.avg(value).alias("mean"))
            cells = bounded_join(cells, means, "entrez_id")
            found.append(_projected(cells, "improve_sample_id", "entrez_id", F.col(value) - F.col("mean"), PROFILES[name], name))
    if mutated is not None:
        found.append(_projected(mutated, "improve_sample_id", "entrez_id", F.lit(1.0), PROFILES["mutations"], "mutations"))
    out = found[0] if found else None
    for other in found[1:]:
        out = out.join(other, "improve_sample_id", "full")
    return out


def drug_features(smiles: DataFrame) -> DataFrame:
    """One row per drug with a structure; of several, the first by text counts."""
    one = smiles.groupBy("improve_chem_id").agg(F.min("canSMILES").alias("s")).where("s <> ''")
    starts = one.select("improve_chem_id", "s", F.explode(F.sequence(F.lit(1), F.length("s"))).alias("at"))
    fragments = starts.select("improve_chem_id", F.explode(F.array(*[F.substr("s", "at", F.lit(n)) for n in range(1, LONGEST + 1)])).alias("fragment"))
    return _projected(fragments, "improve_chem_id", "fragment", F.lit(1.0), FRAGMENTS, "structure")


def _design(rows: DataFrame, by: Sequence[str], samples: DataFrame | None, smiles: DataFrame | None) -> DataFrame:
    """``rows`` with ``x``, ``drug_mean`` and ``all_mean``; ``by`` names the model, ``training`` the rows it learns from."""
    train = rows.where("training")
    overall = train.groupBy(*by).agg(F.avg("auc").alias("all_mean"))
    drugs = train.groupBy(*by, "improve_chem_id").agg(F.sum("auc").alias("drug_sum"), F.count("*").alias("drug_rows"))
    # One row per model; a model's drugs are bounded by the drug list.
    rows = bounded_join(bounded_join(rows, overall, list(by)), drugs, [*by, "improve_chem_id"], "left")
    own = F.when(F.col("training"), F.lit(1)).otherwise(F.lit(0))
    n, total = F.coalesce("drug_rows", F.lit(0)) - own, F.coalesce("drug_sum", F.lit(0.0)) - own * F.col("auc")
    features = [F.array((total + DRAWN * F.col("all_mean")) / (n + DRAWN))]
    if samples is not None:
        rows = bounded_join(rows, samples, "improve_sample_id", "left")
    if smiles is not None:
        rows = bounded_join(rows, drug_features(smiles), "improve_chem_id", "left")
    for name, size in (*PROFILES.items(), ("structure", FRAGMENTS)):
        if name in rows.columns:
            features += [F.coalesce(name, F.array_repeat(F.lit(0.0), size)), F.array(F.col(name).isNotNull().cast("double"))]
    return rows.withColumn("x", F.concat(*features)).withColumn("drug_mean", F.coalesce(F.col("drug_sum") / F.col("drug_rows"), "all_mean"))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per model and fold, the sums of products of (1, features, response) over a task's rows, and the response's range."""
    found: dict[tuple, list] = {}
    for batch in batches:
        if batch.num_rows:
            y, fold = batch["auc"].to_numpy(), batch["fold"].to_numpy()
            z = np.column_stack([np.ones(len(y)), batch["x"].flatten().to_numpy().reshape(len(y), -1), y])
            names, at = np.unique(batch["model"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for k in np.unique(at * FOLDS + fold):
                own, key = z[at * FOLDS + fold == k], (names[k // FOLDS], k % FOLDS)
                before = found.get(key, [0, np.inf, -np.inf])
                found[key] = [before[0] + own.T @ own, min(before[1], own[:, -1].min()), max(before[2], own[:, -1].max())]
    columns = [[str(m) for m, _ in found], [int(f) for _, f in found], *([v[k] if k else v[k].ravel() for v in found.values()] for k in range(3))]
    kinds = (pa.string(), pa.int64(), pa.list_(pa.float64()), pa.float64(), pa.float64())
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["model", "fold", "moments", "low", "high"])


def _added(tasks: pd.DataFrame) -> pd.DataFrame:
    first = tasks.iloc[:1]
    return pd.DataFrame({"model": first["model"], "fold": first["fold"]}).assign(moments=[np.sum(np.stack(tasks["moments"]), axis=0)], low=tasks["low"].min(), high=tasks["high"].max())


def ridge_weights(moments: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Intercept and weights from the sums of products of (1, features, response)."""
    mean = moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 0))
    scale = np.where(scale > 1e-9, scale, np.inf)  # a feature that never varies gets no weight
    weights = np.zeros(len(scale))
    if np.isfinite(ridge):
        weights = np.linalg.solve(spread[:-1, :-1] / np.outer(scale, scale) + ridge * np.eye(len(scale)), spread[:-1, -1] / scale) / scale
    return mean[-1] - weights @ mean[:-1], weights


def _solved(folds: pd.DataFrame) -> pd.DataFrame:
    """The model whose ridge predicts unseen folds best."""
    size = int(np.sqrt(len(folds["moments"].iloc[0])))
    each = np.stack(folds["moments"]).reshape(-1, size, size)
    total = each.sum(axis=0)

    def unseen(ridge: float) -> float:
        error = 0.0
        for fold in each if len(each) > 1 else []:
            start, weights = ridge_weights(total - fold, ridge)
            v = np.concatenate([[-start], -weights, [1.0]])
            error += v @ fold @ v
        return error

    start, weights = ridge_weights(total, min(reversed(RIDGES), key=unseen))
    return pd.DataFrame({"model": folds["model"].iloc[:1], "train_rows": round(total[0, 0]), "start": start, "low": folds["low"].min(), "high": folds["high"].max()}).assign(weights=[weights])


def predicted(rows: DataFrame, by: Sequence[str], samples: DataFrame | None, smiles: DataFrame | None) -> DataFrame:
    """Held-out rows with the ``prediction`` of their model, ``train_rows``, ``drug_mean`` and ``all_mean``.

    ``rows`` has ``improve_sample_id``, ``improve_chem_id``, ``auc`` and
    ``training``; the columns ``by`` name the model that a row belongs to.
    Predictions stay within the range of the training responses.
    """
    design = _design(rows, by, samples, smiles).withColumn("model", F.to_json(F.struct(*by))).checkpoint()
    fold = F.pmod(F.xxhash64("improve_sample_id"), F.lit(FOLDS)).alias("fold")
    sums = "model string, fold long, moments array<double>, low double, high double"
    tasks = design.where("training").select("model", fold, "x", "auc").mapInArrow(_moments, sums)
    folds = tasks.groupBy("model", "fold").applyInPandas(_added, sums)
    models = folds.groupBy("model").applyInPandas(_solved, "model string, train_rows long, start double, low double, high double, weights array<double>")
    scored = bounded_join(design.where("not training"), models, "model")
    value = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.col("start"), lambda total, part: total + part)
    return scored.withColumn("prediction", F.least(F.greatest(value, "low"), "high"))


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def response_model_per_split(split_rows: DataFrame, samples: DataFrame | None, smiles: DataFrame | None) -> DataFrame:
    """One model per dataset and split, from its train part; errors and R^2 on test and val.

    ``split_rows`` is the split response table; ``baseline_rmse`` is the error of
    predicting every drug's training mean.
    """
    rows = split_rows.where(F.col("auc").isNotNull()).select(
        "dataset", "split_id", "part", F.substring("improve_sample_id", 11, 40).cast("long").alias("improve_sample_id"),
        "improve_chem_id", "auc", (F.col("part") == "train").alias("training"),
    )
    scored = predicted(rows, ["dataset", "split_id"], samples, smiles)
    error = F.col("auc") - F.col("prediction")
    return scored.groupBy("dataset", "split_id", "part", "train_rows").agg(
        F.count("*").alias("scored_rows"), _root_mean_square(error).alias("rmse"),
        _root_mean_square(F.col("auc") - F.col("drug_mean")).alias("baseline_rmse"),
        F.when(F.min("auc") != F.max("auc"), 1 - F.avg(error * error) / F.var_pop("auc")).alias("r2"),
    )


def cross_dataset_scores(response: DataFrame, samples: DataFrame | None, smiles: DataFrame | None) -> DataFrame:
    """One model per dataset, scored on every other; ``response`` has the response rows of all.

    Test rows whose sample and drug occur together in a training row are left
    out.  ``baseline_rmse`` is the error of predicting the mean training response.
    """
    rows = response.where("auc is not null").select("dataset", "improve_sample_id", F.col("improve_drug_id").alias("improve_chem_id"), "auc").checkpoint()
    sizes = {r["dataset"]: r["count"] for r in rows.groupBy("dataset").count().collect()}
    own = rows.select(F.col("dataset").alias("train_dataset"), F.lit(None).cast("string").alias("test_dataset"), "improve_sample_id", "improve_chem_id", "auc", F.lit(True).alias("training"))
    names = F.array(*map(F.lit, sizes)) if sizes else F.array().cast("array<string>")
    others = rows.select(F.explode(names).alias("train_dataset"), F.col("dataset").alias("test_dataset"), "improve_sample_id", "improve_chem_id", "auc", F.lit(False).alias("training"))
    known = own.select("train_dataset", "improve_sample_id", "improve_chem_id").distinct()
    others = others.where("train_dataset <> test_dataset").join(known, ["train_dataset", "improve_sample_id", "improve_chem_id"], "left_anti")
    scored = predicted(own.unionByName(others), ["train_dataset"], samples, smiles).groupBy("train_dataset", "test_dataset").agg(
        F.count("*").alias("test_rows"), _root_mean_square(F.col("auc") - F.col("prediction")).alias("rmse"),
        _root_mean_square(F.col("auc") - F.col("all_mean")).alias("baseline_rmse"),
    )
    pairs = response.sparkSession.createDataFrame([(a, b, n) for a, n in sizes.items() for b in sizes if a != b], "train_dataset string, test_dataset string, train_rows long")
    return pairs.join(scored, ["train_dataset", "test_dataset"], "left").select(
        "train_dataset", "test_dataset", "train_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "rmse", "baseline_rmse"
    )
