"""Main directions of the expression matrix against a full singular value decomposition."""

import numpy as np
import pytest

from screenprep import jobs
from tests import tables as tb


def _matrix(spark, root):
    cells = jobs.expression_matrix(spark, root).toPandas()
    return cells.pivot(index="improve_sample_id", columns="gene_pos", values="transcriptomics").sort_index()


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_as_good_as_a_full_decomposition(spark, request, scratch, folder):
    root, out = request.getfixturevalue(folder), f"{scratch}/weights"
    matrix = _matrix(spark, root)
    centred = matrix.to_numpy() - matrix.to_numpy().mean(axis=0)
    found = jobs.expression_components(spark, root, out=out).toPandas()
    scores = found.pivot(index="improve_sample_id", columns="component", values="score").sort_index()
    assert list(scores.index) == list(matrix.index)
    n = min(10, len(matrix) - 1, matrix.shape[1])
    assert list(scores.columns) == list(range(1, n + 1))
    shares = found.groupby("component")["explained_share"].first().to_numpy()
    best = np.linalg.svd(centred, compute_uv=False)[:n] ** 2 / (centred**2).sum()
    assert (shares.cumsum() >= 0.99 * best.cumsum()).all() and (np.diff(shares) <= 1e-9).all()
    assert np.allclose((scores.to_numpy() ** 2).sum(axis=0) / (centred**2).sum(), shares)
    assert np.allclose(scores.sum(), 0, atol=1e-6 * np.abs(scores.to_numpy()).max())

    saved = spark.read.parquet(out).orderBy("gene_pos").toPandas()
    weights = np.stack(saved["weights"])
    assert np.allclose(weights.T @ weights, np.eye(n))
    assert np.allclose((matrix.to_numpy() - saved["mean"].to_numpy()) @ weights, scores.to_numpy())


@pytest.mark.parametrize("values, wanted", [([2.0], []), ([2.0, 2.0], [(0.0, None)] * 2), ([1.0, 3.0], [(1.0, 1.0)] * 2)])
def test_few_samples(spark, scratch, values, wanted):
    root = tb.new_root(scratch)
    tb.write_table(spark, root, "dataset_catalog", tb.catalog("a"))
    tb.write_table(spark, root, "experiments", [tb.experiment("a", 1, "D")])
    tb.write_table(spark, root, "genes", [tb.gene(10, "G", "ENSG10", 0)])
    tb.write_table(spark, root, "transcriptomics", [tb.omics("transcriptomics", "a", s, 10, v) for s, v in enumerate(values)])
    found = jobs.expression_components(spark, root).collect()
    assert [(abs(r.score), r.explained_share) for r in found] == wanted
