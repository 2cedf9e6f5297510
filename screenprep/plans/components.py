"""The main directions of variation of an expression matrix.

The matrix stays distributed, one row per sample with its measured cells only.
What reaches the driver are a few vectors over the gene columns, which don't
grow with the number of samples.  Each pass multiplies them by the centred
matrix and its transpose; the best directions within all vectors seen so far
are then accurate after few passes, also where no direction stands out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRA = 6  # vectors beside the wanted ones
PASSES = 10


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for sample, at, values in zip(batch["improve_sample_id"], batch["at"], batch["values"]):
            yield sample.as_py(), at.values.to_numpy(), values.values.to_numpy()


def _times_squared(samples: DataFrame, means: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The vectors multiplied by the centred matrix, then by its transpose."""
    shift = means @ vectors

    def sums(batches):
        total = np.zeros_like(vectors)
        for _, at, values in _cells(batches):
            total[at] += np.outer(values, values @ vectors[at] - shift)
        used = np.flatnonzero(total.any(axis=1))
        for part in np.array_split(used, len(used) // 4096 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(list(total[part]), pa.list_(pa.float64()))], names=["at", "sums"])

    found = samples.mapInArrow(sums, "at long, sums array<double>")
    out = np.zeros_like(vectors)
    for row in found.groupBy("at").agg(F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(vectors.shape[1])]).alias("sums")).toLocalIterator():
        out[row.at] = row.sums
    return out


def _new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Vectors at right angles to each other and to the known ones."""
    for _ in range(3):
        vectors = np.linalg.qr(vectors - known @ (known.T @ vectors))[0]
    return vectors


def principal_components(packed: DataFrame, columns: int, components: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Scores of every sample, the column means, and the weights (columns x components).

    ``packed`` has one row per sample with its measured (gene_pos, value)
    ``cells``; other cells, and values that are not finite, are 0.  There are
    never more components than samples less one, nor than columns.  Scores have
    ``improve_sample_id``, ``component`` from 1, ``score`` and
    ``explained_share``, which is NULL where nothing varies.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    finite = F.filter("cells", lambda cell: F.abs(cell["value"]) < float("inf"))
    samples = packed.select("improve_sample_id", finite.alias("cells"))
    samples = samples.select("improve_sample_id", F.col("cells.gene_pos").alias("at"), F.col("cells.value").alias("values")).checkpoint()
    n = samples.count()
    wanted = max(min(components, n - 1, columns), 0)

    cells = samples.select(F.explode(F.arrays_zip("at", "values")).alias("cell")).select("cell.*")
    means, total = np.zeros(columns), 0.0
    for row in cells.groupBy("at").agg(F.count("*").alias("n"), F.avg("values").alias("mean"), F.var_pop("values").alias("variance")).toLocalIterator():
        means[row.at] = row.n * row.mean / n
        total += row.n * (row.variance + (row.mean - means[row.at]) ** 2) + (n - row.n) * means[row.at] ** 2

    known, products = np.zeros((columns, 0)), np.zeros((columns, 0))
    vectors = np.random.default_rng(0).standard_normal((columns, wanted + EXTRA))
    for _ in range(PASSES if wanted else 0):
        vectors = _new_directions(vectors[:, : columns - known.shape[1]], known)
        if not vectors.shape[1]:
            break
        known = np.hstack([known, vectors])
        vectors = _times_squared(samples, means, vectors)
        products = np.hstack([products, vectors])
    inner = known.T @ products
    squares, mix = np.linalg.eigh((inner + inner.T) / 2)
    best = np.argsort(-squares)[:wanted]
    weights, shares = known @ mix[:, best], [float(max(s, 0) / total) if total else None for s in squares[best]]
    shift = means @ weights

    def scores(batches):
        for sample, at, values in _cells(batches):
            y = values @ weights[at] - shift
            yield pa.RecordBatch.from_arrays(
                [pa.array([sample] * wanted, pa.int64()), pa.array(range(1, wanted + 1), pa.int32()), pa.array(y, pa.float64()), pa.array(shares, pa.float64())],
                names=["improve_sample_id", "component", "score", "explained_share"],
            )

    return samples.mapInArrow(scores, "improve_sample_id long, component int, score double, explained_share double"), means, weights
