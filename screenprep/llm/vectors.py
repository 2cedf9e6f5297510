"""Near-duplicate vectors by an exact range join on cosine similarity.

On unit vectors a cosine bound is a bound on the straight distance.  A few
pivots cut the space into cells of nearest pivots.  A partner of a vector in
cell ``i`` lies at most that distance across the border to any other pivot's
cell, which by the triangle inequality decides into which cells a vector is
copied.  Every cell then joins on its own: each vector is compared in its home
cell with all that are copied there, so every pair is seen from both ends.
Large cells are dealt to several tasks in blocks.

Equal vectors are joined as one that counts for all, so copies are not paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.llm.components import connected_components
from screenprep.session import ensure_checkpoint_dir

PIVOTS = 8
BLOCK = 2048  # vectors on each side of a block
ROUNDING = 1e-9


def _unit(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and the unit vector as bytes, without the vectors that can't have links."""

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            out = []
            for id_, label, v in zip(*(batch[c].to_pylist() for c in ("id", "label", "vector"))):
                v = np.array([np.nan if x is None else x for x in v or [np.nan]], float)
                top = np.abs(v).max() if len(v) else np.nan
                if np.isfinite(top) and top > 0:  # scaled first, so that squares neither overflow nor vanish
                    out.append((id_, label, (v / top / np.linalg.norm(v / top)).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.binary()))], names=["id", "label", "unit"])

    return vectors.mapInArrow(rows, "id long, label string, unit binary")


def _cells(classes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Every vector in its home cell and, as a visitor, in each cell whose members may lie within the radius."""
    pivots_sent = classes.sparkSession.sparkContext.broadcast(pivots)

    def rows(batches: Iterator[pa.RecordBatch]):
        p = pivots_sent.value
        apart = np.sqrt(np.maximum(((p[:, None] - p[None]) ** 2).sum(-1), 1e-300))
        for batch in batches:
            if batch.num_rows:
                units = batch["unit"].to_pylist()
                size = np.array([len(u) // 8 for u in units])
                x = np.stack([np.frombuffer(u, count=min(len(u) // 8, p.shape[1])) if len(u) // 8 >= p.shape[1] else np.zeros(p.shape[1]) for u in units])
                away = ((x[:, None] - p[None]) ** 2).sum(-1)
                home = away.argmin(axis=1)
                # Distance to the border between the cells i and k, seen from k's side: it must not exceed the radius for any k.
                across = ((away[:, :, None] - away[:, None, :]) / (2 * apart)).max(axis=2)
                near = (across <= radius + ROUNDING) | (size != p.shape[1])[:, None]
                near[np.arange(len(x)), home] = True
                row, cell = np.nonzero(near)
                take = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*take.columns, pa.array(cell), pa.array(cell == home[row])], names=[*batch.schema.names, "cell", "home"])

    return classes.mapInArrow(rows, "id long, label string, unit binary, copies long, cell long, home boolean")


def _joined(cosine: float):
    def block(group: pd.DataFrame) -> pd.DataFrame:
        """Links of a block's own vectors: counts, and each linked vector's local component."""
        out = []
        for _, same in group.groupby(group["unit"].str.len()):
            own, all_ = same[same["own"]], same[~same["own"]]
            if len(own) and len(all_):
                x, y = (np.stack([np.frombuffer(u) for u in side["unit"]]) for side in (own, all_))
                linked = x @ y.T >= cosine
                a, b = own["id"].to_numpy(), all_["id"].to_numpy()
                root_a, root_b, before = a.copy(), b.copy(), None
                row, col = np.nonzero(linked)
                while before is None or (before != root_a).any():
                    before = root_a.copy()
                    np.minimum.at(root_b, col, root_a[row])
                    np.minimum.at(root_a, row, root_b[col])
                out.append(pd.DataFrame({"id": a, "links": linked @ all_["copies"].to_numpy(), "root": root_a}))
                out.append(pd.DataFrame({"id": b, "links": 0, "root": root_b}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")

    return block


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = PIVOTS) -> DataFrame:
    """Group vectors of equal label whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (unique long), ``embedding`` (array of numbers)
    and ``label``; other columns are ignored.  Returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable,
    itself included) and ``kept`` (true for that one).  A vector links with
    nothing if it or its label is null, if it is empty or zero, or if it holds a
    null or non-finite component; nor do vectors of different lengths.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))
    units = _unit(rows.where("label is not null and vector is not null")).checkpoint()
    classes = units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "label", "unit", "copies").checkpoint()

    picked = [np.frombuffer(r["unit"]) for r in classes.orderBy(F.xxhash64("id"), "id").limit(pivots).select("unit").collect()]
    picked = [p for p in picked if len(p) == len(picked[0])]
    links = _links(classes, np.stack(picked), cosine) if picked else classes.select("id", F.lit(0).alias("links"), F.col("id").alias("root"))

    roots = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(counts, "id").join(roots, "id", "left")
    found = found.select("label", "unit", (F.col("links") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")).checkpoint()
    linked = units.join(found, ["label", "unit"]).select("id", "n_links", "component_id")
    return (
        vectors.select(F.col("vec_id").alias("id"))
        .join(linked, "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _links(classes: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """``id``, ``links`` (copies linked, itself included) and a linked ``root``, over all blocks."""
    cells = _cells(classes, pivots, float(np.sqrt(max(2 - 2 * cosine, 0)))).checkpoint()
    sizes = cells.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK).cast("int").alias("rows"), F.ceil(F.count("*") / BLOCK).cast("int").alias("columns")
    ).where("rows > 0").checkpoint()
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cells = cells.join(sizes, ["label", "cell"])
    own = cells.where("home").withColumn("i", part(F.col("rows"))).withColumn("j", each("columns")).withColumn("own", F.lit(True))
    all_ = cells.withColumn("i", each("rows")).withColumn("j", part(F.col("columns"))).withColumn("own", F.lit(False))
    columns = ["label", "cell", "i", "j", "own", "id", "unit", "copies"]
    blocks = own.select(columns).union(all_.select(columns))
    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(n, "label", "cell", "i", "j")
    return blocks.groupBy("label", "cell", "i", "j").applyInPandas(_joined(cosine), "id long, links long, root long").checkpoint()
