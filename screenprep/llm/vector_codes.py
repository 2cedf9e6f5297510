"""Compressing vectors to short codes, one codebook entry per part (product quantisation).

Everything is computed in integers, so a run gives the same codebooks and codes
on any cluster.  The nearest entry is found with a geometric near-neighbour
access tree: its split points know the range of their distances to every
subtree, and a subtree whose ranges exclude anything nearer than what was found
is left out as a whole.  The ranges are compared in floating point with room
for rounding; what remains is decided by integer distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.operators.relational import bounded_join
from screenprep.session import ensure_checkpoint_dir

SCALE = 4096
LARGEST = 1 << 26  # scaled components are held within this, so that no sum leaves 64 bits
SPLITS = 4  # split points of a tree node
ROOM = 1e-9  # relative room for rounding when distance ranges are compared


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


@dataclass
class Node:
    """Split points of a set of entries, with the subtree of the entries nearest to each."""

    at: np.ndarray  # indexes of the split points
    points: np.ndarray
    low: np.ndarray  # of the distances from split point i to the entries below split point j
    high: np.ndarray
    below: list[Node | None]


def build(entries: np.ndarray, at: np.ndarray | None = None) -> Node:
    """The access tree over ``entries``, or over those at ``at``."""
    at = np.arange(len(entries)) if at is None else at
    points, near = [0], _squared(entries[at], entries[at[0]])
    while len(points) < min(SPLITS, len(at)):  # each split point lies far from those before
        far = int(np.where(np.isin(np.arange(len(at)), points), -1, near).argmax())
        points.append(far)
        near = np.minimum(near, _squared(entries[at], entries[at[far]]))
    away = _squared(entries[at][:, None], entries[at[points]][None])
    home = away.argmin(axis=1)
    rest = ~np.isin(np.arange(len(at)), points)
    low, high, below = np.zeros((len(points),) * 2), np.zeros((len(points),) * 2), []
    for j in range(len(points)):
        own = rest & (home == j)
        below.append(build(entries, at[own]) if own.any() else None)
        if own.any():
            low[:, j], high[:, j] = np.sqrt(away[own].min(axis=0)), np.sqrt(away[own].max(axis=0))
    return Node(at[points], entries[at[points]], low, high, below)


def nearest(tree: Node, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each row of ``x``; ties go to the lower index."""
    best, at = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        away = _squared(x[rows, None], node.points[None])
        for k, index in enumerate(node.at):
            nearer = (away[:, k] < best[rows]) | ((away[:, k] == best[rows]) & (index < at[rows]))
            best[rows[nearer]], at[rows[nearer]] = away[nearer, k], index
        away = np.sqrt(away)
        for j, child in enumerate(node.below):
            if child is not None:
                radius = np.sqrt(best[rows])[:, None]
                room = ROOM * (away + radius + 1)
                open_ = ((away - radius - room <= node.high[:, j]) & (away + radius + room >= node.low[:, j])).all(axis=1)
                if open_.any():
                    visit(child, rows[open_])

    if len(x):
        visit(tree, np.arange(len(x)))
    return at, best


def _scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer components of the vectors that have only finite ones, as bytes."""

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            column = batch["embedding"]
            sizes = np.diff(column.offsets.to_numpy())
            whole = np.clip(np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float)), -LARGEST, LARGEST).astype(np.int32)
            packed = [part.tobytes() for part in np.split(whole, np.cumsum(sizes)[:-1])] if len(sizes) else []
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(packed, pa.binary())], names=["vec_id", "label", "whole"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(finite & (F.size("embedding") > 0))
    return kept.mapInArrow(rows, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, whole binary")


def _parts(column: pa.Array, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have the codebooks' length, and these as (vector, part, component)."""
    parts, _, width = books.shape
    packed = column.to_pylist()
    fits = np.array([len(x) == 4 * parts * width for x in packed], bool)
    joined = b"".join(x for x, fit in zip(packed, fits) if fit)
    return fits, np.frombuffer(joined, np.int32).astype(np.int64).reshape(-1, parts, width)


def _improved(scaled: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every entry has moved to the mean, rounded down, of the parts nearest to it."""
    parts, size, width = books.shape
    sent = scaled.sparkSession.sparkContext.broadcast(books)

    def sums(batches: Iterator[pa.RecordBatch]):
        trees = [build(book) for book in sent.value]
        total, n = np.zeros(books_shape, np.int64), np.zeros(books_shape[:2], np.int64)
        for batch in batches:
            _, x = _parts(batch["whole"], sent.value)
            for p, tree in enumerate(trees):
                at, _ = nearest(tree, x[:, p])
                np.add.at(total[p], at, x[:, p])
                n[p] += np.bincount(at, minlength=len(n[p]))
        part, entry = np.nonzero(n)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "total"])

    books_shape = books.shape
    found = scaled.select("whole").mapInArrow(sums, "part int, entry int, n long, total array<long>")
    found = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(k))) for k in range(width))).alias("total"))
    moved = books.copy()
    for row in found.collect():  # one row per codebook entry at most
        moved[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]
    return moved


def fit_codebooks(scaled: DataFrame, parts: int, size: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component), started from the vectors of smallest id; empty without vectors."""
    first = [np.frombuffer(r["whole"], np.int32) for r in scaled.orderBy("vec_id", "whole").limit(size).select("whole").collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width, rest = divmod(len(first[0]), parts)
    if rest:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    same = np.stack([x for x in first if len(x) == len(first[0])]).astype(np.int64)
    books = same.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _improved(scaled, books)
    return books


def vector_codes(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that decode them.

    ``vectors`` needs ``vec_id``, ``embedding`` (array of numbers) and
    ``label``; other columns are ignored.  Components are multiplied by 4096 and
    rounded down; scaled ones beyond 2**26 count as that.  The codes have ``vec_id``, ``code``
    (array of one entry index per part), ``error`` (squared distance to the
    decoded vector) and ``label_error`` (the sum over equal labels, nulls
    together).  Vectors that are null or empty, or hold a null or non-finite
    component, are left out.  The first vector by id sets the length; one of
    another length keeps its row with a null code and error.  Repeated rows
    count and return each.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    scaled = _scaled(vectors).checkpoint()
    books = fit_codebooks(scaled, parts, size, rounds)
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def rows(batches: Iterator[pa.RecordBatch]):
        trees = [build(book) for book in sent.value if len(book)]
        for batch in batches:
            fits, x = _parts(batch["whole"], sent.value)
            found = [nearest(tree, x[:, p]) for p, tree in enumerate(trees)]
            code, error = [None] * len(fits), [None] * len(fits)
            if found:
                codes, errors = np.stack([at for at, _ in found], axis=1), sum(best for _, best in found)
                for k, row in enumerate(np.flatnonzero(fits)):
                    code[row], error[row] = codes[k], int(errors[k])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(code, pa.list_(pa.int32())), pa.array(error, pa.int64())], names=["vec_id", "label", "code", "error"]
            )

    label = vectors.schema["label"].dataType.simpleString()
    coded = scaled.mapInArrow(rows, f"vec_id long, label {label}, code array<int>, error long").checkpoint()
    total = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    coded = bounded_join(coded, total, F.col("label").eqNullSafe(F.col("of")))
    return coded.select("vec_id", "code", "error", "label_error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
