"""Bounded labelled samples, and applying a fitted model to every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in_fold(divisor: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """True for rows whose id's CRC-32 does not leave ``remainder``."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor != remainder


def sampled(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """At most ``most`` rows, picked by a hash of their key, so that reruns pick the same ones."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)


def fitted(rows: DataFrame, fit: Callable[[list[dict]], bytes], key: str = "doc_id") -> bytes:
    """Fit a model on a bounded table inside one task and return it.

    Only the finished rows meet in that task; what they are made from is read by
    all tasks.  They come in the order of a hash of their key, so that reruns
    give the same model.
    """

    def once(batches: Iterator[pa.RecordBatch]):
        yield pa.RecordBatch.from_pydict({"model": pa.array([fit([r for b in batches for r in b.to_pylist()])], pa.binary())})

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64(key), key)
    model = ordered.mapInArrow(once, "model binary").first()
    return bytes(model["model"]) if model else fit([])  # Spark runs no task over an empty table


def per_text(docs: DataFrame, prepare: Callable[[], Callable[[bytes | None], tuple]], schema: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key and ``schema`` columns of every row, judged on the UTF-8 bytes of its whole text.

    ``prepare`` runs once a task and returns the function of one text.
    """
    names = [c.split()[0] for c in schema.split(",")]

    def rows(batches: Iterator[pa.RecordBatch]):
        judge = prepare()
        for batch in batches:
            if batch.num_rows:
                found = zip(*(judge(x.as_py()) for x in batch[text]))
                yield pa.RecordBatch.from_arrays([batch[key], *(pa.array(c) for c in found)], names=[key, *names])

    return docs.select(key, F.col(text).cast("binary").alias(text)).mapInArrow(rows, f"{key} long, {schema}")
