"""Dataset order, eligibility, keep-first deduplication and bounded joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table broadcast to every executor by the bounded joins.
BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class DatasetOrder:
    """Precedence of datasets: catalog order first, then uncatalogued names by name.

    Earlier datasets win sample conflicts and come first in the response table.
    ``eligible`` holds the datasets that have at least one experiments row.
    """

    ranked: tuple[str, ...]
    catalog_ord: dict
    eligible: tuple[str, ...]

    @classmethod
    def from_tables(cls, catalog: DataFrame | None, experiments: DataFrame) -> DatasetOrder:
        """Collect the catalog and the datasets having experiments rows in one small job."""
        found = experiments.select(
            "dataset", F.lit(None).cast("int").alias("dataset_ord"), F.lit(True).alias("_has_experiments")
        ).distinct()
        if catalog is not None:
            listed = catalog.select("dataset", F.col("dataset_ord").cast("int"), F.lit(False).alias("_has_experiments"))
            found = listed.unionByName(found)
        rows = found.collect()
        cat_rows = [(r[0], r[1]) for r in rows if not r[2]]
        names = [r[0] for r in rows if r[2]]
        return cls.build(cat_rows, names)

    @classmethod
    def build(cls, catalog: Sequence[tuple[str, int]], eligible: Sequence[str]) -> DatasetOrder:
        ords = {name: ord_ for name, ord_ in catalog if name is not None}
        in_catalog = sorted(ords, key=lambda n: (ords[n] is None, ords[n], n))
        extra = sorted({n for n in eligible if n is not None and n not in ords})
        ranked = tuple(in_catalog + extra)
        rank = {n: i for i, n in enumerate(ranked)}
        elig = tuple(sorted({n for n in eligible if n is not None}, key=lambda n: rank[n]))
        return cls(ranked, ords, elig)

    def ending_with(self, names: Sequence[str]) -> DatasetOrder:
        """The same datasets, with ``names`` last and in the given order."""
        last = lambda found: tuple([n for n in found if n not in names] + [n for n in names if n in found])
        return DatasetOrder(last(self.ranked), self.catalog_ord, last(self.eligible))

    def rank(self, c: str | Column = "dataset") -> Column:
        """0-based precedence of a dataset name; NULL for unknown names."""
        c = F.col(c) if isinstance(c, str) else c
        if not self.ranked:
            return F.lit(None).cast("int")
        expr = None
        for i, name in enumerate(self.ranked):
            expr = F.when(c == F.lit(name), F.lit(i)) if expr is None else expr.when(c == F.lit(name), F.lit(i))
        return expr.cast("int")

    def ord_of(self, c: str | Column = "dataset") -> Column:
        """The catalog's dataset_ord of a dataset name, NULL when uncatalogued."""
        c = F.col(c) if isinstance(c, str) else c
        known = [(n, o) for n, o in self.catalog_ord.items() if o is not None]
        if not known:
            return F.lit(None).cast("int")
        expr = None
        for name, o in known:
            expr = F.when(c == F.lit(name), F.lit(o)) if expr is None else expr.when(c == F.lit(name), F.lit(o))
        return expr.cast("int")

    def is_eligible(self, c: str | Column = "dataset") -> Column:
        c = F.col(c) if isinstance(c, str) else c
        if not self.eligible:
            return F.lit(False)
        return c.isin(list(self.eligible))


def eligible_rows(df: DataFrame, order: DatasetOrder) -> DataFrame:
    """Rows of datasets that have experiments; the IN-list is pushed into the scan."""
    return df.where(order.is_eligible("dataset"))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (first in source order).

    Aggregates with ``min_by`` over a struct, which combines map-side; unlike
    ``dropDuplicates`` the surviving row is determined by the data.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order_col)).alias("_first"))
    return packed.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns absent from a frame become NULL."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def bounded_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_rows: int | None = None,
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``small`` only when its counted size is within ``limit``.

    Unless ``small_rows`` is given, ``small`` is checkpointed once and counted
    from the checkpoint, so counting does not recompute it and the join reads
    the very rows that were counted.  Above the limit the join is a shuffle
    join, whose skewed partitions adaptive execution splits.
    """
    if small_rows is None:
        small = small.checkpoint(eager=True)
        small_rows = small.count()
    side = F.broadcast(small) if small_rows <= limit else small
    return big.join(side, on, how)
