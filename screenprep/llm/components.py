"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link.

    ``links`` has long columns ``a`` and ``b``; direction, repetition and loops
    don't matter.  Returns ``id`` and ``component_id``; ids without a link to
    another id don't appear.

    In every pass each id joins the neighbour that comes first in a hashed
    order, and the links are rewritten between the joined ids.  The order
    changes with every second pass: stars collapse within two passes, and long
    chains lose a constant share of their links, so the number of passes grows
    with the logarithm of the longest chain at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    passes = 0
    while not links.isEmpty():
        either = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        order = lambda c: F.struct(F.xxhash64(F.lit(passes // 2), F.col(c)).alias("h"), F.col(c).alias("id"))
        nearest = either.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a"))).alias("n"))
        nearest = nearest.select(F.col("a").alias("root"), F.col("n.id").alias("next")).checkpoint()
        roots = roots.join(nearest, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
        moved = links.join(nearest.toDF("a", "to_a"), "a").join(nearest.toDF("b", "to_b"), "b").where("to_a <> to_b")
        links = moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct().checkpoint()
        passes += 1
    roots = roots.checkpoint()
    smallest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return roots.join(smallest, "root").select("id", "component_id")
