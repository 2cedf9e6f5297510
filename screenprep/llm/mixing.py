"""Mixing sources to target weights by copying and leaving out whole documents.

A source's target over its size says how often each of its documents is due on
average, say 1.3 times.  Everyone gets the whole part; the fractions are rounded
by the pivotal method.  Two documents pass words between each other at random,
without bias, until one of them is in or out, and the other goes on with what
is left.  Blocks of documents do so at the same time, and their leftovers meet
in the next, smaller level of a tree, until each source has one document left.
So a source ends within one document of its target, and the result is the same
on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenprep.session import ensure_checkpoint_dir

BLOCK = 64  # documents that one step of the tree reduces to one
WEIGHTS = (5, 2, 1)

# One step: the document left so far and the next one pass words until one is settled.
_STEP = """
aggregate(slice(units, 2, size(units)), named_struct('open', units[0], 'settled', slice(units, 1, 0)), (s, u) ->
  transform(array(named_struct('a', s.open, 'b', u, 'settled', s.settled,
      'up', least(s.open.size - s.open.words, u.words), 'down', least(s.open.words, u.size - u.words),
      'coin', pmod(xxhash64({level}, s.open.doc_id, u.doc_id), 1000003) / 1000003D)), x ->
  transform(array(named_struct('x', x, 'pass', CASE WHEN x.coin * (x.up + x.down) < x.down THEN x.up ELSE -x.down END)), y ->
  transform(array(named_struct(
      'a', struct(x.a.order, x.a.doc_id, x.a.size, x.a.words + y.pass AS words, x.a.doc),
      'b', struct(x.b.order, x.b.doc_id, x.b.size, x.b.words - y.pass AS words, x.b.doc))), z ->
    CASE WHEN least(z.a.words, z.a.size - z.a.words) < 1e-6
      THEN named_struct('open', z.b, 'settled', concat(x.settled, array(z.a)))
      ELSE named_struct('open', z.a, 'settled', concat(x.settled, array(z.b))) END)[0])[0])[0])
"""


def word_count(text: str = "text") -> Column:
    """Number of runs of other characters than space, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of every source.

    Sources by name, null last, get ``weights`` in turn and divide ``share``
    times the total size by them.  A target stops at ``most`` times the source's
    size, and the others take up the excess by weight.  Returns ``source``,
    ``source_size``, ``documents`` and ``target``.  The windows run over one row
    per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights))).withColumn("top", most * F.col("source_size"))
    # By rising limit per weight: those before a source are at their limit, the rest share what is left at one rate.
    order = [F.col("top") / F.col("weight"), F.col("source").asc_nulls_last()]
    from_here = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    sources = sources.withColumn("rate", left / F.sum("weight").over(from_here))
    fits = F.when(F.col("rate") <= F.col("top") / F.col("weight"), F.struct(F.col("top") / F.col("weight"), F.col("rate").alias("rate")))
    sources = sources.withColumn("common", F.min(fits).over(everyone)["rate"])
    target = F.least("top", F.coalesce(F.col("common") * F.col("weight"), F.col("top")))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``copies``; no document has more than
    ``most`` copies, rounded up.  Documents without words, null ones too, are
    taken as often as the whole part says and count nothing.  Repeated rows are
    decided one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    due = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    rows = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn("due", due)
    doc = F.struct("source_size", "target", F.floor("due").alias("whole")).alias("doc")
    words = (F.col("size") * (F.col("due") - F.floor("due"))).alias("words")
    rows = rows.select("source", "documents", F.xxhash64("doc_id").alias("order"), "doc_id", "size", words, doc)

    unit = F.struct("order", "doc_id", "size", "words", "doc").alias("unit")
    open_ = rows.where("words > 0").select("source", "documents", unit)
    settled = rows.where("words = 0").select(unit)
    blocks = targets.agg(F.max("documents")).first()[0] or 0
    level = 0
    while blocks:
        blocks = -(-blocks // BLOCK) if blocks > 1 else 0
        level += 1
        count = F.greatest(F.ceil(F.col("documents") / BLOCK**level), F.lit(1))
        block = F.pmod(F.xxhash64(F.lit(level), "unit.doc_id"), count).alias("block")
        units = open_.groupBy("source", "documents", block).agg(F.array_sort(F.collect_list("unit")).alias("units"))
        step = units.select("source", "documents", F.expr(_STEP.format(level=level)).alias("s")).checkpoint()
        settled = settled.union(step.select(F.explode("s.settled")))
        open_ = step.select("source", "documents", F.col("s.open").alias("unit"))
    last = F.pmod(F.xxhash64(F.lit("last"), "unit.doc_id"), F.lit(1000003)) / 1000003 * F.col("unit.size") < F.col("unit.words")
    open_ = open_.select(F.col("unit").withField("words", F.when(last, F.col("unit.size")).otherwise(F.lit(0)).cast("double")))
    copies = F.col("unit.doc.whole") + (F.col("unit.words") * 2 > F.col("unit.size")).cast("long")
    return settled.union(open_).toDF("unit").select(
        "unit.doc_id", "unit.size", "unit.doc.source_size", "unit.doc.target", (F.col("unit.size") * copies).alias("taken"), copies.alias("copies")
    )
