"""Near-duplicate documents by the overlap of their word runs.

Each document's set of word runs is summarised by SetSketch registers: for each
of a few hundred hash functions the smallest value over the set, truncated to
exponentially spaced steps.  Registers of a union are the larger registers of
its parts, and two registers agree about as often as the sets overlap.  Bands
of registers bring likely partners together, the registers of a pair give the
likelihood of its overlap, and what is left is confirmed on the full texts.

Documents with equal sets are one class from the start.  Inside a band's bucket
every class is first compared with the smallest one only, then with the hub of
the bucket's largest component: the class with most links there.  A class that
is still apart differs from the hub in more runs than two linked sets may differ
in, so whatever it links with shares a part of these differences.  Joining the
rarest differences finds those partners.  So no bucket is capped, a large group
of copies costs a few comparisons a document, and no link is lost.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.llm.components import connected_components
from screenprep.llm.words import mix, shingles
from screenprep.session import ensure_checkpoint_dir

BANDS, ROWS = 36, 7  # finds 99.98 % of the pairs with similarity 0.8, 0.05 % of those with 0.2
REGISTERS = BANDS * ROWS
STEP = 1.001  # ratio of neighbouring register values
RATE = 20.0  # keeps the registers of tiny sets above zero
BROADCAST_IDS = 1_000_000  # ids (about 16 MB) up to which a selection of documents is sent to the texts
SURE = 6.0  # log likelihood ratio from which a pair is ruled out without its texts

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:REGISTERS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[REGISTERS:] >> np.uint64(32)).astype(np.uint32)


def registers(runs: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; zeros for an empty set."""
    if not len(runs):
        return np.zeros(REGISTERS, np.uint16)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(low, (short[at : at + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(STEP)), 0, 65535).astype(np.uint16)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(one, other)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash per band of registers."""
    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((values.reshape(BANDS, ROWS).astype(np.uint64) * factors).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))


def _surprise(p: np.ndarray, times: np.ndarray) -> np.ndarray:
    return times * np.log(np.maximum(p, 1e-300))


def may_reach(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray, similarity: float) -> np.ndarray:
    """False for the pairs whose registers rule out the given Jaccard similarity.

    Rows of ``one`` and ``other`` are registers of sets of ``n_one`` and
    ``n_other`` elements.  How many registers are larger, smaller and equal
    gives the likelihood of every similarity; a pair goes if the best one is
    below the wanted one and far likelier than it.
    """
    share = (n_one / (n_one + n_other))[:, None]
    most = np.minimum(n_one, n_other) / np.maximum(n_one, n_other)
    larger, smaller = (one > other).sum(1)[:, None], (one < other).sum(1)[:, None]
    j = np.concatenate([np.linspace(0, 1, 65)[None, :] * most[:, None], np.minimum(similarity, most)[:, None]], axis=1)
    truncated = lambda x: -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)
    above, below = truncated(share - (1 - share) * j), truncated(1 - share - share * j)
    likely = _surprise(above, larger) + _surprise(below, smaller) + _surprise(1 - above - below, one.shape[1] - larger - smaller)
    best = likely.argmax(axis=1)
    return (most >= similarity) & ((j[np.arange(len(j)), best] >= similarity) | (likely.max(axis=1) - likely[:, -1] < SURE))


def _fixed(column: pa.Array, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(x, kind) for x in column.to_pylist()]) if len(column) else np.zeros((0, 1), kind)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, a 128-bit identity of the set, its registers and its band keys."""

    def rows(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                runs = shingles(text.as_py() or b"", words)
                values = registers(runs)
                identity = np.array([mix(runs).sum(dtype=np.uint64), mix(~runs).sum(dtype=np.uint64)])
                out.append((doc_id, len(runs), identity.tobytes(), values.tobytes(), band_keys(values).view(np.int64) if len(runs) else []))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))],
                names=["doc_id", "n_shingles", "identity", "registers", "bands"],
            ) if out else pa.RecordBatch.from_pylist([], schema=_SKETCH)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id long, n_shingles long, identity binary, registers binary, bands array<long>"
    )


_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("identity", pa.binary()), ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _spread(pairs: DataFrame) -> DataFrame:
    """Pairs are few bytes but much work each, so they go to all tasks instead of being packed by size."""
    return pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs that their registers don't rule out."""

    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch[c].to_numpy().astype(float) for c in ("n_a", "n_b"))
                keep = may_reach(_fixed(batch["r_a"], np.uint16), _fixed(batch["r_b"], np.uint16), n_a, n_b, similarity)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda c: classes.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"r_{c}"))
    return _spread(pairs).join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(rows, "a long, b long")


def _selected(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and UTF-8 text of the documents with these ids."""
    ids = ids.distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, "doc_id", "left_semi")


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs, with all their columns, and the texts ``t_a`` and ``t_b`` of their documents."""
    texts = _selected(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).checkpoint()
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"t_{c}"))
    return _spread(pairs).join(side("b"), "b").join(side("a"), "a").select(*pairs.columns, "t_a", "t_b")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by at least ``percent``."""

    def rows(batches):
        runs = lru_cache(1024)(lambda text: shingles(text, words))
        for batch in batches:
            keep = []
            for a, b in zip(batch["t_a"], batch["t_b"]):
                one, other = runs(a.as_py()), runs(b.as_py())
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_texts(pairs, docs).mapInArrow(rows, "a long, b long")


def _differences(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The runs that only one document of a pair holds, with the sizes ``n_a`` and ``n_b`` of both sets; ``root`` and ``apart`` stay."""

    kept = ("a", "b", "root", "apart")

    def rows(batches):
        sets = lru_cache(64)(lambda text: shingles(text, words))
        for batch in batches:
            found = [(sets(a.as_py()), shingles(b.as_py(), words)) for a, b in zip(batch["t_a"], batch["t_b"])]
            runs = [np.setxor1d(one, other, assume_unique=True).view(np.int64) for one, other in found]
            sizes = [pa.array([len(pair[k]) for pair in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *sizes, pa.array(runs, pa.list_(pa.int64()))], names=[*kept, "n_a", "n_b", "runs"])

    return _with_texts(pairs, docs).mapInArrow(rows, "a long, b long, root long, apart boolean, n_a long, n_b long, runs array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word runs overlap by ``percent`` % or more.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are
    ignored.  Overlap is intersection over union; groups are connected
    components of such links.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable, itself included) and ``kept``
    (true for that one document).  A text with fewer words is one run; one
    without words, empty or null, has an empty set and links with nothing.  An
    empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = sketches(docs, words).checkpoint()
    sets = found.where("n_shingles > 0").groupBy("identity", "n_shingles").agg(F.min("doc_id").alias("class_id")).checkpoint()
    classes = found.join(sets.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    members = banded.join(shared, "band").checkpoint()
    pairs = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        return _confirmed(_likely(pairs, classes, percent / 100).checkpoint(), docs, words, percent)

    links = linked(pairs).checkpoint()
    roots = _moved(members.select("doc_id", F.col("doc_id").alias("root")).distinct(), links)
    hubs = _hubs(members, links, roots)
    rows = _apart(hubs, roots)
    merged = _merged(roots, linked(rows.where("apart").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
    rows = rows if merged is roots else _apart(hubs, merged)
    roots = _merged(merged, linked(_sharing_differences(rows, docs, words, percent)))

    final = sets.join(roots.withColumnRenamed("doc_id", "class_id"), "class_id", "left").select("identity", "n_shingles", F.coalesce("root", "class_id").alias("component_id")).checkpoint()
    return (
        found.select("doc_id", "n_shingles", "identity")
        .join(final, ["identity", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id`` and ``root``, the smallest id of its component, after the components that ``links`` connect are joined.

    Returns ``roots`` itself if there are no links.
    """
    links = links.checkpoint()
    if links.isEmpty():
        return roots
    side = lambda c: roots.toDF(c, f"root_{c}")
    return _moved(roots, links.join(side("a"), "a").join(side("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))


def _moved(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The same for links between roots."""
    moved = connected_components(links).toDF("root", "to")
    return roots.join(moved, "root", "left").select("doc_id", F.coalesce("to", "root").alias("root")).checkpoint()


def _hubs(members: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of a hub ``a`` and a class ``b`` that meet in a bucket with several components.

    The hub is the class with most links in the bucket's largest component; it
    need not lie in the bucket itself, so that all buckets of a group have one
    hub.  A bucket of two classes is left out, as these have been compared.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
    centres = roots.join(degrees, "doc_id").groupBy("root").agg(F.max(F.struct("links", "doc_id")).alias("most")).select("root", F.col("most.doc_id").alias("hub"))
    rows = members.join(roots, "doc_id").select("band", "doc_id", "root").checkpoint()
    buckets = rows.groupBy("band", "root").agg(F.count("*").alias("n"))
    buckets = buckets.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots"), F.sum("n").alias("n"))
    buckets = buckets.where("roots > 1 and n > 2").select("band", F.col("most.root").alias("root"))
    buckets = buckets.join(centres, "root", "left").select("band", F.coalesce("hub", "root").alias("a"))
    return rows.join(buckets, "band").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct().checkpoint()


def _apart(hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """The hubs' pairs with the component of ``b`` and whether it is ``apart`` from the hub's."""
    side = lambda c: roots.toDF(c, f"root_{c}")
    rows = hubs.join(side("b"), "b").join(side("a"), "a")
    return rows.select("a", "b", F.col("root_b").alias("root"), (F.col("root_a") != F.col("root_b")).alias("apart")).checkpoint()


def _sharing_differences(rows: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of classes in different components that share enough of their differences from a hub.

    Linked sets of n and m runs differ in at most c(n + m) runs, where c is
    (1 - similarity) / (1 + similarity).  Let x be apart from hub h, y any class
    that x links with, and d the number of runs in which each differs from h.
    Then d(x) > c(n(x) + n(h)), and x and y share at least
    (d(x) + d(y) - c(n(x) + n(y))) / 2 differences, which is more than
    (d(y) + c(n(h) - n(y))) / 2 and at least d(x) - n(x)(1 / similarity - 1).
    Only differences that several components hold can lead to such a pair; what
    all copies of one family share against the hub is never joined.
    With differences in order of frequency, the first shared one has at least
    that many at or after it on both sides, so the others need not be joined.
    """
    c, longer = (100 - percent) / (100 + percent), (100 - percent) / percent
    rows = rows.join(rows.where("apart").select("a").distinct(), "a", "left_semi").checkpoint()  # hubs with no class apart go
    found = _differences(rows, docs, words).checkpoint()
    each = found.select("a", "b", "root", F.explode("runs").alias("run"))
    held = each.groupBy("a", "run").agg(F.count("*").alias("n"), (F.min("root") != F.max("root")).alias("wanted")).where("wanted").drop("wanted")
    common = each.drop("root").join(held, ["a", "run"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("common"))
    sizes = found.select("a", "b", "root", "apart", "n_a", F.col("n_b").alias("n"), F.size("runs").alias("d"))
    ranked = common.join(sizes, ["a", "b"])
    ranked = ranked.select("a", "b", "root", "apart", "n_a", "n", "d", F.size("common").alias("m"), F.posexplode("common").alias("at", "of"))
    ranked = ranked.withColumn("left", F.col("m") - F.col("at")).withColumn("run", F.col("of.run")).drop("of", "m", "at").checkpoint()
    one = ranked.where(F.col("apart") & (F.col("left") >= F.col("d") - longer * F.col("n") - 1e-6))
    one = one.select("a", "run", *(F.col(x).alias(f"{x}_x") for x in ("b", "root", "n", "d", "left")))
    other = ranked.where(2 * F.col("left") >= F.col("d") + c * (F.col("n_a") - F.col("n")) - 1e-6)
    enough = 2 * F.least("left", "left_x") >= F.col("d") + F.col("d_x") - c * (F.col("n") + F.col("n_x")) - 1e-6
    met = one.join(other, ["a", "run"]).where((F.col("root") != F.col("root_x")) & enough)
    return met.select(F.least("b", "b_x").alias("a"), F.greatest("b", "b_x").alias("b")).distinct()
