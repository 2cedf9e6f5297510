"""Finding benchmark texts inside training documents, with some words exchanged.

A mask names the words of a window that count and ignores the others.  Windows
of documents and benchmark texts with equal hashes under a mask are joined.  At
least one mask stays whole in any 11 words of which two are exchanged, and in
any 15 of which three are.  Such a hit only says how a benchmark text would lie
in the document; all words of both are then compared in that place, and the
equal ones decide.  Texts too short for a mask are joined on a hash of all their
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ((0, 1, 2, 4, 5), (0, 1, 6, 8, 9))  # the words of a window that count
SHORT = 10  # benchmark texts of up to so many words are found word for word only
BRIDGE = 10  # differing words that one equal word outweighs, so that chance equals far away don't add up
BROADCAST_ROWS = 1_000_000  # benchmark windows or hits (about 30 MB) up to which they go to the documents instead of the reverse


def _small(rows: DataFrame) -> DataFrame:
    """``rows``, computed once, to be broadcast if there are few."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _words(rows: DataFrame, id_: str, name: str) -> DataFrame:
    """``id_`` and the hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return rows.where("text is not null").select(id_, F.transform(words, lambda w: F.xxhash64(w)).alias(name))


def _windows(rows: DataFrame, id_: str, words: str, at: str) -> DataFrame:
    """Every masked window of the texts: ``id_``, ``n_words``, the window's mask and key, and its place ``at``."""
    last = F.size(words) - 1 - min(mask[-1] for mask in MASKS)
    placed = rows.where(last >= 0).select(id_, words, F.explode(F.sequence(F.lit(0), last)).alias(at))

    def masked(k: int, mask: tuple[int, ...]) -> Column:
        key = F.xxhash64(*(F.get(words, F.col(at) + offset) for offset in mask))
        return F.struct(F.lit(k).alias("mask"), F.when(F.col(at) + mask[-1] < F.size(words), key).alias("key"))

    windows = placed.select(id_, F.size(words).alias("n_words"), at, F.explode(F.array(*(masked(k, mask) for k, mask in enumerate(MASKS)))).alias("w"))
    return windows.select(id_, "n_words", at, "w.*").where("key is not null")


def _equal_words(text: str, other: str) -> Column:
    """Equal words of two texts laid side by side.

    They are counted along the whole texts, but anew where ``BRIDGE`` times as
    many words differ as were equal.
    """

    def step(state: Column, same: Column) -> Column:
        same = F.coalesce(same, F.lit(False))
        weight = F.greatest(state["weight"] + F.when(same, BRIDGE).otherwise(-1), F.lit(0))
        equal = F.when(weight > 0, state["equal"] + same.cast("int")).otherwise(0)
        return F.struct(weight.alias("weight"), equal.alias("equal"), F.greatest(state["most"], equal).alias("most"))

    start = F.struct(*(F.lit(0).alias(c) for c in ("weight", "equal", "most")))
    return F.aggregate(F.zip_with(text, other, lambda a, b: a == b), start, step, lambda state: state["most"])


def _word_for_word(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a short benchmark text as it is."""
    lengths = [r[0] for r in items.select(F.size("item")).distinct().collect()]  # SHORT values at most
    keys = _small(items.select("item_id", F.size("item").alias("item_words"), F.xxhash64("item").alias("key")).distinct())
    placed = _words(docs, "doc_id", "doc").select("doc_id", "doc", F.posexplode("doc").alias("at", "_"))
    run = lambda n: F.when(F.col("at") + n <= F.size("doc"), F.struct(F.lit(n).alias("item_words"), F.xxhash64(F.slice("doc", F.col("at") + 1, n)).alias("key")))
    windows = placed.select("doc_id", F.explode(F.array(*map(run, lengths or [1]))).alias("w")).select("doc_id", "w.*")
    return windows.join(keys, ["item_words", "key"]).select("doc_id", "item_id", F.col("item_words").alias("matched"), "item_words").distinct()


def overlaps(docs: DataFrame, benchmark: DataFrame, words: int = 13, share: float = 0.8, least_words: int = 1) -> DataFrame:
    """Benchmark texts found in documents, one row per pair.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``matched`` (equal words in the best alignment) and ``item_words``,
    where at least ``words`` words match, or ``share`` of a shorter text.  Texts
    of ten words or fewer must stand in the document word for word; those under
    ``least_words`` words are left out.  Null and empty texts match nothing.
    Repeated rows give one result.
    """
    items = _words(benchmark, "item_id", "item").where(F.size("item") >= max(least_words, 1)).distinct()
    short, long = items.where(F.size("item") <= SHORT), items.where(F.size("item") > SHORT)
    found = _aligned(docs, long, words, share)
    return found if short.isEmpty() else found.union(_word_for_word(docs, short))


def _aligned(docs: DataFrame, items: DataFrame, words: int, share: float) -> DataFrame:
    """Documents in which enough words of a benchmark text stand in their places."""
    windows = _small(_windows(items, "item_id", "item", "item_at").withColumnRenamed("n_words", "item_words").distinct())
    hits = _windows(_words(docs, "doc_id", "doc"), "doc_id", "doc", "at").join(windows, ["mask", "key"])
    hits = _small(hits.select("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    hit = _words(docs.join(hits, "doc_id", "left_semi"), "doc_id", "doc").join(hits, "doc_id")
    beside = hit.select("doc_id", "item_id", "item_words", "shift", F.slice("doc", F.greatest("shift", F.lit(0)) + 1, F.col("item_words")).alias("doc"))
    beside = beside.join(items.withColumn("item_words", F.size("item")), ["item_id", "item_words"])
    beside = beside.withColumn("item", F.slice("item", 1 - F.least("shift", F.lit(0)), F.col("item_words")))
    aligned = beside.select("doc_id", "item_id", "item_words", _equal_words("item", "doc").alias("matched"))
    best = aligned.groupBy("doc_id", "item_id", "item_words").agg(F.max("matched").alias("matched"))
    return best.where(F.col("matched") >= F.least(F.lit(words), F.ceil(F.col("item_words") * share))).select("doc_id", "item_id", "matched", "item_words")
