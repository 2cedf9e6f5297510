"""Language identification with one Bloom filter that holds all languages at once.

Every slot of the filter has one bit per language, in as many 64-bit masks as
the number of languages needs.  The masks at an n-gram's slots, combined with
AND, name all languages that contain the n-gram.  Bits are counted per language
over the text, the count expected from false positives is taken off, and the
language with the largest count wins.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenprep.llm.samples import per_text
from screenprep.llm.words import mix
from screenprep.session import ensure_checkpoint_dir

SLOTS = 20  # 2**SLOTS slots
HASHES = 3
SIZES = (2, 3, 4)  # letters in an n-gram, word ends included
PIECE = 1 << 20
LETTERS = re.compile(r"[^\W\d_]+")  # also finds signs such as ² and ½, which are dropped afterwards


def ngrams(text: bytes | None) -> np.ndarray:
    """Hashes of the letter n-grams of a text, in lower case, with one blank between words; empty without letters."""
    text, found = (text or b"").decode("utf-8", "replace"), []
    for at in range(0, len(text), PIECE):
        words = LETTERS.findall(text[at : at + PIECE].lower())
        words = [word for word in (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words) if word]
        if not words:
            continue
        codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        total = codes.copy()
        for n in range(2, max(SIZES) + 1):
            total = total[:-1] * np.uint64(0x110001) + codes[n - 1 :]
            if n in SIZES:
                found.append(total)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _slots(grams: np.ndarray):
    h = mix(grams)
    return [((h >> np.uint64(k * SLOTS)) & np.uint64((1 << SLOTS) - 1)).astype(np.int64) for k in range(HASHES)]


def _counted(texts: DataFrame) -> DataFrame:
    """How often every n-gram, hashed, stands in the texts of every language: ``lang``, ``gram``, ``times``."""

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                grams, times = np.unique(mix(ngrams(text.as_py())), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(times)], names=["lang", "gram", "times"])

    return texts.select("lang", "text").mapInArrow(rows, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))


def fit_language(docs: DataFrame, most: int = 1000) -> bytes:
    """Learn from at most ``most`` texts per language of ``docs`` (``doc_id``, ``text``, ``lang``; null languages are left out).

    An n-gram belongs to every language in which it is at least half as
    frequent as in the language where it is most frequent.  Texts are counted
    where they are; only the filter's slots meet on the driver.  A model takes
    8 MB for every 64 languages, and is small enough to be sent to the documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = docs.where("lang is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked.drop("n")), "doc_id")
    counted = _counted(texts).checkpoint()

    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("times").alias("n")).collect()}
    langs = sorted(totals)
    known = docs.sparkSession.createDataFrame([(x, k, totals[x]) for k, x in enumerate(langs)], "lang string, k int, n long")
    shares = counted.join(F.broadcast(known), "lang").select("gram", "k", (F.col("times") / F.col("n")).alias("share"))
    held = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("k", "share")).alias("in"))  # a row per language at most
    held = held.select("gram", F.explode(F.filter("in", lambda x: x["share"] >= F.col("most") / 2)["k"]).alias("k"))
    slot = lambda j: F.shiftrightunsigned("gram", j * SLOTS).bitwiseAND(F.lit((1 << SLOTS) - 1)).cast("int")
    bits = held.select(F.floor(F.col("k") / 64).cast("int").alias("part"), F.expr("shiftleft(1L, k % 64)").alias("bit"), F.explode(F.array(*map(slot, range(HASHES)))).alias("slot"))
    found = bits.groupBy("part", "slot").agg(F.bit_or("bit").alias("mask")).toPandas()
    masks = np.zeros((max(-(-len(langs) // 64), 1), 1 << SLOTS), np.uint64)
    masks[found["part"].to_numpy(int), found["slot"].to_numpy(int)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return json.dumps(langs).encode() + b"\n" + masks.tobytes()


def identify_language(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    ``score`` (0 to 1) is the winner's share of all languages' counts.  A text
    that is null or has no letter gets ``und`` and 0; one whose n-grams are all
    unknown gets the first language and 0.  Ties go to the first language by
    name.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        head, _, body = model.value.partition(b"\n")
        masks, langs = np.frombuffer(body, np.uint64).reshape(-1, 1 << SLOTS), json.loads(head)
        bits = [(k // 64, np.uint64(1 << k % 64)) for k in range(len(langs))]
        wrong = np.array([(np.count_nonzero(masks[part] & bit) / (1 << SLOTS)) ** HASHES for part, bit in bits])

        def judge(text):
            grams = ngrams(text)
            if not len(grams) or not langs:
                return "und", 0.0
            one, two, three = _slots(grams)
            held = [part[one] & part[two] & part[three] for part in masks]
            counts = np.array([np.count_nonzero(held[part] & bit) for part, bit in bits])
            counts = np.maximum((counts - wrong * len(grams)) / (1 - wrong + 1e-9), 0)
            best = int(counts.argmax())
            return langs[best], float(counts[best] / max(counts.sum(), 1e-9))

        return judge

    return per_text(docs, prepare, "lang_pred string, score double")
