"""A text quality classifier: logistic regression on hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, which keep
a learning rate for each weight and leave most of them at zero.  A score is the
sigmoid of a sparse dot product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.llm.samples import fitted, per_text, sampled
from screenprep.llm.words import runs, word_hashes

BITS = 18  # weights: 2**BITS
LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))
PASSES = 8
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1


def features(text: bytes | None) -> np.ndarray:
    """Weight positions of a text's features; repeated features repeat.

    Features are words and pairs of words, the same for the text without its
    small letters, which leaves capitals and punctuation, and a mark for every
    word that repeats the one before.  Position 0 stands for the text itself.
    """
    words, marks = word_hashes(text or b""), word_hashes((text or b"").translate(None, LETTERS))
    again = np.full(int((words[1:] == words[:-1]).sum()), 1 << 62, np.uint64)
    found = np.concatenate([words, runs(words, 2), runs(marks, 1), runs(marks, 3), again])
    return np.append((found >> np.uint64(64 - BITS)).astype(np.int64), 0)


def train(rows: list[dict]) -> bytes:
    """Weights from rows with ``text`` and a 0/1 ``label``."""
    examples = []
    for row in rows:
        at, times = np.unique(features(row["text"]), return_counts=True)
        examples.append((at, times / np.sqrt(times.sum()), row["label"]))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        for at, x, label in examples:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(slice(None)).astype(np.float32).tobytes()


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> bytes:
    """Learn from the texts (``doc_id``, ``text``) of at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 ``label``; null labels are left out.
    The sample is small enough to be sent to the documents.
    """
    picked = F.broadcast(sampled(labels.where("label is not null").select("doc_id", "label"), most))
    return fitted(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(picked, "doc_id"), train)


def quality_scores(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from 0.5 on) of every whole text.

    A null text counts as empty and gets the score of a text without words.
    Other columns are ignored; an empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        weights = np.frombuffer(model.value, np.float32)

        def judge(text):
            found = features(text)
            total = float(weights[found].sum(dtype=float)) / len(found) ** 0.5
            score = float(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            return score, int(score >= 0.5)

        return judge

    scores = per_text(docs, prepare, "score double, predicted long")
    return scores.withColumn("predicted", F.col("predicted").cast("int"))
