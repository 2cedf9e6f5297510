"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

The tokenizer cuts a text into pretokens from left to right, and where one ends
depends only on what follows its start and on the character after its end.  So
if two overlapping chunks share a pretoken boundary, the later chunk continues
there exactly as the whole text would.  The counts are spliced at such a
boundary; while a chunk and the next share none, the chunk is widened.

For the same reason a blank or line feed after a word always starts a pretoken.
Shorter texts are cut there, and every distinct piece is encoded once a task.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 100_000  # characters encoded at a time
OVERLAP = 2_000
KNOWN = 500_000  # pieces whose counts a task remembers
PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_BLANKS = re.compile(r"[^\S \n]")


def _boundaries(encoding, start: int, least: int, end: int) -> dict[int, int]:
    """Position in the text -> number of tokens before it, for the pretoken starts in [least, end)."""
    offsets, words, found = encoding.offsets, encoding.word_ids, {}
    for k in range(len(offsets) - 1, 0, -1):
        at = start + offsets[k][0]
        if at < least:
            break
        if at < end and offsets[k][0] == offsets[k - 1][1] and (words[k] is None or words[k] != words[k - 1]):
            found[at] = k
    return found


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, never encoding much more than ``chunk`` characters at once.

    ``margin`` keeps boundaries away from a chunk's end, where a special string
    or a run of blanks may be cut.
    """
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    margin = 2 + max([0, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, start, skip, width = 0, 0, 0, chunk
    current = encode(0, width)
    while start + width < len(text):
        end = start + width
        behind = _boundaries(current, start, max(end - overlap, start), end - margin)
        later = encode(end - overlap, end - overlap + chunk) if overlap < width else None
        shared = behind.keys() & _boundaries(later, end - overlap, end - overlap + margin, end - margin).keys() if later else ()
        if not shared:
            width, overlap = width * 2, overlap * 2
            current = encode(start, start + width)
            continue
        at = max(shared)
        total += behind[at] - skip
        skip = _boundaries(later, end - overlap, at, at + 1)[at]
        current, start, width = later, end - overlap, chunk
    return total + len(current.ids) - skip


class PieceCounts(dict):
    """Token counts of texts as sums over their pieces; remembers the pieces it has met."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer

    def count(self, text: str) -> int:
        pieces = [text] if OTHER_BLANKS.search(text) else PIECES.findall(text)
        if len(self) > KNOWN:
            self.clear()
        new = [x for x in set(pieces) if x not in self]
        self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(self.__getitem__, pieces))


def _checked(rules: str) -> str:
    """The tokenizer's JSON text, if its pretokens depend on what follows only."""
    kind = json.loads(rules)
    cut = kind["pre_tokenizer"] or {}
    added = [x for x in kind["added_tokens"] if x["lstrip"] or x["rstrip"] or x["single_word"] or re.search(r"\s", x["content"])]
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or kind["normalizer"] or added:
        raise ValueError("only byte-level tokenizers without a normalizer or added blanks can be counted in parts")
    return rules


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every whole text under a byte-level ``tokenizers`` JSON file.

    ``tokenizer_file`` is read where the job starts and defaults to
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.  Returns ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens).  No special tokens are added; special strings inside a text count
    as the library reads them by default.  A null text counts as empty.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        rules = docs.sparkSession.sparkContext.broadcast(_checked(f.read()))

    def load():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(rules.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def rows(batches):
        tokenizer = load()
        known = PieceCounts(tokenizer)
        for batch in batches:
            texts = [x or "" for x in batch["text"].to_pylist()]
            counts = [known.count(x) if len(x) <= CHUNK else count_in_chunks(tokenizer, x) for x in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sizes.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
