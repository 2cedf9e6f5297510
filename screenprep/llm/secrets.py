"""Finding secrets in documents, and telling live ones from examples that everybody copies.

Passwords, access keys and long hexadecimal strings are found by their form.
Other long random strings are candidates only.  The corpus decides about them:
the hash of every found value is counted over all documents by the distinct
repositories and owners that hold it.  What many owners hold was copied from
some manual; a string that few hold looks like a credential of theirs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenprep.session import ensure_checkpoint_dir

KINDS = ("assign", "access", "hex", "random")  # in the order in which spans with one start are listed
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
LEAST_ASSIGNED = 6  # characters of an assigned value
LEAST_VARIED = 12  # different characters of a random string

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])


def spans(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and the value's hash of everything in ``text`` that may be a secret, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), kind, m.end(), m[0]) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    found.sort()
    starts, ends = [x[0] for x in found], list(accumulate((x[2] for x in found), max))
    for m in RANDOM.finditer(text):
        before = bisect_left(starts, m.end())
        apart = not before or ends[before - 1] <= m.start()
        if apart and len(set(m[0])) >= LEAST_VARIED and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    hashed = lambda value: int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)
    return sorted((start, kind, end, hashed(value)) for start, kind, end, value in found)


def _scanned(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end", "value"), x)) for x in spans(text.as_py() or "")] for text in batch["text"]]
            columns = [batch[c] for c in ("doc_id", "repository", "owner")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(_SPAN))], names=["doc_id", "repository", "owner", "spans"])

    schema = "doc_id long, repository string, owner string, spans array<struct<start:long,kind:int,end:long,value:long>>"
    return docs.mapInArrow(rows, schema)


def secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", copied_from: int = 5) -> DataFrame:
    """The secrets of every document: ``doc_id`` and the array ``secrets``, in order of place.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``repository``
    and ``owner``; others are ignored.  A secret has ``start`` and ``end`` (code
    points, end exclusive), ``kind`` (one of ``KINDS``), and how many
    ``repositories`` and ``owners`` hold its value anywhere.  ``copied`` is true
    for a value held by ``copied_from`` owners or more.  Random strings are
    reported only where they aren't copied; the other kinds always.

    A null or empty text has none, and its array is empty.  Null repositories
    and owners count as none.  Repeated rows each give a row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"), "text")
    found = _scanned(text).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    held = each.groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = each.join(held, "value").withColumn("copied", F.col("owners") >= copied_from)
    judged = judged.where((F.col("span.kind") != KINDS.index("random")) | ~F.col("copied"))
    secret = F.struct("span.start", "span.kind", "span.end", "repositories", "owners", "copied")
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    named = lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"),
        s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["copied"].alias("copied"),
    )
    all_ = found.select("row", "doc_id").join(listed, "row", "left")
    empty = F.array().cast("array<struct<start:long,end:long,kind:string,repositories:long,owners:long,copied:boolean>>")
    return all_.select("doc_id", F.coalesce(F.transform("secrets", named), empty).alias("secrets"))
