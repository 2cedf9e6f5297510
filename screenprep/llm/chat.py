"""Formatting conversations with a chat template that is only known as a function.

The template renders successive prefixes of a conversation.  What one turn adds
to the text before it is that turn's span; if the earlier text changes, the
template rewrites history and the turn is reported.  A second rendering with a
probe as the turn's text shows where the text lies inside the span, which gives
the loss mask.

Whole prefixes are rendered, so a template may look at any earlier turn.  For a
template known to look at a few earlier turns only, a caller can have just those
rendered again: then a conversation of any length takes time in proportion to
its turns, and a task holds a few turns at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[dict]], str]

PROBE = "\x00"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    """Text in which no ``<|`` is left: every run ``<``, backslashes, ``|`` gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(messages: list[dict]) -> str:
    """The default template: start mark, role, line feed, text, end mark and line feed for each turn."""
    role = lambda x: escaped(x).replace("\\", "\\\\").replace("\n", "\\n")
    return "".join(f"<|im_start|>{role(m['role'])}\n{escaped(m['content'])}<|im_end|>\n" for m in messages)


def read_turn(span: str) -> tuple[str, str]:
    """Role and text of a turn that ``marked_turns`` rendered."""
    role, text = TURN.fullmatch(span).groups()
    return unescaped(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescaped(text)


def format_turns(turns: DataFrame, template: Template = marked_turns, looks_back: int | None = None, learned: str = "assistant") -> DataFrame:
    """One row per turn with its span of the formatted conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by ``turn`` (nulls first), ties by role and
    text; repeated rows stay.  Null roles and texts count as empty.

    ``looks_back`` is the number of earlier turns that what ``template`` makes
    of a turn depends on; without it, all earlier turns are rendered each time.
    ``marked_turns`` needs none, so 1 is enough for it.

    Returns ``conv_id``, ``position`` (from 0), ``span``, ``loss_start`` and
    ``loss_end`` (code points inside the span that a model learns: the text of
    ``learned`` turns, else null) and ``stable``.  If the template changed
    earlier text at a turn, ``stable`` is false and its span is null.  The spans
    of a conversation, joined in order, are its formatted text.  Rows of a
    conversation are in one partition, in order.
    """

    def rows(batches: Iterator[pa.RecordBatch]):
        conversation, position, recent = object(), 0, deque(maxlen=looks_back)
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, position = conv_id, 0
                    recent.clear()
                earlier, turn = list(recent), {"role": role, "content": text}
                before = template(earlier) if earlier else ""
                after = template([*earlier, turn])
                stable, loss = after.startswith(before), (None, None)
                if stable and role == learned:
                    probed = template([*earlier, {"role": role, "content": PROBE}])
                    start = probed.index(PROBE, len(before))
                    loss = (start - len(before), len(after) - (len(probed) - start - 1) - len(before))
                out.append((conv_id, position, after[len(before) :] if stable else None, *loss, stable))
                recent.append(turn)
                position += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _SPANS.types)], schema=_SPANS)

    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = filled.repartition(n, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(rows, "conv_id long, position long, span string, loss_start long, loss_end long, stable boolean")


_SPANS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("span", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("stable", pa.bool_())])


def formatted_digests(spans: DataFrame) -> DataFrame:
    """Digests of conversations read back from spans that ``format_turns`` made with its default template.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text
    and line feed of every turn), ``loss_chars`` and ``loss_sha256`` (the text
    under the loss mask, without escapes) and ``formatted_chars``.  A digest
    needs a conversation's turns in order, so they pass through one task, which
    keeps none of them.
    """

    def rows(batches: Iterator[pa.RecordBatch]):
        state = None
        for batch in batches:
            done = []
            for conv_id, span, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "span", "loss_start", "loss_end"))):
                if state is None or state[0] != conv_id:
                    done += [state] if state else []
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(span)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if start is not None:
                    learned = unescaped(span[start:end])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(span)
            yield _digests(done)
        yield _digests([state] if state else [])

    return spans.mapInArrow(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(states: list[list]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.string() if "sha" in x else pa.int64() for x in names]
    columns = [[s[k].hexdigest() if "sha" in x else s[k] for s in states] for k, x in enumerate(names)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)
