"""The dataset manifest against one plain tree a group.  Received rows are altered for the test."""

from hashlib import sha256

import pytest

from screenprep.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree int, digest string"
sha = lambda text: sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k : k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def plain(rows, received):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[s]]) for s in order]
    top, found = tree([t[-1][0] for t in trees]), []
    for k, source in enumerate(order):
        for at, row in enumerate(groups[source]):
            folded, proof = leaf(received.get(row[0], row)), ""
            for levels, place in ((trees[k], at), (top, k)):
                for level in levels[:-1]:
                    first = place - place % 3
                    left, right = "".join(level[first:place]), "".join(level[place + 1 : first + 3])
                    folded, proof, place = sha(left + folded + right), proof + left + right, place // 3
            found.append((row[0], leaf(row), trees[k][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(found)


def audit(spark, rows, received):
    table = lambda rows: spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = manifest.audited(table(rows).repartition(3), table(received.values()), COLUMNS).collect()
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, "".join(r.proof), r.folded_root, r.verified) for r in found)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    names = ["b"] * 60 + ["é", "a", None, "", "z"] + [f"s{k}" for k in range(12)]
    rows = [(k * 7 % 101, names[k % len(names)], None if k % 9 == 0 else f"line\n{k}é" * (k % 5)) for k in range(101)]
    rows += [rows[0], rows[0], (200, "long", "word " * 100_000)]
    received = {r[0]: (r[0], r[1], (r[2] or "") + "!") for r in rows if r[0] % 4 == 1}
    want = plain(rows, received)
    assert audit(spark, rows, received) == want
    assert {r[0] for r in want if not r[-1]} == set(received)


def test_one_row_and_none(spark):
    rows = [(1, None, None)]
    assert audit(spark, rows, {}) == plain(rows, {}) == [(1, leaf(rows[0]), leaf(rows[0]), leaf(rows[0]), "", leaf(rows[0]), True)]
    assert audit(spark, [], {}) == []
