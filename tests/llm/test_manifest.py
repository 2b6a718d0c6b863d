"""The manifest against the definition of its tree in plain Python, on small made-up records."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from locusforge.llm import manifest, sha256


def h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and the siblings of each leaf on its way there."""
    nodes, siblings, where = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(nodes)))
            siblings[leaf].append([(nodes[k], k < at) for k in run if k != at])
        nodes = [h(nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        where = [at // 3 for at in where]
    return nodes[0], siblings


def fold(digest, siblings):
    for level in siblings:
        digest = h([d for d, left in level if left] + [digest] + [d for d, left in level if not left])
    return digest


def test_hashing_equals_the_standard_library():
    assert b"".join(sha256.to_bytes(sha256.finish(sha256.fresh(1), [0]))).hex() == hashlib.sha256(b"").hexdigest()
    one, two = h(["one"]), h(["two"])
    text = sha256.as_text(sha256.from_bytes(np.frombuffer(bytes.fromhex(one + two), np.uint8).reshape(2, 32)))
    state = sha256.take_in(sha256.take_in(sha256.fresh(1), text[:1]), text[1:])
    assert sha256.to_bytes(sha256.finish(state, [2])).tobytes().hex() == h([one, two])


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_the_plain_tree(spark, levels):
    # Low blocks make the trees of a few records pass through several of them.
    dice = random.Random(levels)
    rows = [(i, s, h([str(i)]), h([str(i if dice.random() < 0.5 else -i - 1)]), "x")
            for i, s in enumerate(dice.choice([None, "b", "b", "b", "B", "é", "", "c1", "c2", "c3", "c4"]) for _ in range(130))]
    dice.shuffle(rows)
    records = spark.createDataFrame(rows, "doc_id long, source string, leaf string, candidate string, tree string")
    got = {r.doc_id: r for r in manifest.manifest(records, levels).collect()}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        records = sorted(r for r in rows if r[1] == s)
        trees[s] = records, *plain_tree([r[2] for r in records])
    root, above = plain_tree([trees[s][1] for s in sources])
    assert len(got) == len(rows)
    for s, up in zip(sources, above):
        records, subroot, siblings = trees[s]
        for (doc_id, _, leaf, candidate, _), own in zip(records, siblings):
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
            assert r.proof_sha256 == h([d for level in own + up for d, _ in level])
            assert r.folded_root == fold(candidate, own + up) and r.verified == (leaf == candidate)


def test_records_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "é", None), (None, None, "")], "doc_id long, text string, lang string")
    got = [r.d for r in docs.select(manifest.record_digest("doc_id", "text", "lang").alias("d")).collect()]
    assert got == [h(["1:1", "2:é", "-"]), h(["-", "-", "0:"])]
    one = spark.createDataFrame([(7, None, h(["a"]), h(["a"]))], "doc_id long, source string, leaf string, candidate string")
    r = manifest.manifest(one).first()
    assert r.root == r.subroot == r.leaf == r.folded_root and r.verified and r.proof_sha256 == h([])
    same = manifest.manifest(one.union(one)).collect()
    assert len(same) == 2 and all(r.verified for r in same)
    assert manifest.manifest(one.limit(0)).collect() == []
