"""Near-duplicate texts and vectors against comparing every pair."""

import random

import numpy as np
import pytest

from lapsekit.llm.components import components
from lapsekit.llm.embeddings import near_duplicate_vectors
from lapsekit.llm import minhash
from lapsekit.llm.minhash import near_duplicates


def _roots(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, 90), (90, 100), (5, 5), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 61)} | {100: 90}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_block_pairs_are_small_and_meet_once(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 10)
    rows = [("x", k, k >= 30, 30, 60) for k in range(90)]
    placed = minhash.block_pairs(spark.createDataFrame(rows, "band string, set_id long, outside boolean, n_home long, n_outside long"))
    groups = {}
    for r in placed.collect():
        groups.setdefault((r.low, r.high), []).append((r.side, r.set_id))
    assert max(map(len, groups.values())) <= 20
    met = [
        frozenset((a, b)) for (low, high), g in groups.items() for s, a in g for t, b in g if (s, t) == (low, high) and (low != high or a < b)
    ]
    assert len(met) == len(set(met))
    assert set(met) == {frozenset((a, b)) for a in range(30, 90) for b in range(90) if a != b}


@pytest.mark.parametrize("block", [1000, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    draw = random.Random(5)
    texts = []
    for _ in range(25):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(3, 120))]
        for changes in (0, 0, 1, 2, 4, 12):
            other = list(words)
            for _ in range(changes):
                other[draw.randrange(len(other))] = f"v{draw.randrange(3000)}"
            texts.append(" ".join(other))
    texts += [None, "", None, "one", "ONE", "long " * 40_000]
    rows = [(k, t, "x") for k, t in enumerate(texts)]

    def pairs(text):
        w = (text or "").lower().split()
        return set(zip(w, w[1:])) or ({tuple(w)} if w else set())

    sets = [pairs(t) for t in texts]
    linked = [
        (a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = _roots(range(len(sets)), linked)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), expected[k], expected[k] == k) for k, s in enumerate(sets)
    }


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    vectors = [(c + draw.normal(size=16) * scale).tolist() for c in centres for scale in (0, 0, 0.1, 0.25, 0.4, 0.6)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, vectors[0], None), (1004, [None] * 16, 1)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    linked = [(a, b) for a, b in np.argwhere(near).tolist() if a != b and a % 2 == b % 2]
    expected = _roots([r[0] for r in rows], linked)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        k: (sum(a == k for a, _ in linked), expected[k]) for k, _, _ in rows
    }
