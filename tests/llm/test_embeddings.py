"""Near-duplicate vectors where all vectors point much the same way."""

import numpy as np

from lapsekit.llm import embeddings


def test_pairs_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((1500, 32)) + 1.2
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    turned = rng.standard_normal(base.shape)
    turned -= (turned * base).sum(axis=1, keepdims=True) * base
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    vectors = np.vstack([base, 0.94 * base + np.sqrt(1 - 0.94**2) * turned]).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.9 * links.sum() and links.sum() >= 3000


def test_keys_grow_with_the_rows():
    sample = np.random.default_rng(4).standard_normal((500, 16))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    assert [embeddings.fitted_codes(sample, n, 0.93)[2] for n in (0, 200_000, 64 << 20)] == [12, 12, 20]
