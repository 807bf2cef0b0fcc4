"""Nearest neighbours against comparing every pair."""

import numpy as np
import pytest

from lapsekit.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, leaf string"


def brute_force(rows, queries, k):
    out = {}
    for q in queries:
        own = np.array(dict(rows)[q])
        near = sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in rows if i != q)[:k]
        out[q] = [(i, d) for d, i in near]
    return out


def found_by_query(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("group_bytes, query_bytes", [(1 << 20, 1 << 20), (64 * 50, 64 * 7)])
def test_full_recall_equals_brute_force(spark, group_bytes, query_bytes):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 8))
    vectors[300:500] = vectors[0]
    vectors[500:550] = vectors[1] + draw.normal(size=(50, 8)) * 1e-3
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, []), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA)
    index = neighbours.build_index(table, recall=1.0, leaf_rows=40)
    assert len(index.tree.centres) > 10
    # All leaves are visited, so that nothing is left to chance.
    index.visits = len(index.tree.centres)
    found = found_by_query(neighbours.search(index, table.where("vec_id % 20 = 0 or vec_id > 999"), 10, group_bytes, query_bytes))
    expected = brute_force(rows, range(0, 600, 20), 10)
    assert found.keys() == expected.keys()
    for q, near in expected.items():
        assert [i for i, _ in found[q]] == [i for i, _ in near]
        assert np.allclose([d for _, d in found[q]], [d for _, d in near], rtol=1e-12, atol=0)


def test_calibrated_recall_holds_for_other_queries(spark):
    draw = np.random.default_rng(8)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(4000, 12)))]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    index = neighbours.build_index(table, leaf_rows=50)
    assert index.recall >= 0.95
    assert 1 <= index.visits < sum(not c for c in index.tree.children)
    found, expected = found_by_query(neighbours.search(index, table.where("vec_id % 40 = 0"))), brute_force(rows, range(0, 4000, 40), 10)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in near}) for q, near in expected.items()]
    assert sum(hits) >= 0.9 * 10 * len(hits)


def test_few_rows_return_all_candidates(spark):
    table = spark.createDataFrame([(k, [1.0, float(k)], "") for k in range(4)], SCHEMA)
    found = found_by_query(neighbours.search(neighbours.build_index(table), table))
    assert found[0] == [(1, 1.0), (2, 2.0), (3, 3.0)] and len(found) == 4


def test_tables_without_usable_rows(spark, tmp_path):
    table = spark.createDataFrame([(1, None, ""), (2, [0.0], "")], SCHEMA)
    assert neighbours.build_index(table) is None
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert neighbours.nearest_embeddings(spark, str(tmp_path)).count() == 0
