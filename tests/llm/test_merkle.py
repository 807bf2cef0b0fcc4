"""Manifests against trees built from lists."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lapsekit.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k : k + 8])) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, k):
    out = []
    for level in levels[:-1]:
        run = level[k // 8 * 8 : k // 8 * 8 + 8]
        out.append((run[: k % 8], run[k % 8 + 1 :]))
        k //= 8
    return out


def expected(rows):
    groups = {}
    for tree, key, digest, now in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(tree, []).append((key, digest, now))
    trees = [tree_levels([d for _, d, _ in members]) for members in groups.values()]
    top = tree_levels([t[-1][0] for t in trees])
    out = []
    for number, members in enumerate(groups.values()):
        for k, (key, digest, now) in enumerate(members):
            path = siblings(trees[number], k) + siblings(top, number)
            found = now or digest
            for left, right in path:
                found = sha("".join([*left, found, *right]))
            proof = sha("".join(x for left, right in path for x in left + right))
            out.append((key, digest, trees[number][-1][0], top[-1][0], proof, found, found == top[-1][0]))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_trees(spark, levels):
    draw = random.Random(4)
    sizes = {None: 3, "a": 1, "b": 8, "c": 9, "é": 65, "": 2, "Z": 600} | {f"t{k}": 1 for k in range(20)}
    rows = [(t, key, sha(f"{t}{key}"), sha(f"{key}!") if draw.random() < 0.3 else None) for t, n in sizes.items() for key in draw.sample(range(10_000), n)]
    rows += rows[:2]
    found = merkle.prove_rows(spark.createDataFrame(rows, "tree string, id long, digest string, now string"), levels)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_single_row_is_the_root(spark):
    row = merkle.prove_rows(spark.createDataFrame([("x", 1, "d", None)], "tree string, id long, digest string, now string")).first()
    assert (row.subroot, row.root, row.folded_root, row.verified, row.proof_sha256) == ("d", "d", "d", True, sha(""))


def test_empty_table(spark):
    assert merkle.prove_rows(spark.createDataFrame([], "tree string, id long, digest string, now string")).count() == 0


def test_row_digest_counts_bytes_and_marks_nulls(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string")
    assert row.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("1:7-2:é")


def test_versions_share_untouched_nodes():
    node = merkle.grown([str(k) for k in range(64)], 2)
    other = merkle.version(node, 9, 2, "new")
    assert [a is b for a, b in zip(node.children, other.children)] == [k != 1 for k in range(8)]
    assert [a is b for a, b in zip(node.children[1].children, other.children[1].children)] == [k != 1 for k in range(8)]


def test_changed_documents_are_found(spark, tmp_path):
    texts = {k: "Upper" if k % 2 else "lower" for k in range(40)} | {40: None}
    rows = [(k, t, "en", "web", 5) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.verified for r in merkle.check_documents(spark, str(tmp_path)).collect()}
    assert found == {k: t != "Upper" or zlib.crc32(str(k).encode()) % 3 != 0 for k, t in texts.items()}
