"""Seeded exact-size sampling: size, multiplicity and partition independence."""

from __future__ import annotations

from collections import Counter

from lapsekit.operators.cleaning import sample_rows


def _table(spark, parts):
    # Made-up rows for the test, one of them repeated 300 times.
    rows = [(i % 37, f"r{i % 37}") for i in range(500)] + [(999, "hot")] * 300
    return spark.createDataFrame(rows, "k long, v string").repartition(parts)


def test_exact_size_and_multiplicity(spark):
    df = _table(spark, 5)
    got = [tuple(r) for r in sample_rows(df, 100, seed=42).collect()]
    assert len(got) == 100
    available = Counter(tuple(r) for r in df.collect())
    for row, count in Counter(got).items():
        assert count <= available[row]


def test_same_rows_whatever_the_partitioning(spark):
    a = Counter(tuple(r) for r in sample_rows(_table(spark, 3), 60, seed=7).collect())
    b = Counter(tuple(r) for r in sample_rows(_table(spark, 11), 60, seed=7).collect())
    assert a == b


def test_small_table_returns_everything(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    got = Counter(tuple(r) for r in sample_rows(df, 10).collect())
    assert got == Counter({(1, "a"): 2, (2, "b"): 1})


def test_hot_row_share_is_roughly_proportional(spark):
    df = _table(spark, 4)
    got = Counter(tuple(r) for r in sample_rows(df, 400, seed=1).collect())
    hot = got[(999, "hot")]
    assert 100 < hot < 200


def test_partitioning_does_not_change_the_sample(spark):
    df = _table(spark, 6)
    one = Counter(tuple(r) for r in sample_rows(df, 300, seed=3).collect())
    other = Counter(tuple(r) for r in sample_rows(df.repartition(13), 300, seed=3).collect())
    assert one == other and sum(one.values()) == 300
