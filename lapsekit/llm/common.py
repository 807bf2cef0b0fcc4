"""Helpers shared by the corpus operators: words, Arrow tasks and stored tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.workdir import job_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Bytes of plain text: ASCII letters in lower case and digits stay, other ASCII characters part words.
PLAIN = bytes(32 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text without ASCII punctuation, with A-Z lower-cased."""
    return text.translate(PLAIN).split()


def words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs free of ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """64-bit hashes of words; equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ordered pair of hashes."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words.

    A text with fewer words is one shingle of all its words; a text without
    words has none.
    """
    h = word_hashes(words(text))
    if not len(h):
        return h
    size = min(size, len(h))
    out = h[: len(h) - size + 1]
    for k in range(1, size):
        out = pair_hashes(out, h[k : len(h) - size + 1 + k])
    return np.unique(out)


def texts(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.binary()).to_pandas().str.len().fillna(0).to_numpy()
        part = (np.cumsum(sizes) // limit).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each write when that write ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written like ``stored`` does it, and deleted when the block ends."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    with short_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    Later steps then start from files that outlive any executor, and the
    shuffles that made them are deleted at once.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    with short_shuffles(spark):
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
