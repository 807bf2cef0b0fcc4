"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents are sets of word shingles. Equal sets form a class, and only classes
are compared. Classes that share a band of their MinHash signature are
candidates. For each candidate pair the signatures are compared batch by batch;
a pair is dropped as soon as the posterior probability that it is similar
enough falls under ``miss``. The rest is confirmed on the full sets.

A group of copies shares its bands, so pairs within one are never listed.
First every class is compared with the most central class of each of its
buckets. What these links leave apart is then compared inside the buckets, in
pairs of blocks of bounded size, so that each pair meets once in a bucket, and
only one link between two components is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import pieces, shingles, stored, texts
from lapsekit.llm.components import components
from lapsekit.sources.tables import read_table

BANDS, ROWS = 26, 5
HASHES = BANDS * ROWS
#: Signature values that are compared before the next decision.
BATCH = 26
#: Probability at which a similar pair may be dropped by its signature.
MISS = 1e-4
#: Members of a bucket that one task compares with as many others.
BLOCK = 1000

_random = np.random.default_rng(20240601)
_FACTORS = _random.integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash signature of a set of 64-bit hashes, 16 bits for each of ``HASHES`` functions."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    best = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 512):
        best = np.minimum(best, ((low[k : k + 512, None] ^ _SHIFTS) * _FACTORS).min(axis=0))
    return (best & np.uint32(0xFFFF)).astype(np.uint16).view(np.int16)


def least_matches(similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """(compared, least matches) after each batch of a signature.

    With fewer matches, the posterior probability that the similarity reaches
    the threshold, from a uniform prior, is under ``miss``.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                break
        out.append((n, m))
    return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` / 100."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sets(documents: DataFrame, size: int, whole: bool) -> DataFrame:
    """Per row the size and hash of its shingle set, with the whole set or else its signature."""
    kind = pa.int64() if whole else pa.int16()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sizes, hashes, values = [], [], []
            for text in texts(batch, "text"):
                items = shingles(text, size)
                sizes.append(len(items))
                hashes.append(xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63))
                values.append(items.view(np.int64) if whole else signature(items) if len(items) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(values, pa.list_(kind))],
                ["doc_id", "n_shingles", "set_id", "items"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, n_shingles long, set_id long, items array<{'long' if whole else 'short'}>"
    )


def _whole_sets(documents: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(set_id, items) for the rows (set_id, first_id) in ``wanted``."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    # An id may stand on several rows; the right one has the wanted set.
    return _sets(rows, size, whole=True).join(wanted.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "items")


def _survivors(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures left and right pass every batch."""
    bounds = least_matches(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, HASHES) for name in ("left", "right")
            )
            alive, matches, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, int), 0
            for n, least in bounds:
                matches = matches + (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, matches, done = alive[matches >= least], matches[matches >= least], n
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that are similar enough on their full sets."""
    rows = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return rows.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def block_pairs(members: DataFrame) -> DataFrame:
    """Deals the members of each bucket out to pairs of blocks, ``low`` and ``high``.

    Takes ``n_home`` and ``n_outside``, the bucket's members inside and outside
    its largest component, and ``outside``. Outside members have the first block
    numbers and meet every block; the others meet only outside ones.
    """
    first, rest = (F.ceil(F.col(name) / BLOCK).cast("int") for name in ("n_outside", "n_home"))
    own = F.when(F.col("outside"), F.pmod("set_id", first)).otherwise(first + F.pmod("set_id", rest)).cast("int")
    last = F.when(F.col("outside"), first + rest).otherwise(first) - 1
    return (
        members.withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .drop("other", "n_home", "n_outside")
    )


def _compare_blocks(percent: int):
    """Function that links components within one block of a bucket, or between two."""
    bounds = least_matches(percent / 100)

    def run(table: pa.Table) -> pa.Table:
        signatures = table.column("signature").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, HASHES)
        ids, component = table.column("set_id").to_numpy(), table.column("component").to_numpy().copy()
        side, low, high = table.column("side").to_numpy(), table.column("low")[0].as_py(), table.column("high")[0].as_py()
        sets = table.column("items").combine_chunks()
        band = table.column("band_no")[0].as_py()
        links = []
        for k in np.flatnonzero(side == low):
            alive = np.flatnonzero((component != component[k]) & (side == high) & ((low != high) | (np.arange(len(ids)) > k)))
            # A pair is compared in the first band that it shares.
            earlier = (signatures[alive, : band * ROWS] == signatures[k, : band * ROWS]).reshape(len(alive), band, ROWS)
            alive = alive[~earlier.all(axis=2).any(axis=1)] if band else alive
            matches, done = np.zeros(len(alive), int), 0
            for n, least in bounds:
                matches = matches + (signatures[alive, done:n] == signatures[k, done:n]).sum(axis=1)
                alive, matches, done = alive[matches >= least], matches[matches >= least], n
            own = np.sort(sets[int(k)].values.to_numpy())
            for j in alive[np.argsort(-matches, kind="stable")]:
                if component[j] != component[k] and similar(own, np.sort(sets[int(j)].values.to_numpy()), percent):
                    links.append((ids[k], ids[j]))
                    component[component == component[j]] = component[k]
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Columns (doc_id, n_shingles, component_id, kept), one row per input row.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100. ``component_id``
    is the smallest doc_id that links reach, ``kept`` marks its row. Texts
    with fewer words are one shingle; null and empty texts have no shingle and
    are linked with nothing. Rows that repeat a text are copies of each other,
    also under the same doc_id. A null doc_id never stands for its component.
    """
    signed = stored(_sets(documents, shingle_words, whole=False), "signatures")
    classes = stored(
        signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("items").alias("signature")),
        "classes",
    )
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("signature", i * ROWS + 1, ROWS)))
    members = classes.select("set_id", F.posexplode(bands).alias("band_no", "band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(buckets, "band"), "buckets")

    # The most central class is the one whose buckets are largest.
    central = shared.groupBy("set_id").agg(F.sum("n").alias("rank"))
    pivots = shared.join(central, "set_id").groupBy("band").agg(F.max(F.struct("rank", "set_id")).alias("pivot"))
    pairs = (
        shared.join(pivots, "band")
        .select(F.col("set_id").alias("a"), F.col("pivot.set_id").alias("b"))
        .where("a <> b")
        .distinct()
    )
    signatures = classes.select("set_id", "signature")
    pairs = pairs.join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
    pairs = stored(_survivors(pairs, percent), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes.select("set_id", "first_id"), "set_id")
    links = stored(_confirmed(pairs, stored(_whole_sets(documents, shingle_words, wanted), "sets"), percent), "links")

    # Buckets that still hold several components.
    found = components(links)
    labelled = shared.join(found.toDF("set_id", "root"), "set_id", "left").select(
        "band", "band_no", "set_id", F.coalesce("root", "set_id").alias("component")
    )
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("size"))
    homes = (
        sizes.groupBy("band")
        .agg(F.sum("size").alias("n"), F.count("*").alias("parts"), F.max(F.struct("size", "component")).alias("home"))
        .where("parts > 1")
        .select("band", F.col("home.component").alias("home"), F.col("home.size").alias("n_home"), (F.col("n") - F.col("home.size")).alias("n_outside"))
    )
    mixed = stored(
        block_pairs(labelled.join(homes, "band").withColumn("outside", F.col("component") != F.col("home")).drop("home")),
        "mixed-buckets",
    )
    wanted = mixed.select("set_id").distinct().join(classes, "set_id")
    details = stored(_whole_sets(documents, shingle_words, wanted), "sets").join(signatures, "set_id")
    more = (
        mixed.join(details, "set_id")
        .groupBy("band", "low", "high")
        .applyInArrow(_compare_blocks(percent), "a long, b long")
    )
    roots = components(links.union(more)).toDF("set_id", "root")

    labelled = classes.select("set_id", "first_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    firsts = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_class = labelled.join(firsts, "root").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(of_class, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
