"""Near-duplicate embeddings by iterative quantisation.

A rotation of the principal axes is learned so that the signs of the rotated
vectors form balanced binary codes of small quantisation error. Codes are cut
into parts, and each part is the key of one hash table: similar vectors agree
in at least one part. Vectors that meet in a table are compared by their cosine
in double precision, inside the task that holds the bucket, which returns
counts and one link per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.common import stored
from lapsekit.llm.components import components
from lapsekit.sources.tables import read_table

#: Hash tables are doubled from the first number on, up to the second, until similar vectors meet surely enough.
FEWEST_TABLES, MOST_TABLES = 16, 128
#: Wanted share of pairs at the least cosine that meet in a table.
MEETING = 0.95
#: Bits of a table's keys at least, and the vectors that a key should have at most on average.
LEAST_BITS, KEY_ROWS = 12, 64
#: Rows that the rotations are learned from at most; every row is coded and searched.
FIT_ROWS = 20_000
#: Vectors of one bucket that a task compares with as many others.
BLOCK = 2000
#: Rows up to which a cell is compared together with others.
SMALL_CELL = 64
#: Table entries that a task gets at a time, on average.
GROUP_ROWS = 8000


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs are ``bits`` balanced code bits for unit vectors."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    values = centred @ axes
    size, parts = sample.shape[1], []
    while sum(p.shape[1] for p in parts) < bits:
        turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(values.T @ np.where(values @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        parts.append(axes @ turn)
    return mean, np.hstack(parts)[:, :bits]


def meeting_share(sample: np.ndarray, least: float, mean: np.ndarray, projection: np.ndarray, bits: int, seed: int = 11) -> float:
    """Share of pairs with a cosine of ``least`` that meet in a table.

    Each vector of the sample is paired with one that is turned away from it in a random direction.
    """
    rng = np.random.default_rng(seed)
    away = rng.standard_normal(sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    other = least * sample + np.sqrt(1 - least * least) * away
    equal = ((sample - mean) @ projection >= 0) == ((other - mean) @ projection >= 0)
    return float(equal.reshape(len(sample), -1, bits).all(axis=2).any(axis=1).mean())


def fitted_codes(sample: np.ndarray, rows: int, least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean, projection, bits): rotations for as many tables as ``least`` needs, with keys for ``rows`` vectors."""
    bits = min(max(LEAST_BITS, int(np.ceil(np.log2(max(rows, 1) / KEY_ROWS)))), 30)
    tables = FEWEST_TABLES
    while True:
        mean, projection = learn_rotations(sample, tables * bits)
        if tables >= MOST_TABLES or meeting_share(sample[:2000], least, mean, projection, bits) >= MEETING:
            return mean, projection, bits
        tables *= 2


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as unit vectors of ``size`` components; missing ones count as zero."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = flat
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _coded(vectors: DataFrame, mean: np.ndarray, projection: np.ndarray, part_bits: int) -> DataFrame:
    """Adds ``parts``, the table keys of each vector."""
    weights = 1 << np.arange(part_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (unit_rows(batch.column("embedding"), len(mean)) - mean) @ projection >= 0
            keys = (bits.reshape(len(bits), -1, part_bits) * weights).sum(axis=2).astype(np.int32)
            yield batch.append_column("parts", pa.array(list(keys), pa.list_(pa.int32())))

    return vectors.mapInArrow(run, "class_id long, label string, copies long, embedding array<float>, parts array<int>")


def close_pairs(unit: np.ndarray, cell: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j of rows with equal ``cell``, which is sorted, and a cosine of at least ``least``."""
    starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    ends = np.append(starts[1:], len(cell))
    large = ends - starts > SMALL_CELL
    for start, end in zip(starts[large], ends[large]):
        for k in range(start, end, 256):
            i, j = np.nonzero(unit[k : min(k + 256, end)] @ unit[k:end].T >= least)
            yield i[i < j] + k, j[i < j] + k
    # Small cells are too many for a product each: their rows are paired with those that follow in the cell.
    following = np.repeat(np.where(large, 0, ends), ends - starts) - np.arange(len(cell)) - 1
    following = np.maximum(following, 0)
    for k in range(0, len(cell), 1024):
        n = following[k : k + 1024]
        i = np.repeat(np.arange(k, k + len(n)), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
        yield i[near], j[near]


def _link_cells(least: float, size: int):
    """Function that links the vectors of each cell: a bucket, or two blocks of a large one."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        ids, copies = table.column("class_id").to_numpy(), table.column("copies").to_numpy()
        side, number = table.column("side").to_numpy(), table.column("table_no")[0].as_py()
        two_blocks = table.column("low").to_numpy() != table.column("high").to_numpy()
        unit = unit_rows(table.column("embedding").chunk(0), size)
        parts = table.column("parts").chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))
        pairs = []
        for i, j in close_pairs(unit, table.column("cell").to_numpy(), least):
            # A pair of two blocks has a side in each, and counts in the first table where it meets.
            first = (side[i] != side[j]) | ~two_blocks[i]
            first &= ~(parts[i, :number] == parts[j, :number]).any(axis=1)
            i, j = i[first], j[first]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            pairs.append((i, j))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        while len(i) and (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
        linked = links > 0
        return pa.table([ids[linked], ids[root[linked]], links[linked]], ["a", "b", "n"])

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Columns (vec_id, n_links, component_id, kept), one row per row of (vec_id, embedding, label).

    Vectors are linked where their labels are equal and their cosine is at
    least ``least``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest vec_id that links reach. Vectors that are
    null, empty or zero, or hold null or non-finite components, and rows
    without a label are linked with nothing. Shorter vectors are filled up
    with zeros. The rotations are learned from at most ``fit_rows`` rows, and
    tables are added until pairs at ``least`` made from these rows meet in one
    with a share of ``MEETING``, or there are ``MOST_TABLES``.
    """
    numbers = F.col("embedding").cast("array<float>")
    broken = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~broken & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(
        "vec_id",
        F.when(usable, F.xxhash64("label", numbers)).alias("class_id"),
        F.col("label").cast("string").alias("label"),
        numbers.alias("embedding"),
    )
    classes = stored(
        rows.where("class_id is not null")
        .groupBy("class_id")
        .agg(F.first("label").alias("label"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    size, n_classes = classes.agg(F.max(F.size("embedding")), F.count("*")).first()
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    sample = classes.orderBy(F.xxhash64("class_id")).limit(fit_rows).select("embedding").toArrow()
    mean, projection, bits = fitted_codes(unit_rows(sample.column(0).combine_chunks(), size), n_classes, least)

    coded = _coded(classes.select("class_id", "label", "copies", "embedding"), mean, projection, bits)
    entries = stored(coded, "codes").select("*", F.posexplode("parts").alias("table_no", "part"))
    bucket = ["label", "table_no", "part"]
    sizes = entries.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod("class_id", "blocks").cast("int")
    placed = (
        entries.join(sizes.drop("n"), bucket)
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("class_id", "copies", "embedding", "parts", *bucket, "blocks", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .withColumn("cell", F.xxhash64("label", "part", "low", "high"))
        # Buckets of one block share a group, as most are small; the cells of larger ones have a group each.
        .withColumn("group_no", F.when(F.col("blocks") == 1, F.pmod("cell", F.lit(n_classes // GROUP_ROWS + 1))).otherwise(F.col("cell")))
        .drop("label", "part", "blocks")
    )
    found = stored(placed.groupBy("table_no", "group_no").applyInArrow(_link_cells(least, size), "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    roots = components(found.select("a", "b")).toDF("class_id", "root")

    ids = rows.select("vec_id", "class_id")
    labelled = (
        ids.where("class_id is not null").groupBy("class_id").agg(F.min("vec_id").alias("first_id"))
        .join(roots, "class_id", "left")
        .withColumn("root", F.coalesce("root", "class_id"))
    )
    firsts = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_class = (
        labelled.join(firsts, "root")
        .join(classes.select("class_id", "copies"), "class_id")
        .join(counts, "class_id", "left")
        .select("class_id", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    )
    component = F.when(F.col("class_id").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return ids.join(of_class, "class_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings with equal labels and a cosine of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
