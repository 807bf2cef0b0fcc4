"""Exact nearest neighbours among the rows of a table, without comparing all of them.

Every point belongs to the cell of its nearest pivot. The points of its own
block give a first bound on the distance of its k-th neighbour. By the triangle
inequality only cells whose pivot lies within that bound plus the cell's radius
can hold nearer points, so a point is compared with those cells alone, in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.sources.workdir import checkpoint_root

#: Points that a task compares with as many others, and pivots at most.
BLOCK, PIVOTS = 4000, 1000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def nearest_rows(points: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """(id, neighbours): the ids of the ``k`` nearest other rows of (id, features), nearest first, ties to the smaller id.

    ``features`` are arrays of numbers of one length. With fewer than ``k``
    other rows all of them are returned; a single row has none and is left out.
    """
    checkpoint_root(points.sparkSession)
    count = points.count()
    if count < 2:
        return points.sparkSession.createDataFrame([], "id long, neighbours array<long>")
    pivots = _matrix(points.orderBy(F.xxhash64("id")).limit(min(PIVOTS, -(-count // block))).select("features").toArrow().column(0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _distances(_matrix(batch.column("features")), pivots)
                yield batch.append_column("cell", pa.array(found.argmin(axis=1), pa.int32())).append_column("reach", pa.array(found.min(axis=1)))

    placed = points.select("id", "features").mapInArrow(place, "id long, features array<double>, cell int, reach double").checkpoint()
    # One row per pivot.
    cells = placed.groupBy("cell").agg(F.max("reach").alias("radius"), F.ceil(F.count("*") / block).cast("int").alias("blocks")).checkpoint()
    radius = np.full(len(pivots), -np.inf)
    for r in cells.collect():
        radius[r.cell] = r.radius
    held = placed.join(F.broadcast(cells.drop("radius")), "cell").withColumn("row_block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    def bound(rows: pa.Table) -> pa.Table:
        """Cells that may hold a neighbour, from the distances inside one block."""
        own = _matrix(rows.column("features"))
        # The last place is the row itself.
        limits = [np.partition(_distances(own[a : a + 500], own), k, axis=1)[:, k] if len(own) > k else np.full(len(own[a : a + 500]), np.inf) for a in range(0, len(own), 500)]
        near = _distances(own, pivots) - radius <= np.concatenate(limits)[:, None] * (1 + 1e-9) + 1e-6
        who, where = np.nonzero(near)
        return rows.select(["id", "features"]).take(pa.array(who)).append_column("cell", pa.array(where, pa.int32()))

    asking = held.select("id", "features", "cell", "row_block").groupBy("cell", "row_block").applyInArrow(bound, "id long, features array<double>, cell int")
    asking = asking.checkpoint()
    askers = asking.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("query_blocks"))
    sizes = F.broadcast(cells.drop("radius").join(askers, "cell"))
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    rows = held.drop("blocks").join(sizes, "cell").withColumn("query_block", each("query_blocks"))
    asking = asking.join(sizes, "cell").withColumn("query_block", F.pmod(F.xxhash64("id"), "query_blocks").cast("int")).withColumn("row_block", each("blocks"))

    def compare(rows: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asking):
            points, ids = _matrix(rows.column("features")), rows.column("id").to_numpy()
            for query, own in zip(_matrix(asking.column("features")), asking.column("id").to_numpy()):
                found = np.sqrt(((points - query) ** 2).sum(axis=1))
                found[ids == own] = np.inf
                near = np.flatnonzero(found <= np.partition(found, min(k, len(found)) - 1)[min(k, len(found)) - 1])
                near = near[np.lexsort((ids[near], found[near]))][:k]
                out += [(own, i, d) for i, d in zip(ids[near], found[near]) if d < np.inf]
        columns = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["id", "other", "distance"])

    key = ["cell", "row_block", "query_block"]
    own = lambda df: df.select("id", "features", *key).groupBy(key)
    found = own(rows).cogroup(own(asking)).applyInArrow(compare, "id long, other long, distance double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other")))["other"].alias("neighbours"))
