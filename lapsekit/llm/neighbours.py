"""Nearest neighbours through a hierarchical k-means tree.

The tree is learned from a bounded sample and splits space into leaves; every
vector belongs to the leaf that it reaches by going to the nearest centre at
each node. A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the one with the nearest centre is opened next. How
many leaves a query visits is calibrated: the true neighbours of some vectors
are found by comparing these with all rows, and visits are widened until the
visited leaves hold the wanted share of them.

Queries and indexed rows meet in groups of leaves of bounded size, so neither a
crowded leaf nor a popular one fills a task. A task goes through the leaves that
a query visits and passes on only the nearest rows of them all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.llm.common import stored
from lapsekit.sources.tables import read_table

#: Rows that the tree is learned from at most; every row is indexed.
FIT_ROWS = 20_000
#: Children of a node, rows that a leaf should hold, and sampled rows that it needs at least.
BRANCHES, LEAF_ROWS, LEAF_SAMPLE = 8, 500, 20
#: Vectors whose true neighbours calibrate the search, and the share of these to be found.
PROBES, RECALL = 300, 0.95
#: Bytes of indexed vectors, and of queries, that one task compares at a time.
GROUP_BYTES, QUERY_BYTES = 32 << 20, 4 << 20


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of ``size`` components; missing ones count as zero."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two tables, up to rounding."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def centres_of(rows: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``count`` clusters of ``rows`` (Lloyd's algorithm)."""
    centres = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(rounds):
        nearest = squares(rows, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Tree:
    """Nodes by number: the centres and numbers of their children. Nodes without children are leaves."""

    centres: list[np.ndarray | None] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, rows: np.ndarray, most: int, rng: np.random.Generator) -> int:
        """Adds the subtree that splits ``rows`` until no leaf has more than ``most``, and returns its number."""
        number = len(self.centres)
        self.centres.append(None)
        self.children.append([])
        if len(rows) > most:
            centres = centres_of(rows, min(BRANCHES, len(rows)), rng)
            # Equal rows can't be split.
            if len(centres) > 1:
                nearest = squares(rows, centres).argmin(axis=1)
                used = np.unique(nearest)
                if len(used) > 1:
                    self.centres[number] = centres[used]
                    self.children[number] = [self.grow(rows[nearest == k], most, rng) for k in used]
        return number

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each row."""
        out = np.zeros(len(rows), np.int32)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if not self.children[node] or not len(own):
                out[own] = node
                continue
            nearest = squares(rows[own], self.centres[node]).argmin(axis=1)
            waiting += [(child, own[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
                continue
            for distance, child in zip(squares(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))


def nearest_rows(
    queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, bound: np.ndarray | float = np.inf
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's position, positions, distances) of the ``k`` nearest rows of each query but those with its own id.

    Ties go to the smaller id. Rows beyond ``bound`` are left out. A first
    choice by products is settled by exact differences.
    """
    bound = np.broadcast_to(bound, len(queries))
    place = min(k, len(rows)) - 1
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        rough = squares(part, rows)
        rough[own[start : start + 256, None] == ids] = np.inf
        last = np.minimum(np.partition(rough, place, axis=1)[:, place], bound[start : start + 256] ** 2)
        slack = 1e-9 * ((part * part).sum(axis=1) + (rows * rows).sum(axis=1).max())
        for q, limit in enumerate(last + slack):
            near = np.flatnonzero((rough[q] <= limit) & (rough[q] < np.inf))
            exact = np.sqrt(((rows[near] - part[q]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], exact))[:k]
            yield start + q, near[order], exact[order]


@dataclass
class Index:
    """Indexed rows (vec_id, vector, leaf), the tree, and what calibration found."""

    rows: DataFrame
    tree: Tree
    size: int
    visits: int
    recall: float


def _true_leaves(rows: DataFrame, probes: np.ndarray, ids: np.ndarray, size: int, k: int) -> dict[int, list[int]]:
    """Leaves that hold the ``k`` nearest rows of each probe, from comparing the probes with all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in probes]
        for batch in batches:
            own, leaves = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy()
            for q, near, exact in nearest_rows(probes, rows_of(batch.column("vector"), size), own, ids, k):
                best[q] = sorted(best[q] + list(zip(exact.tolist(), own[near].tolist(), leaves[near].tolist())))[:k]
        found = [{"probe": q, "distance": d, "vec_id": i, "leaf": leaf} for q, rows_ in enumerate(best) for d, i, leaf in rows_]
        yield pa.RecordBatch.from_pylist(found, pa.schema([("probe", pa.int32()), ("distance", pa.float64()), ("vec_id", pa.int64()), ("leaf", pa.int32())]))

    found = rows.mapInArrow(run, "probe int, distance double, vec_id long, leaf int")
    out: dict[int, list[int]] = {}
    for r in _first(found, "probe", ["distance", "vec_id"], k).collect():
        out.setdefault(r.probe, []).append(r.leaf)
    return out


def _first(rows: DataFrame, key: str, order: list[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key, with their ``rank``; each task passes on no more than ``k`` of a key."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    broken = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(embedding, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int = 10, recall: float = RECALL, fit_rows: int = FIT_ROWS, leaf_rows: int = LEAF_ROWS) -> Index | None:
    """Indexes rows (vec_id, embedding) for searches of ``k`` neighbours; None if no row can take part.

    The tree is learned from ``fit_rows`` rows at most. Of equal vectors only
    the ``k`` + 1 smallest ids are indexed, as no search can return more.
    """
    numbers = F.col("embedding").cast("array<double>")
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows = stored(_first(whole.distinct(), "vector", ["vec_id"], k + 1).drop("rank"), "vectors")
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return None
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).toArrow().combine_chunks()
    ids, points = sample.column("vec_id").to_numpy(), rows_of(sample.column("vector").combine_chunks(), size)
    tree = Tree()
    tree.grow(points, max(LEAF_SAMPLE, leaf_rows * len(points) // count), np.random.default_rng(11))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves(rows_of(batch.column("vector"), size))))

    indexed = stored(rows.mapInArrow(place, "vec_id long, vector array<double>, leaf int"), "indexed-vectors")
    probes, own = points[:PROBES], ids[:PROBES]
    ranks = []
    for probe, leaves in _true_leaves(indexed, probes, own, size, k).items():
        rank = {leaf: n for n, leaf in enumerate(tree.walk(probes[probe]), 1)}
        ranks += [rank[leaf] for leaf in leaves]
    # Widened until the visited leaves hold enough of the true neighbours.
    ranks = np.sort(ranks)
    visits = int(ranks[int(np.ceil(recall * len(ranks))) - 1]) if len(ranks) else 1
    return Index(indexed, tree, size, visits, float((ranks <= visits).mean()) if len(ranks) else 1.0)


FOUND = "query_id long, vec_id long, score double"


def grouped(sizes: dict[int, int], most: int) -> dict[int, tuple[int, int]]:
    """Group and number of blocks of each leaf: neighbours share a group of at most ``most`` rows, larger leaves are cut."""
    out, group, held = {}, 0, 0
    for leaf, n in sorted(sizes.items()):
        if held and held + n > most:
            group, held = group + 1, 0
        out[leaf] = group, -(-n // most)
        held += n
    return out


def _compare(size: int, k: int):
    """Function that finds the nearest rows of a group for each query, in the leaves that the query visits."""

    def run(rows: pa.Table, asking: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf").combine_chunks()
        held, held_ids = rows_of(rows.column("vector").combine_chunks(), size), rows.column("vec_id").to_numpy()
        asked, own = rows_of(asking.column("vector").combine_chunks(), size), asking.column("vec_id").to_numpy()
        visited = asking.column("leaves").combine_chunks()
        who, where = np.repeat(np.arange(len(own)), np.diff(visited.offsets.to_numpy())), visited.flatten().to_numpy()
        best = {q: (np.empty(0), np.empty(0, np.int64)) for q in range(len(own))}
        bound = np.full(len(own), np.inf)
        leaves, starts = np.unique(rows.column("leaf").to_numpy(), return_index=True)
        for leaf, a, b in zip(leaves, starts, [*starts[1:], len(held)]):
            here = who[where == leaf]
            for q, near, exact in nearest_rows(asked[here], held[a:b], held_ids[a:b], own[here], k, bound[here]):
                if len(near):
                    q = here[q]
                    scores, ids = np.append(best[q][0], exact), np.append(best[q][1], held_ids[a:b][near])
                    order = np.lexsort((ids, scores))[:k]
                    best[q] = scores[order], ids[order]
                    if len(order) == k:
                        bound[q] = scores[order[-1]]
        columns = [np.repeat(own, [len(x) for x, _ in best.values()])]
        columns += [np.concatenate([np.empty(0, kind), *(x[n] for x in best.values())]) for n, kind in ((1, np.int64), (0, float))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return run


def search(index: Index, queries: DataFrame, k: int = 10, group_bytes: int = GROUP_BYTES, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` nearest indexed rows of each query (vec_id, embedding) but those with its own id.

    Columns query_id, rank, vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. With fewer than ``k`` other rows
    all of them are returned. Queries without an id, and vectors that are null,
    zero or hold null or non-finite components find nothing; queries that
    repeat are searched once. Vectors that share an id are rows of their own:
    each can be found, and the searches with them give one result.
    """
    tree, size, visits = index.tree, index.size, index.visits
    # One row per leaf of the tree.
    sizes = {r.leaf: r["count"] for r in index.rows.groupBy("leaf").count().collect()}
    groups = grouped(sizes, max(1, group_bytes // (8 * size)))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            who, where, leaves = [], [], []
            for q, query in enumerate(rows_of(batch.column("vector"), size)):
                seen, own = 0, {}
                for number, leaf in enumerate(tree.walk(query)):
                    if number >= visits and seen > k:
                        break
                    if leaf in sizes:
                        seen += sizes[leaf]
                        own.setdefault(groups[leaf][0], []).append(leaf)
                who += [q] * len(own)
                where += own.keys()
                leaves += own.values()
            batch = batch.take(pa.array(who, pa.int64())).append_column("group_no", pa.array(where, pa.int32()))
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))

    numbers = F.col("embedding").cast("array<double>")
    wanted = queries.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"))
    wanted = wanted.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).distinct()
    visiting = stored(wanted.mapInArrow(walk, "vec_id long, vector array<double>, group_no int, leaves array<int>"), "visits")

    spark = index.rows.sparkSession
    blocks = spark.createDataFrame([(leaf, *rest) for leaf, rest in groups.items()], "leaf int, group_no int, row_blocks int")
    asked = visiting.groupBy("group_no").agg(F.ceil(F.count("*") * 8 * size / query_bytes).cast("int").alias("query_blocks"))
    of_groups = blocks.groupBy("group_no").agg(F.max("row_blocks").alias("row_blocks")).join(asked, "group_no")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(F.broadcast(of_groups), "group_no").withColumn(own, F.pmod(F.xxhash64("vec_id"), own).cast("int")).withColumn(other, each)

    cell = ["group_no", "row_blocks", "query_blocks"]
    rows = index.rows.join(F.broadcast(blocks.drop("row_blocks")), "leaf")
    found = (
        dealt(rows, "row_blocks", "query_blocks").groupBy(cell)
        .cogroup(dealt(visiting, "query_blocks", "row_blocks").groupBy(cell))
        .applyInArrow(_compare(size, k), FOUND)
    )
    return _first(found, "query_id", ["score", "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other rows of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    index = build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search(index, vectors.where("vec_id % 100 = 0"))
