"""Gradient-boosted trees for several fits over the same rows at once.

MLlib's ``GBTClassifier`` starts Spark jobs for every level of every tree of
every fit. Here all fits grow their next trees together. The rows stay in
cached blocks. While a node holds many rows, the blocks only add up sums for
each feature and bin, from which its best split follows. Once a node holds at
most ``ROWS_PER_NODE`` rows, they are shuffled to one task, which grows the
rest of the tree below it. So a tree takes a few jobs for all fits, and no task
holds all rows of a larger fit. A fit with no more rows than such a node keeps
them in its task for all rounds, and so takes one job instead of one a round.

The trees are those of MLlib: logistic loss, a first tree fitted to the labels,
later ones to the gradients, and splits that lower the variance most. The
results are MLlib models.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.workdir import checkpoint_root, job_folder

#: Rows of one cached block.
ROWS_PER_BLOCK = 25_000
#: Rows of a node below which one task grows the rest of the tree.
ROWS_PER_NODE = 100_000
#: Values of a feature that a block names to find the bins.
SUMMARY = 10_000

#: Columns of a tree's table of nodes; ``feature`` is -1 for leaves, and rows up to bin ``limit`` go left.
WEIGHT, TOTAL, SQUARES, ROWS, GAIN, LEFT, RIGHT, FEATURE, LIMIT = range(9)
LEAF = np.array([0, 0, 0, 0, -1, -1, -1, -1, -1], dtype=float)


def value_weights(column: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a feature in a block with their weights; of very many values, some that stand for those before them."""
    values, where = np.unique(column, return_inverse=True)
    weights = np.bincount(where, weight, len(values))
    if len(values) > SUMMARY:
        ranks = np.cumsum(weights)
        at = np.unique(np.append(np.searchsorted(ranks, np.linspace(0, ranks[-1], SUMMARY)[1:-1]), len(values) - 1))
        values, weights = values[at], np.diff(ranks[at], prepend=0)
    return values, weights


def bin_limits(found: Sequence[tuple[np.ndarray, np.ndarray]], bins: int) -> np.ndarray:
    """Limits between the bins of a feature, as MLlib sets them: between all its values if they are few, else bins of like weight."""
    values, where = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
    between = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return between
    ranks = np.cumsum(np.bincount(where, np.concatenate([w for _, w in found]), len(values))).tolist()
    step = wanted = ranks[-1] / bins
    last = []
    for i in range(len(between)):
        if abs(ranks[i] - wanted) < abs(ranks[i + 1] - wanted):
            last.append(i)
            wanted += step
    return between[last[: bins - 1]]


def node_sums(at: np.ndarray, count: int, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weight, total, squares and rows of each node, where ``at`` names the node of each row."""
    return np.stack([np.bincount(at, v, count) for v in (weight, weight * target, weight * target * target, None)], axis=1)


def histograms(codes: np.ndarray, at: np.ndarray, count: int, target: np.ndarray, weight: np.ndarray, bins: int) -> np.ndarray:
    """Rows, weight and total of each node, feature and bin."""
    found, start, weighted = np.empty((count, len(codes), bins, 3)), at * bins, weight * target
    for f, column in enumerate(codes):
        index = start + column
        for k, v in enumerate((None, weight, weighted)):
            found[:, f, :, k] = np.bincount(index, v, count * bins).reshape(count, bins)
    return found


def best_splits(found: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain of each node's best split, or 0 where none helps, its feature and its last bin on the left."""
    left = found[:, :, :-1].cumsum(axis=2)
    lw, lt = left[..., 1], left[..., 2]
    rw, rt = sums[:, WEIGHT, None, None] - lw, sums[:, TOTAL, None, None] - lt
    valid = (left[..., 0] > 0.5) & (left[..., 0] < sums[:, ROWS, None, None] - 0.5)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(valid, lt * lt / lw + rt * rt / rw, 0.0).reshape(len(found), -1)
    best = score.argmax(axis=1)
    top = score[np.arange(len(found)), best]
    gain = top - sums[:, TOTAL] ** 2 / sums[:, WEIGHT]
    # Smaller gains are rounding errors.
    return np.where(gain > 1e-10 * top, gain / sums[:, WEIGHT], 0.0), *divmod(best, found.shape[2] - 1)


def grow_tree(codes: np.ndarray, target: np.ndarray, weight: np.ndarray, depth: int, bins: int) -> np.ndarray:
    """Table of nodes of a regression tree; ``codes`` has a row of bin numbers for each feature."""
    at, live = np.zeros(len(target), dtype=np.int64), np.arange(len(target))
    table, first, count, parent = [], 0, 1, None
    for level in range(depth + 1):
        sums = node_sums(at, count, target[live], weight[live])
        nodes = np.tile(LEAF, (count, 1))
        nodes[:, : ROWS + 1] = sums
        table.append(nodes)
        if level == depth:
            break
        if parent is None:
            found = histograms(codes, at, 1, target, weight, bins)
        else:
            # One child of each pair is counted; the other one is what the parent has more.
            smaller = 2 * np.arange(count // 2) + (sums[1::2, ROWS] < sums[::2, ROWS])
            picked = smaller[at // 2] == at
            rows = live[picked]
            part = histograms(codes[:, rows], at[picked] // 2, count // 2, target[rows], weight[rows], bins)
            found = np.empty((count, *part.shape[1:]))
            found[smaller], found[smaller ^ 1] = part, parent - part
        gain, feature, limit = best_splits(found, sums)
        split = np.flatnonzero(gain)
        if not len(split):
            break
        children = 2 * np.arange(len(split))
        below = first + count + children
        nodes[split, GAIN:] = np.column_stack([gain[split], below, below + 1, feature[split], limit[split]])
        child = np.full(count, -1)
        child[split] = children
        stays = child[at] >= 0
        live, at = live[stays], at[stays]
        at = child[at] + (codes[feature[at], live] > limit[at])
        first, count, parent = first + count, 2 * len(split), found[split]
    return np.concatenate(table)


def end_nodes(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Node of the tree at which each row ends."""
    left, right, feature, limit = np.ascontiguousarray(tree[:, LEFT:].T).astype(np.int64)
    at, rows = np.zeros(codes.shape[1], dtype=np.int64), np.arange(codes.shape[1])
    while len(rows):
        here = at[rows]
        inner = feature[here] >= 0
        rows, here = rows[inner], here[inner]
        at[rows] = np.where(codes[feature[here], rows] <= limit[here], left[here], right[here])
    return at


class Block:
    """Some of the rows: bin numbers, labels as -1 and 1, and for each fit their weights and margins so far."""

    def __init__(self, number: int, codes: np.ndarray, sign: np.ndarray, weight: np.ndarray, margin: np.ndarray | None = None):
        self.number, self.codes, self.sign, self.weight, self.margin = number, codes, sign, weight, margin

    def target(self, fit: int) -> np.ndarray:
        return self.sign if self.margin is None else 4 * self.sign / (1 + np.exp(2 * self.sign * self.margin[fit]))

    def of(self, fits: list[int]) -> Block:
        """The block for some of its fits, before their first tree."""
        return Block(self.number, self.codes, self.sign, self.weight[fits])

    def after(self, trees: list[np.ndarray], rate: float) -> Block:
        """The block with the values of new trees added to its margins."""
        added = np.stack([(t[:, TOTAL] / t[:, WEIGHT])[end_nodes(t, self.codes)] for t in trees])
        return Block(self.number, self.codes, self.sign, self.weight, added if self.margin is None else self.margin + rate * added)

    def rows_of(self, trees: list[np.ndarray], nodes: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        """Position in ``nodes``, pairs of fit and node, with the rows of the block that the fit has there."""
        ends = {fit: np.where(self.weight[fit] > 0, end_nodes(trees[fit], self.codes), -1) for fit in {fit for fit, _ in nodes}}
        for i, (fit, node) in enumerate(nodes):
            yield i, np.flatnonzero(ends[fit] == node)

    def sums(self, trees: list[np.ndarray], nodes: list[tuple[int, int]], bins: int) -> tuple[np.ndarray, np.ndarray]:
        """:func:`node_sums` and :func:`histograms` of the nodes."""
        sums, found = np.zeros((len(nodes), 4)), np.zeros((len(nodes), len(self.codes), bins, 3))
        for i, rows in self.rows_of(trees, nodes):
            at, target, weight = np.zeros(len(rows), dtype=np.int64), self.target(nodes[i][0])[rows], self.weight[nodes[i][0]][rows]
            sums[i] = node_sums(at, 1, target, weight)[0]
            found[i] = histograms(self.codes[:, rows], at, 1, target, weight, bins)[0]
        return sums, found

    def parts(self, trees: list[np.ndarray], nodes: list[tuple[int, int]]) -> Iterator[tuple[int, tuple]]:
        """The rows of each node, for the task that grows the tree below it."""
        for i, rows in self.rows_of(trees, nodes):
            if len(rows):
                fit = nodes[i][0]
                yield i, (self.number, self.codes[:, rows], self.target(fit)[rows], self.weight[fit][rows])


def _subtrees(depths: list[int], bins: int):
    """Function of a task that grows the trees below the nodes whose rows it gets."""

    def run(parts: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, np.ndarray]]:
        found: dict[int, list] = {}
        for i, part in parts:
            found.setdefault(i, []).append(part)
        for i, blocks in found.items():
            _, codes, target, weight = zip(*sorted(blocks, key=lambda b: b[0]))
            yield i, grow_tree(np.concatenate(codes, axis=1), np.concatenate(target), np.concatenate(weight), depths[i], bins)

    return run


def _next_trees(blocks, rows: list[int], depths: list[int], bins: int) -> list[np.ndarray]:
    """The next tree of each fit, which has ``rows`` rows."""
    trees = [LEAF[None].copy() for _ in rows]
    open_nodes, small, level = [(fit, 0, n) for fit, n in enumerate(rows)], [], 0
    while open_nodes:
        small += [(n, fit, node, depths[fit] - level) for fit, node, n in open_nodes if n <= ROWS_PER_NODE]
        large = [(fit, node) for fit, node, n in open_nodes if n > ROWS_PER_NODE]
        open_nodes = []
        if large:
            sums, found = blocks.map(lambda b: b.sums(trees, large, bins)).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
            for (fit, node), total, bins_of, gain, feature, limit in zip(large, sums, found, *best_splits(found, sums)):
                trees[fit][node, : ROWS + 1] = total
                if gain and level < depths[fit]:
                    below = len(trees[fit])
                    trees[fit][node, GAIN:] = gain, below, below + 1, feature, limit
                    trees[fit] = np.concatenate([trees[fit], np.tile(LEAF, (2, 1))])
                    left = round(bins_of[feature, : limit + 1, 0].sum())
                    open_nodes += [(fit, below, left), (fit, below + 1, round(total[ROWS]) - left)]
        level += 1
    if small:
        # Large nodes are dealt out first, so that tasks get like numbers of rows.
        small.sort(reverse=True)
        nodes, tasks = [(fit, node) for _, fit, node, _ in small], min(len(small), blocks.context.defaultParallelism)
        parts = blocks.flatMap(lambda b: b.parts(trees, nodes)).partitionBy(tasks, lambda i: i)
        for i, below in sorted(parts.mapPartitions(_subtrees([d for *_, d in small], bins)).collect(), key=lambda x: x[0]):
            fit, node = nodes[i]
            inner = below[:, FEATURE] >= 0
            below[inner, LEFT : RIGHT + 1] += len(trees[fit]) - 1
            trees[fit][node] = below[0]
            trees[fit] = np.concatenate([trees[fit], below[1:]])
    return trees


def _large_forests(
    blocks, rows: list[int], depths: list[int], rounds: int, rate: float, bins: int, checkpoint_interval: int
) -> list[list[np.ndarray]]:
    """All trees of each fit, grown together round by round."""
    forests = [[] for _ in depths]
    for k in range(rounds):
        trees = _next_trees(blocks, rows, depths, bins)
        for forest, tree in zip(forests, trees):
            forest.append(tree)
        if k:
            before.unpersist()
        shared = blocks.context.broadcast(trees)
        before, blocks = blocks, blocks.map(lambda b, shared=shared: b.after(shared.value, rate)).cache()
        if k % checkpoint_interval == checkpoint_interval - 1:
            blocks.checkpoint()
    for cached in (before, blocks):
        cached.unpersist()
    return forests


def _whole_fits(depths: list[int], rounds: int, rate: float, bins: int):
    """Function of a task that grows all trees of the fits whose rows it gets."""

    def run(parts: Iterator[tuple[int, tuple]]) -> Iterator[tuple[int, list[np.ndarray]]]:
        found: dict[int, list] = {}
        for fit, part in parts:
            found.setdefault(fit, []).append(part)
        for fit, blocks in found.items():
            _, codes, sign, weight = zip(*sorted(blocks, key=lambda b: b[0]))
            rows, forest = Block(0, np.concatenate(codes, axis=1), np.concatenate(sign), np.concatenate(weight)[None]), []
            for _ in range(rounds):
                forest.append(grow_tree(rows.codes, rows.target(0), rows.weight[0], depths[fit], bins))
                rows = rows.after(forest[-1:], rate)
            yield fit, forest

    return run


def _small_forests(blocks, fits: list[int], depths: list[int], rounds: int, rate: float, bins: int) -> dict[int, list[np.ndarray]]:
    """All trees of each of ``fits``, whose rows fit in one task each."""
    tasks = {fit: i for i, fit in enumerate(sorted(fits, key=lambda fit: -depths[fit]))}
    root = [LEAF[None]] * len(depths)
    rows = blocks.flatMap(lambda b: ((fits[i], part) for i, part in b.parts(root, [(fit, 0) for fit in fits])))
    return dict(rows.partitionBy(len(tasks), tasks.get).mapPartitions(_whole_fits(depths, rounds, rate, bins)).collect())


def _packed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition as one row of arrays."""
    read = [(b["features"].flatten().to_numpy(), b["label"].to_numpy(), b["weights"].flatten().to_numpy()) for b in rows if b.num_rows]
    if read:
        x, label, weight = (np.concatenate(c) for c in zip(*read))
        yield pa.RecordBatch.from_pydict({c: [v.tobytes()] for c, v in (("x", x), ("label", label), ("weight", weight))})


def fit_boosted_trees(
    rows: DataFrame, width: int, depths: list[int], rounds: int, rate: float, bins: int, checkpoint_interval: int = 10
) -> list[GBTClassificationModel]:
    """One model for each of ``depths``, fitted to ``features`` (array of ``width`` doubles) and ``label`` (0.0 or 1.0).

    ``weights`` holds a weight of each row for each fit; a fit doesn't see rows of weight 0, but for the limits of the bins.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    packed = rows.select("features", "label", "weights").repartition(max(1, -(-rows.count() // ROWS_PER_BLOCK)))
    packed = packed.mapInArrow(_packed, "x binary, label binary, weight binary").rdd.map(
        lambda r: (np.frombuffer(r["x"]).reshape(-1, width), np.frombuffer(r["label"]), np.frombuffer(r["weight"]).reshape(-1, len(depths)).T)
    ).cache()
    found = packed.map(lambda b: ((b[2] > 0).sum(axis=1), [value_weights(c, b[2].sum(axis=0)) for c in b[0].T])).collect()
    fit_rows = [int(n) for n in sum(n for n, _ in found)]
    limits = [bin_limits([weights[f] for _, weights in found], bins) for f in range(width)]

    def coded(number: int, part: Iterator[tuple]) -> Iterator[Block]:
        for x, label, weight in part:
            codes = np.stack([np.searchsorted(t, x[:, f]) for f, t in enumerate(limits)])
            yield Block(number, codes.astype(np.uint8 if bins <= 256 else np.int32), 2 * label - 1, weight)

    blocks = packed.mapPartitionsWithIndex(coded).cache()
    small = [fit for fit, n in enumerate(fit_rows) if n <= ROWS_PER_NODE]
    large = [fit for fit, n in enumerate(fit_rows) if n > ROWS_PER_NODE]
    forests = _small_forests(blocks, small, depths, rounds, rate, bins) if small else {}
    if large:
        rows_of, depths_of = [fit_rows[fit] for fit in large], [depths[fit] for fit in large]
        grown = _large_forests(blocks.map(lambda b: b.of(large)), rows_of, depths_of, rounds, rate, bins, checkpoint_interval)
        forests |= zip(large, grown)
    for cached in (packed, blocks):
        cached.unpersist()
    with ThreadPoolExecutor(max_workers=8) as pool:
        return list(pool.map(lambda fit: mllib_model(spark, forests[fit], limits, rate), range(len(depths))))


def mllib_model(spark: SparkSession, forest: list[np.ndarray], limits: list[np.ndarray], rate: float) -> GBTClassificationModel:
    """The trees as a model of MLlib, which reads them as if it had saved them itself."""
    path, width = job_folder(spark, "boosting"), len(limits)
    weight, total, squares, rows, gain, left, right, feature, limit = np.concatenate(forest).T
    value = total / weight
    threshold = [float(limits[int(f)][int(b)]) if f >= 0 else None for f, b in zip(feature, limit)]
    columns = {
        "tree": np.repeat(np.arange(len(forest)), [len(t) for t in forest]), "id": np.concatenate([np.arange(len(t)) for t in forest]),
        "prediction": value, "impurity": squares / weight - value**2, "weight": weight, "total": total, "squares": squares,
        "rows": rows.astype(np.int64), "gain": gain, "left": left, "right": right, "feature": feature, "threshold": pa.array(threshold, pa.float64()),
    }
    integers = {"tree", "id", "left", "right", "feature"}
    table = pa.table({c: pa.array(v).cast(pa.int32()) if c in integers else v for c, v in columns.items()})
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id", "prediction", "impurity", F.array("weight", "total", "squares").alias("impurityStats"), F.col("rows").alias("rawCount"),
        "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
    )
    spark.createDataFrame(table).select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")

    def described(kind: str, **more: object) -> str:
        name = {"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": pyspark.__version__, "uid": f"boosted_{uuid.uuid4().hex[:12]}"}
        return json.dumps(name | {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}} | more)

    trees = [(k, described("regression.DecisionTreeRegressionModel", numFeatures=width), rate if k else 1.0) for k in range(len(forest))]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    model = described("classification.GBTClassificationModel", numFeatures=width, numTrees=len(forest))
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return GBTClassificationModel.load(path)
