"""Gradient-boosted trees for many rows with few features.

Every feature is cut into bins once. From then on a row is a few small numbers: its cells,
each of which stands for the bins of several features together, its label and its prediction
so far. Executors keep these in blocks of some 15 bytes a row. Each level of a tree is one
pass: tasks add up what is left to explain by node and bin, Spark merges the sums, and the
best split of each node follows from them. All rows take part in every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 8192
MAX_DEPTH = 6  # a tree's nodes have one bit each in 64
BLOCK_ROWS = 250_000
MERGED_PARTS = 8    # parts of the table that one task of a pass reads, if there are many
MERGED_AT_ONCE = 64  # tasks whose sums are merged without a step between

# What a tree is to explain, from labels and predictions so far.
Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]


def absolute_loss(label: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.where(label < predicted, np.float32(-1), np.float32(1))


def logistic_loss(label: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """For labels -1 and 1; a prediction is half the logarithm of their odds."""
    return 4 * label / (1 + np.exp(2 * label * predicted))


class Binning:
    """Cuts features into bins, and numbers the bins of several features together as cells."""

    def __init__(self, bounds: Sequence[np.ndarray]):
        self.bounds = bounds
        self.sizes = [len(b) + 1 for b in bounds]
        self.groups: list[list[int]] = []
        for f in sorted(range(len(bounds)), key=lambda f: -self.sizes[f]):
            if not self.groups or prod(self.shape(self.groups[-1])) * self.sizes[f] > MAX_CELLS:
                self.groups.append([])
            self.groups[-1].append(f)

    def shape(self, group: list[int]) -> list[int]:
        return [self.sizes[f] for f in group]

    def cells(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """The cell of every row in each group of features."""
        return np.array([np.ravel_multi_index([np.searchsorted(self.bounds[f], values[f]) for f in group], self.shape(group))
                         for group in self.groups], "u2")

    def by_feature(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums by node and cell of each group, added up by node and bin, feature after feature."""
        found = {}
        for group, values in zip(self.groups, sums, strict=True):
            table = values.reshape(*values.shape[:2], *self.shape(group))
            for axis, f in enumerate(group, 2):
                found[f] = table.sum(axis=tuple(a for a in range(2, table.ndim) if a != axis))
        return np.concatenate([found[f] for f in range(len(self.sizes))], axis=2)


@dataclass
class Tree:
    """``levels`` holds the feature and the last bin of the left side for each node of a level,
    ``values`` the prediction of each node below the last one."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    def finder(self, binning: Binning) -> Callable[[np.ndarray], np.ndarray]:
        """A function from cells to the number of each row's node below the last level.

        Nodes are numbered from 1, those below node i are 2 i and 2 i + 1. Bit i of a cell tells
        whether node i, if it splits one of the cell's features, sends the cell to its right.
        """
        kind = np.dtype("u4" if len(self.levels) <= 5 else "u8").type
        bits, group_of, bin_of = [], {}, {}
        for g, group in enumerate(binning.groups):
            shape = binning.shape(group)
            bits.append(np.zeros(prod(shape), kind))
            for f, bins in zip(group, np.unravel_index(np.arange(prod(shape)), shape), strict=True):
                group_of[f], bin_of[f] = g, bins
        for level, splits in enumerate(self.levels):
            for node, (f, last) in enumerate(zip(*(x.tolist() for x in splits), strict=True), 1 << level):
                bits[group_of[f]] |= (bin_of[f] > last).astype(kind) << kind(node)

        def find(cells: np.ndarray) -> np.ndarray:
            right = bits[0].take(cells[0])
            for of_group, cell in zip(bits[1:], cells[1:], strict=True):
                right |= of_group.take(cell)
            node = np.ones(len(right), kind)
            for _ in self.levels:
                node = 2 * node + (right >> node & kind(1))
            return node.astype("i8") - (1 << len(self.levels))

        return find


@dataclass
class BoostedTrees:
    features: list[str]
    binning: Binning
    trees: list[Tree]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to every row."""

        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            finders = [(tree.finder(self.binning), tree.values) for tree in self.trees]
            for columns in batches:
                cells = self.binning.cells([c.to_numpy() for c in columns])
                yield pd.Series(sum(values[find(cells)] for find, values in finders))

        return rows.withColumn("prediction", predicted(*self.features))


def even_bounds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Bounds between sorted values that make bins about equally full. Bins that frequent
    values would take are given to the values after them."""
    distinct, counts = np.unique(values, return_counts=True)
    bounds, target = [], len(values) / max_bins
    below = counts.cumsum()
    for value, n, following in zip(distinct, below, below[1:], strict=False):
        if abs(n - target) < abs(following - target):
            bounds.append(value)
            target += len(values) / max_bins
    return np.array(bounds[:max_bins - 1])


def bin_bounds(rows: DataFrame, features: list[str], max_bins: int) -> list[np.ndarray]:
    """The highest value of each bin but the last: every value of a feature that has few,
    else values between which all rows are dealt out evenly."""
    distinct = rows.agg(*[F.approx_count_distinct(f) for f in features]).first()
    points = 32 * max_bins
    shares = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    found = rows.agg(*[F.collect_set(f) if n <= max_bins else F.percentile_approx(f, shares)
                       for f, n in zip(features, distinct, strict=True)]).first()
    return [np.unique(values)[:-1] if n <= max_bins else even_bounds(np.array(values), max_bins)
            for values, n in zip(found, distinct, strict=True)]


def _blocks(rows: DataFrame, features: list[str], label: str, binning: Binning) -> RDD:
    """Rows as blocks of cells, labels and predictions (0 at first)."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block() -> pd.DataFrame:
            made = pd.DataFrame({"cells": [np.concatenate(cells, axis=1).tobytes()], "labels": [np.concatenate(labels).tobytes()]})
            cells.clear()
            labels.clear()
            return made

        cells, labels = [], []
        for batch in batches:
            cells.append(binning.cells([batch[f].to_numpy() for f in features]))
            labels.append(batch[label].to_numpy("f4"))
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield block()
        if labels:
            yield block()

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = np.frombuffer(row.labels, "f4")
        return np.frombuffer(row.cells, "u2").reshape(-1, len(labels)), labels, np.zeros(len(labels), "f4")

    packed = rows.select(*features, label).mapInPandas(pack, "cells binary, labels binary").rdd
    merged = max(rows.sparkSession.sparkContext.defaultParallelism, packed.getNumPartitions() // MERGED_PARTS)
    return packed.coalesce(merged).map(unpack)


def _node_sums(blocks: RDD, binning: Binning, above: Tree, loss: Loss | None) -> np.ndarray:
    """Rows, and the sum of what they leave to explain, by node of the next level and bin."""
    nodes = 1 << len(above.levels)

    def add_up(part: Iterator[tuple]) -> Iterator[np.ndarray]:
        find = above.finder(binning)
        widths = [prod(binning.shape(group)) for group in binning.groups]
        sums = [np.zeros((2, nodes * width)) for width in widths]
        for cells, labels, predicted in part:
            node, rest = find(cells), (labels if loss is None else loss(labels, predicted)).astype("f8")
            for total, width, cell in zip(sums, widths, cells, strict=True):
                place = node * width + cell
                total[0] += np.bincount(place, minlength=total.shape[1])
                total[1] += np.bincount(place, rest, minlength=total.shape[1])
        yield binning.by_feature([total.reshape(2, nodes, -1) for total in sums])

    return blocks.mapPartitions(add_up).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= MERGED_AT_ONCE else 2)


def best_splits(sums: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature and bin whose split lowers the squared error most, and the
    means of its two sides. A node that no split betters keeps all rows on its left."""
    nodes = np.arange(sums.shape[1])
    whole = sums[:, :, :sizes[0]].sum(axis=2)
    gain, feature, last_bin, left = np.full(len(nodes), 1e-9), nodes * 0, nodes * 0 + max(sizes), whole.copy()
    with np.errstate(divide="ignore", invalid="ignore"):
        before = np.nan_to_num(whole[1] ** 2 / whole[0])
        for f, start in enumerate(np.cumsum([0, *sizes[:-1]])):
            if sizes[f] == 1:
                continue
            lefts = sums[:, :, start:start + sizes[f] - 1].cumsum(axis=2)
            rights = whole[:, :, None] - lefts
            gains = np.where((lefts[0] > 0) & (rights[0] > 0),
                             lefts[1] ** 2 / lefts[0] + rights[1] ** 2 / rights[0] - before[:, None], 0)
            best = gains.argmax(axis=1)
            better = gains[nodes, best] > gain
            gain[better], feature[better], last_bin[better] = gains[nodes, best][better], f, best[better]
            left[:, better] = lefts[:, nodes, best][:, better]
        sides = np.stack([left, whole - left], axis=2)
        return feature, last_bin, np.nan_to_num(sides[1] / sides[0], posinf=0, neginf=0).ravel()


def fit_boosted_trees(rows: DataFrame, features: list[str], label: str, loss: Loss, n_trees: int = 40,
                      depth: int = 6, max_bins: int = 64, step: float = 0.1) -> BoostedTrees:
    """Fit trees one after the other, each to what the ones before leave to explain.

    The first tree fits the labels themselves, the others count by ``step``. Features and
    label are doubles without nulls.
    """
    if depth > MAX_DEPTH:
        raise ValueError(f"trees have at most {MAX_DEPTH} levels")
    binning = Binning(bin_bounds(rows, features, max_bins))
    blocks = _blocks(rows, features, label, binning).persist(StorageLevel.MEMORY_AND_DISK)
    trees, former = [], None
    for i in range(n_trees):
        tree = Tree([], np.zeros(1))
        for _ in range(depth):
            sums = _node_sums(blocks, binning, tree, loss if i else None)
            feature, last_bin, means = best_splits(sums, binning.sizes)
            tree = Tree([*tree.levels, (feature, last_bin)], means * (step if i else 1))
            if former:  # this pass has stored all new predictions
                former.unpersist()
                former = None
        trees.append(tree)
        former, blocks = blocks, _with_tree(blocks, binning, tree).persist(StorageLevel.MEMORY_AND_DISK)
    former.unpersist()
    return BoostedTrees(features, binning, trees)


def _with_tree(blocks: RDD, binning: Binning, tree: Tree) -> RDD:
    """Blocks whose predictions have the tree's added."""

    def add(part: Iterator[tuple]) -> Iterator[tuple]:
        find = tree.finder(binning)
        for cells, labels, predicted in part:
            yield cells, labels, predicted + tree.values[find(cells)].astype("f4")

    return blocks.mapPartitions(add)
