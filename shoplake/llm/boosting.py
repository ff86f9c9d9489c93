"""Gradient boosting over yes-or-no features, from counts alone.

Rows with equal features are interchangeable, so a table of how many rows
have each combination, and how many of those are positive, replaces the rows.
Its size depends on the number of features only.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Cell(NamedTuple):
    """Rows whose features are the bits of ``features``."""

    features: int
    rows: int
    positive: int


class Tree(NamedTuple):
    """A tree of two levels: the first feature chooses the second, and both
    choose the leaf, in order no-no, no-yes, yes-no, yes-yes."""

    first: int
    second: tuple[int, int]
    leaves: tuple[float, float, float, float]

    def value(self, features: int) -> float:
        branch = features >> self.first & 1
        return self.leaves[2 * branch + (features >> self.second[branch] & 1)]


def _best_split(cells: list[tuple[int, float, float]], n_features: int, penalty: float):
    """The feature whose two sides gain most, with the sides' leaf values.
    ``cells`` hold features, gradient and curvature."""
    best = (-1.0, 0, (0.0, 0.0))
    for feature in range(n_features):
        sums = [[0.0, 0.0], [0.0, 0.0]]
        for features, gradient, curvature in cells:
            side = sums[features >> feature & 1]
            side[0] += gradient
            side[1] += curvature
        gain = sum(g * g / (h + penalty) for g, h in sums)
        if gain > best[0]:
            best = (gain, feature, tuple(g / (h + penalty) for g, h in sums))
    return best


def fit_trees(cells: list[Cell], n_features: int, rounds: int = 30, rate: float = 0.3, penalty: float = 1.0) -> list[Tree]:
    """Boosted trees for the log odds of a positive row; none without rows."""
    trees: list[Tree] = []
    scores = [0.0] * len(cells)
    for _ in range(rounds if cells else 0):
        slopes = []
        for cell, score in zip(cells, scores):
            chance = 1 / (1 + math.exp(-score))
            slopes.append((cell.features, cell.positive - cell.rows * chance, cell.rows * chance * (1 - chance)))
        choices = []
        for first in range(n_features):
            sides = [_best_split([s for s in slopes if s[0] >> first & 1 == side], n_features, penalty) for side in (0, 1)]
            choices.append((sides[0][0] + sides[1][0], first, sides))
        _, first, sides = max(choices, key=lambda choice: choice[0])
        tree = Tree(first, (sides[0][1], sides[1][1]), tuple(rate * leaf for side in sides for leaf in side[2]))
        trees.append(tree)
        scores = [score + tree.value(cell.features) for cell, score in zip(cells, scores)]
    return trees


def score_of(trees: list[Tree], features: int) -> float:
    return sum(tree.value(features) for tree in trees)


def calibrated_threshold(cells: list[Cell], trees: list[Tree], precision: float) -> float:
    """The lowest score at which the rows with that score or more are positive
    at the given share; infinite when there is none."""
    threshold, rows, positive = math.inf, 0, 0
    scored = sorted(((score_of(trees, cell.features), cell) for cell in cells), reverse=True)
    for i, (score, cell) in enumerate(scored):
        rows += cell.rows
        positive += cell.positive
        if positive >= precision * rows and (i + 1 == len(scored) or scored[i + 1][0] < score):
            threshold = score
    return threshold


def tree_scores(trees: list[Tree], features: Column) -> Column:
    """The trees as a Spark expression over a column of feature bits."""
    bit = lambda feature: F.shiftright(features, feature).bitwiseAND(F.lit(1)) == 1
    total = F.lit(0.0)
    for first, second, leaves in trees:
        total = total + F.when(bit(first), F.when(bit(second[1]), leaves[3]).otherwise(leaves[2])).otherwise(
            F.when(bit(second[0]), leaves[1]).otherwise(leaves[0])
        )
    return total
