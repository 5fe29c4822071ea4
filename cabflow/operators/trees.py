"""Boosted-tree ensembles stored as node tables, scored inside queries.

A model is a table with one row per node: ``tree_id``, ``node_id`` (root 0),
split ``feature`` and ``threshold`` (a row goes ``left`` when its feature,
as float, is at most the threshold), child ids, leaf ``value`` and the tree
``weight``.  The logit of a row is the sum over trees of weight times the
value of the leaf it reaches.

Scoring is a map-only stage with no shuffle: an Arrow-batched pandas UDF finds
the leaves of a whole batch with NumPy, through bit masks of the leaves that
each feature leaves open.  Features are compared as float,
tree values are summed in tree order, and a NULL or NaN feature or a malformed
path gives NULL, whatever the model's size.  Only the model's nodes reach the
driver.  ``logit_sql`` states the same logit as SQL text, for checking.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import TREE_SCHEMA

# Feature order of the tip models: index i of a split refers to FEATURES[i].
FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "trip_distance",
            "passenger_count", "fare_amount"]


@dataclass
class Tree:
    tree_id: int
    weight: float
    nodes: dict = field(default_factory=dict)  # node_id -> (feature, threshold, left, right, value)


@dataclass
class TreeModel:
    name: str
    trees: list

    @property
    def n_nodes(self) -> int:
        return sum(len(t.nodes) for t in self.trees)


def load_model(nodes: DataFrame, model_name: str) -> TreeModel:
    """Collect one model's nodes (exact copies count once) into a TreeModel."""
    rows = (nodes.where(F.col("model_name") == F.lit(model_name))
            .select("tree_id", "node_id", "feature", "threshold", "left", "right",
                    "value", "weight")
            .dropDuplicates(["tree_id", "node_id"])
            .collect())
    if not rows:
        raise ValueError(f"no nodes for model {model_name!r}")
    trees: dict[int, Tree] = {}
    for r in rows:
        t = trees.setdefault(r["tree_id"], Tree(r["tree_id"], float(r["weight"])))
        t.nodes[r["node_id"]] = (r["feature"], r["threshold"], r["left"], r["right"], r["value"])
    return TreeModel(model_name, [trees[k] for k in sorted(trees)])


def model_nodes_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """The model as a node table, the layout that ``load_model`` reads."""
    return spark.createDataFrame([(model.name, t.tree_id, i, *node, t.weight)
                                  for t in model.trees for i, node in sorted(t.nodes.items())], TREE_SCHEMA)


def _double(x: float) -> str:
    return f"{float(x)!r}D"


NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def tree_sql(tree: Tree, feature_sql: list[str]) -> str:
    """SQL for weight * leaf value of one tree.

    A path that reaches a missing node, an inner node without a threshold or
    child, or a leaf without a value gives NULL: such a row cannot be scored.
    """

    def walk(node_id, depth: int) -> str:
        if depth > 256:
            raise ValueError(f"tree {tree.tree_id} has a cycle or is too deep")
        if node_id is None or node_id not in tree.nodes:
            return NULL_DOUBLE
        feature, threshold, left, right, value = tree.nodes[node_id]
        if feature is None:
            return NULL_DOUBLE if value is None else _double(tree.weight * float(value))
        if threshold is None or not 0 <= feature < len(feature_sql):
            return NULL_DOUBLE
        cond = f"{feature_sql[feature]} <= {_double(threshold)}"
        return f"CASE WHEN {cond} THEN {walk(left, depth + 1)} ELSE {walk(right, depth + 1)} END"

    return walk(0, 0)


def feature_sql(columns: list[str]) -> list[str]:
    """Each feature as float, the type splits compare in."""
    return [f"CAST(`{c}` AS FLOAT)" for c in columns]


def logit_sql(model: TreeModel, columns: list[str], trees: int | None = None) -> str:
    """SQL for the ensemble logit; NULL when any feature is NULL."""
    fs = feature_sql(columns)
    used = model.trees if trees is None else model.trees[:trees]
    total = " + ".join(f"({tree_sql(t, fs)})" for t in used)
    not_null = " AND ".join(f"`{c}` IS NOT NULL" for c in columns)
    return f"CASE WHEN {not_null} THEN {total} END"


def logit(model: TreeModel, columns: list[str] | None = None) -> Column:
    """The ensemble logit as a Column over the feature columns.

    Declared non-deterministic, which keeps Spark from copying the call into
    each filter and expression that uses its result: the model runs once a row.
    """
    columns = columns or FEATURES
    return logit_udf(model, len(columns)).asNondeterministic()(*[F.col(c) for c in columns])


MAX_MASK_BYTES = 1 << 26


class FlatModel:
    """All trees in parallel node arrays, plus one invalid sentinel node at the end.

    Missing children, missing roots, inner nodes without a threshold and
    leaves without a value all point to (or become) the sentinel, whose value
    is NaN, so a path through them yields NULL.

    Trees of at most 64 leaves are not walked.  Each feature's value rules out
    some leaves of a tree, and a bit mask per tree and range between two thresholds says
    which; the one leaf that no feature rules out is the row's.
    """

    def __init__(self, model: TreeModel, n_features: int = len(FEATURES)):
        positions = {}
        for t in model.trees:
            for n in sorted(t.nodes):
                positions[(t.tree_id, n)] = len(positions)
        sentinel = len(positions)
        feat, thr, left, right, val = [], [], [], [], []
        for t in model.trees:
            for n in sorted(t.nodes):
                f, th, lft, rgt, v = t.nodes[n]
                inner = f is not None and th is not None and 0 <= f < n_features
                feat.append(f if inner else -1)
                thr.append(th if inner else 0.0)
                val.append(t.weight * float(v) if (f is None and v is not None) else float("nan"))
                left.append(positions.get((t.tree_id, lft), sentinel))
                right.append(positions.get((t.tree_id, rgt), sentinel))
        self.feat = np.array(feat + [-1], dtype=np.int64)
        self.thr = np.array(thr + [0.0], dtype=np.float32)
        self.val = np.array(val + [float("nan")], dtype=np.float64)
        self.left = np.array(left + [sentinel], dtype=np.int64)
        self.right = np.array(right + [sentinel], dtype=np.int64)
        self.roots = np.array([positions.get((t.tree_id, 0), sentinel) for t in model.trees],
                              dtype=np.int64)
        self.max_steps = self._depth()
        self.masks = self._leaf_masks(n_features)

    def _depth(self) -> int:
        """Most inner nodes on any path; raises when a path comes back to where it was."""
        level, depth = np.unique(self.roots), 0
        while len(level := level[self.feat[level] >= 0]):
            depth += 1
            if depth > len(self.val):
                raise ValueError("a tree has a cycle")
            level = np.unique(np.concatenate([self.left[level], self.right[level]]))
        return depth

    def _leaf_masks(self, n_features: int) -> list[np.ndarray] | None:
        """Per feature: the leaves each range of its values leaves open, by range and tree.

        None where a tree has more than 64 leaves or the masks would be large.
        """
        self.thresholds = [np.unique(self.thr[self.feat == f]) for f in range(n_features)]
        size = sum(len(t) + 1 for t in self.thresholds) * len(self.roots) * 8
        if size > MAX_MASK_BYTES:
            return None
        masks = [np.full((len(t) + 1, len(self.roots)), 2 ** 64 - 1, np.uint64) for t in self.thresholds]
        self.leaf_values = np.zeros((len(self.roots), 64))
        for tree, root in enumerate(self.roots):
            splits, leaves = [], 0
            waiting = [(root, None)]
            while waiting:
                node, split = waiting.pop()
                if node is None:  # the left side of this split is complete
                    split.append(leaves)
                elif self.feat[node] < 0:
                    if leaves == 64:
                        return None
                    self.leaf_values[tree, leaves] = self.val[node]
                    leaves += 1
                else:
                    own = [node, leaves]
                    splits.append(own)
                    waiting += [(None, own), (self.right[node], None), (None, own), (self.left[node], None)]
            for node, first, middle, last in splits:
                f, span = self.feat[node], lambda a, b: np.uint64((1 << b) - (1 << a))
                above = np.searchsorted(self.thresholds[f], self.thr[node]) + 1
                masks[f][above:, tree] &= ~span(first, middle)
                masks[f][:above, tree] &= ~span(middle, last)
            masks[0][:, tree] &= np.uint64((1 << leaves) - 1)
        return masks

    def tree_values(self, x):
        """(rows, trees) matrix of weight * leaf value; NaN for an invalid path."""
        if self.masks is None:
            return self._walked(x)
        open_leaves = None
        for f, (thresholds, masks) in enumerate(zip(self.thresholds, self.masks)):
            own = masks[np.searchsorted(thresholds, x[:, f])]
            open_leaves = own if open_leaves is None else np.bitwise_and(open_leaves, own, out=own)
        leaf = np.bitwise_count(open_leaves - np.uint64(1))
        return self.leaf_values[np.arange(len(self.roots)), leaf]

    def _walked(self, x):
        n = x.shape[0]
        rows = np.arange(n)
        out = np.empty((n, len(self.roots)), dtype=np.float64)
        for j, root in enumerate(self.roots):
            node = np.full(n, root, dtype=np.int64)
            for _ in range(self.max_steps):
                f = self.feat[node]
                inner = f >= 0
                go_left = x[rows, np.where(inner, f, 0)] <= self.thr[node]
                node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)
            out[:, j] = self.val[node]
        return out


def feature_matrix(cols):
    return np.stack([c.to_numpy(dtype=np.float32, na_value=np.nan) for c in cols], axis=1)


def logit_udf(model: TreeModel, n_features: int = len(FEATURES)):
    """A pandas UDF (f0, f1, ...) -> logit for ``model``."""
    flat = FlatModel(model, n_features)

    @F.pandas_udf("double")
    def tree_logit(*features: pd.Series) -> pd.Series:
        x = feature_matrix(features)
        values = flat.tree_values(x)
        total = np.zeros(x.shape[0])
        for j in range(values.shape[1]):
            total = total + values[:, j]
        bad = np.isnan(x).any(axis=1) | np.isnan(total)
        result = pd.Series(total, dtype="Float64")
        result[bad] = pd.NA
        return result

    return tree_logit


def sql_function_name(model_name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", model_name)


def register_sql_function(spark: SparkSession, model: TreeModel,
                          function_name: str | None = None) -> str:
    """Register ``<name>(f0, ..., f5)`` returning the logit, callable from SQL."""
    name = function_name or sql_function_name(model.name)
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    spark.udf.register(name, logit_udf(model))
    return name


def with_model_features(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add the calendar features a tip model reads from the pickup time."""
    from cabflow.functions import hour_of_day, is_weekend, iso_day_of_week

    return (df.withColumn("hour_of_day", hour_of_day(ts))
              .withColumn("day_of_week", iso_day_of_week(ts))
              .withColumn("is_weekend", is_weekend("day_of_week")))
