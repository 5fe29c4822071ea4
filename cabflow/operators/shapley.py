"""Exact Shapley values of a tree model's scores against a table of background rows.

A leaf adds its value where every feature leaves it open.  How much a feature
moves a row's score thus depends, leaf by leaf, on which features leave it open
for the row and how often each set of features does for the background.  One
pass over the background counts these patterns; after that each row only looks
its leaves up, whatever the size of the background.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.trees import FEATURES, FlatModel, TreeModel, feature_matrix

LEAVES = 64


def open_patterns(flat: FlatModel, x: np.ndarray):
    """Per tree: (cells, 64) numbers whose bit f says whether feature f leaves the leaf open, and each row's cell.

    Rows that a tree's splits do not tell apart share a cell, so a leaf is looked at once for all of them.
    """
    places = [np.searchsorted(t, x[:, f]) for f, t in enumerate(flat.thresholds)]
    for tree in range(len(flat.roots)):
        key = np.zeros(len(x), np.int64)
        for place, masks in zip(places, flat.masks):
            kinds, kind = np.unique(masks[:, tree], return_inverse=True)
            if len(kinds) > 1:
                key = key * len(kinds) + kind[place]
        _, first, cell = np.unique(key, return_index=True, return_inverse=True)
        pattern = np.zeros((len(first), LEAVES), np.int64)
        for f, (place, masks) in enumerate(zip(places, flat.masks)):
            bits = np.unpackbits(masks[place[first], tree].astype("<u8").view(np.uint8).reshape(len(first), 8),
                                 axis=1, bitorder="little")
            pattern |= bits.astype(np.int64) << f
        yield tree, pattern, cell


def background_patterns(rows: DataFrame, flat: FlatModel, features: list[str]) -> np.ndarray:
    """(trees, 64, patterns) counts over all background rows without a NULL feature."""
    patterns = 1 << len(features)

    def count(batches):
        total = np.zeros((len(flat.roots), LEAVES * patterns))
        for pdf in batches:
            x = feature_matrix([pdf[c] for c in features])
            for tree, pattern, cell in open_patterns(flat, x[~np.isnan(x).any(axis=1)]):
                rows_held = np.repeat(np.bincount(cell, minlength=len(pattern)), LEAVES)
                total[tree] += np.bincount((pattern + np.arange(LEAVES) * patterns).ravel(), rows_held, LEAVES * patterns)
        yield pd.DataFrame({"tree": range(len(total)), "counts": list(total)})

    counted = (rows.select(*features).mapInPandas(count, "tree int, counts array<double>")
               .groupBy("tree").agg(Summarizer.sum(array_to_vector("counts")).alias("counts")).collect())
    total = np.zeros((len(flat.roots), LEAVES * patterns))
    for r in counted:
        total[r["tree"]] = r["counts"].toArray()
    return total.reshape(len(flat.roots), LEAVES, patterns)


def leaf_effects(counts: np.ndarray, values: np.ndarray, n_features: int) -> tuple[float, np.ndarray]:
    """The background's mean score, and (trees, 64, patterns, features) effects of each leaf for each pattern."""
    everything = (1 << n_features) - 1
    rows = counts[0, 0].sum()
    # held[..., s]: share of the background for which all features of the set s leave the leaf open.
    held = counts / rows
    for f in range(n_features):
        without = [s for s in range(everything + 1) if not s >> f & 1]
        held[..., without] += held[..., [s | 1 << f for s in without]]
    effects = np.zeros((*counts.shape, n_features))
    patterns = np.arange(everything + 1)
    for s in range(everything + 1):
        size = s.bit_count()
        for f in range(n_features):
            if s >> f & 1:
                continue
            weight = factorial(size) * factorial(n_features - size - 1) / factorial(n_features)
            joined = s | 1 << f
            effects[..., f] += weight * (held[..., everything ^ joined, None] * ((patterns & joined) == joined)
                                         - held[..., everything ^ s, None] * ((patterns & s) == s))
    # A leaf without a value makes the mean undefined, but only where a row can reach it.
    worth = lambda share, value: np.where(share == 0, 0.0, share * value)
    return float(worth(held[..., everything], values).sum()), worth(effects, values[..., None, None])


def explain(rows: DataFrame, background: DataFrame, model: TreeModel, features: list[str] = FEATURES) -> DataFrame:
    """``rows`` with ``base_logit`` and one ``<feature>_effect`` each; they add up to the row's logit.

    The base is the mean logit of the background.  A row with a NULL feature has
    NULL effects, and so has one whose leaves include one without a value;
    without background rows everything is NULL.  Trees may have up to 64 leaves.
    """
    flat = FlatModel(model, len(features))
    if flat.masks is None:
        raise ValueError("trees of more than 64 leaves cannot be explained")
    names = [f"{f}_effect" for f in features]
    counts = background_patterns(background, flat, features)
    if not counts.any():
        return rows.withColumns({c: F.lit(None).cast("double") for c in ["base_logit", *names]})
    base, effects = leaf_effects(counts, flat.leaf_values, len(features))

    @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
    def effect(*columns: pd.Series) -> pd.DataFrame:
        x = feature_matrix(columns)
        out = np.zeros((len(x), len(features)))
        for start in range(0, len(x), 10_000):
            for tree, pattern, cell in open_patterns(flat, x[start:start + 10_000]):
                out[start:start + 10_000] += effects[tree][np.arange(LEAVES), pattern].sum(1)[cell]
        out[np.isnan(x).any(axis=1)] = np.nan
        return pd.DataFrame(out, columns=names)

    found = rows.withColumn("base_logit", F.lit(None if np.isnan(base) else base).cast("double")).withColumn("_e", effect.asNondeterministic()(*map(F.col, features)))
    return found.select("*", *[F.nanvl(f"_e.{n}", F.lit(None).cast("double")).alias(n) for n in names]).drop("_e")
