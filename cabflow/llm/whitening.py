"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors X are factored as Q R without ever holding them in one
place.  Each pass sums the products of X's orthogonalised columns over all
tasks, factors the sum by Cholesky and goes on from rows divided by that
factor; a small shift keeps the factoring possible where columns depend on each
other.  Three passes make Q orthogonal to double precision.  The product of
their factors is R, and its singular vectors and values are the principal components and
their spread.  Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.common import column, materialise

STEPS = 256  # vectors are rounded down to multiples of 1 / STEPS, which makes sums exact
PASSES = 3
SUM_FAN_IN = 128


@dataclass
class Whitening:
    """Sums of the fitted vectors and their components, largest spread first."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one unit row a component
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)


def whole_steps(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """(id, x) of every usable vector, x in whole steps of 1/256, rounded down.

    NULL vectors and those with NULL, NaN or infinite entries are left out, and so are
    vectors whose length is not the most frequent one.
    """
    finite = F.forall(column(vec_col), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(column(vec_col), lambda c: F.floor(c.cast("double") * STEPS))
    rows = df.where(column(vec_col).isNotNull() & finite).select(column(id_col).alias("id"), x.alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (usual["size"] if usual else 0))


def matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def summed(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``compute(x)``, a matrix, over all batches of rows; None without rows.

    Every task adds up its own batches.  The tasks' matrices are added row by
    row in two levels and in task order, so repeated runs give the same sum.
    """
    numpy_type, arrow_type = {"long": (np.int64, pa.int64()), "double": (np.float64, pa.float64())}[kind]

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = compute(matrix(batch.column(0))).astype(numpy_type)
                total = part if total is None else total + part
        if total is not None:
            task = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(total)), pa.int32()), pa.array([task] * len(total), pa.int32()),
                pa.array(list(total), pa.list_(arrow_type))], ["row", "task", "part"])

    parts = vectors.select("x").mapInArrow(run, f"row int, task int, part array<{kind}>")
    ordered = lambda: F.transform(F.array_sort(F.collect_list(F.struct("task", "part"))), lambda s: s["part"])
    add = lambda parts: F.reduce(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), F.get(parts, F.lit(0)),
                                 lambda a, b: F.zip_with(a, b, lambda u, v: u + v))
    for group in (F.floor(F.col("task") / SUM_FAN_IN).cast("int"), F.lit(0)):
        parts = (parts.groupBy("row", group.alias("group")).agg(ordered().alias("parts"))
                 .select("row", F.col("group").alias("task"), add(F.col("parts")).alias("part")))
    rows = parts.orderBy("row").collect()
    return np.array([r["part"] for r in rows], numpy_type) if rows else None


def divided(x: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``x`` times the inverse of an upper triangular matrix, by forward substitution."""
    out = np.empty_like(x)
    for j in range(x.shape[1]):
        out[:, j] = (x[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def triangular_factor(gram: np.ndarray) -> np.ndarray:
    """Upper Cholesky factor; the diagonal is raised a little where the matrix is singular."""
    size, spread = len(gram), np.linalg.eigvalsh(gram)
    shift = 11 * size * (size + 1) * np.finfo(float).eps * max(spread[-1], np.finfo(float).tiny ** 0.5)
    return np.linalg.cholesky(gram + (shift * np.eye(size) if spread[0] < shift else 0)).T


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Components of the distinct vectors ``x``, each counted once; None without vectors.

    There are fewer components than asked for where the vectors span fewer dimensions.
    """
    distinct = materialise(vectors.select("x").distinct(), "whitening_vectors")
    counted = summed(distinct, lambda x: np.r_[np.full((1, x.shape[1]), len(x)), x.sum(0, keepdims=True)], "long")
    if counted is None or counted.shape[1] == 0:
        return None
    fitted = Whitening(int(counted[0, 0]), counted[1], np.empty((0, 0)), np.empty(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(x):
        q = fitted.centred(x)
        for factor in factors:
            q = divided(q, factor)
        return q.T @ q

    upper = np.eye(counted.shape[1])
    for _ in range(PASSES):
        factors.append(triangular_factor(summed(distinct, gram, "double")))
        upper = factors[-1] @ upper
    _, spread, directions = np.linalg.svd(upper)
    kept = [i for i in range(min(components, len(spread))) if spread[i] > 1e-12 * spread[0] and spread[0] > 1e-6]
    fitted.total_variance = float((spread ** 2).sum() / fitted.n)
    fitted.components, fitted.variances = directions[kept], spread[kept] ** 2 / fitted.n
    if kept:
        white = summed(distinct, lambda x: fitted.whiten(x).T @ fitted.whiten(x), "double") / fitted.n
        fitted.identity_error = float(np.abs(white - np.eye(len(kept))).max())
    return fitted


def whitened_components(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding",
                        components: int = 4) -> DataFrame:
    """One row per usable vector and component: its whitened value and what the fit says of it.

    Columns: id, component (from 1), n (distinct vectors), deviation (squared
    distance of n times the vector from the sum of all, in whole steps),
    whitened, explained (the component's share of all variance) and identity_error
    (how far the whitened vectors' covariance is from the identity at most).
    Repeated rows and ids each get their own rows.  Equal vectors alone have no
    components, and an empty table none either; the result is then empty.
    """
    rows = whole_steps(df, id_col, vec_col)
    fitted = fit_whitening(rows, components)
    id_field = T.StructField(id_col, df.schema[id_col].dataType)
    schema = T.StructType([id_field] + T.StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields)
    if fitted is None or not len(fitted.components):
        return df.sparkSession.createDataFrame([], schema)
    count = len(fitted.components)

    def run(batches):
        for batch in batches:
            x = matrix(batch.column(1))
            per_row = lambda values: np.repeat(values, count)
            per_component = lambda values: np.tile(values, len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(per_row(np.arange(len(x))))),
                pa.array(per_component(np.arange(1, count + 1, dtype=np.int32))),
                pa.array(np.full(len(x) * count, fitted.n, np.int64)),
                pa.array(per_row(((fitted.n * x - fitted.sums) ** 2).sum(1))),
                pa.array(fitted.whiten(x).ravel()),
                pa.array(per_component(fitted.variances / fitted.total_variance)),
                pa.array(np.full(len(x) * count, fitted.identity_error))], schema.names)

    return rows.mapInArrow(run, schema)
