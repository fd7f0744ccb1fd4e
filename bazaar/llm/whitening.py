"""Whiten embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A. Its R factor comes from
repeated passes over the rows: each pass multiplies them by the inverse of the
factor found so far, sums their Gram matrix and takes its Cholesky factor. The
first factor is of a slightly shifted matrix, which exists however close to
dependent the columns are, and two or three more passes make the rows
orthogonal to working precision. The singular values and right vectors of the
composed factor are those of A, without ever squaring its condition number.

Only sums of the size of a Gram matrix (dimensions squared) leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.store import map_batches, stored
from bazaar.session import table_path

COMPONENTS = 4
# Vector entries are counted in steps of 1 / STEPS.
STEPS = 256
MAX_PASSES = 8
# Variances below this share of the largest are rounding errors.
NEGLIGIBLE = 1e-13


class Whitening(NamedTuple):
    """Sums and components of ``n`` vectors; ``directions`` has a component per column."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _summed(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum over all batches of the ``width`` numbers that ``compute`` makes of each."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                made = compute(_matrix(batch.column("x"))).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], names=["cell", "value"])

    sums = map_batches(vectors.select("x"), run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width, dtype=np.int64 if kind == "long" else np.float64)
    out[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the rows of ``x`` (arrays of long, all equally long), None without rows.

    Components are unit eigenvectors of the covariance matrix by falling variance;
    the largest entry of each is positive. There are fewer than ``components`` if
    the vectors vary in fewer directions.
    """
    first = vectors.select(F.size("x").alias("width")).first()
    if first is None or not first.width:
        return None
    width = first.width
    counted = _summed(vectors, lambda x: np.r_[len(x), x.sum(axis=0)], width + 1, "long")
    n, sums = int(counted[0]), counted[1:]
    mean = sums / n

    def gram(project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """Products of all pairs of columns of the centred vectors after ``project``."""

        def compute(x: np.ndarray) -> np.ndarray:
            rows = project(x - mean)
            return rows.T @ rows

        return _summed(vectors, compute, size**2, "double").reshape(size, size)

    factor = np.eye(width)
    products = gram(lambda rows: rows, width)
    trace = np.trace(products)
    if not trace > 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    for _ in range(MAX_PASSES):
        # Rows are orthogonal when all eigenvalues are 1, or 0 where nothing varies.
        values = np.linalg.eigvalsh(products)
        if np.minimum(abs(values), abs(values - 1)).max() < 1e-12 * width:
            break
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * values[-1]
        shifted = products + (0 if values[0] > shift else shift) * np.eye(width)
        factor = np.linalg.cholesky(shifted).T @ factor
        products = gram(lambda rows, r=factor.T: np.linalg.solve(r, rows.T).T, width)
    # What the last pass left over belongs to the factor: A'A = factor' products factor.
    values, vectors_left = np.linalg.eigh(products)
    rest = np.sqrt(np.maximum(values, 0))[:, None] * vectors_left.T
    _, singular, right = np.linalg.svd(rest @ factor)
    kept = int((singular[:components] ** 2 > NEGLIGIBLE * singular[0] ** 2).sum())
    directions = right[:kept].T
    directions = directions * np.sign(directions[abs(directions).argmax(axis=0), np.arange(kept)])
    variances = singular[:kept] ** 2 / n
    scale = directions / np.sqrt(variances)
    error = abs(gram(lambda rows: rows @ scale, kept) / n - np.eye(kept)).max()
    return Whitening(n, sums, directions, variances, variances / (trace / n), float(error))


def _transform(model: Whitening):
    scale = model.directions / np.sqrt(model.variances)
    kept = len(model.variances)

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("x"))
            if not len(x):
                continue
            # Exact in whole numbers; as floats only to see whether they fit.
            off = model.n * x - model.sums
            fits = (off.astype(np.float64) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((off**2).sum(axis=1), mask=~fits)
            row = np.repeat(np.arange(len(x)), kept)
            each = np.tile(np.arange(kept), len(x))
            columns = [
                batch.column("key").take(pa.array(row)),
                pa.array((each + 1).astype(np.int32)),
                pa.array(np.full(len(row), model.n)),
                deviation.take(pa.array(row)),
                pa.array(((x - model.sums / model.n) @ scale).ravel()),
                pa.array(model.explained[each]),
                pa.array(np.full(len(row), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )

    return run


_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Project each vector on the leading components, scaled to unit variance.

    Entries are rounded down to steps of 1 / ``STEPS``, and the components are
    those of the distinct rounded vectors, so copies don't pull them. Returns one
    row per vector and component: the key, component (from 1), n (distinct
    vectors), deviation (squared distance from the mean, times (``STEPS`` n)**2),
    whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the result is from the identity).

    Vectors that are NULL or empty, or hold a NULL or an entry that isn't finite,
    are left out, as are those of another length than most (of equally frequent
    lengths, the longest counts). Repeated rows and NULL keys stay. If all
    vectors are equal there is no component and the result is empty. A deviation
    that a long can't hold is NULL.
    """
    rows = embeddings.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("c")).where(
        (F.size("c") > 0) & F.forall("c", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    )
    rounded = rows.select("key", F.transform("c", lambda c: F.floor(c * STEPS)).alias("x"))
    width = rounded.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rounded = rounded.where(F.size("x") == (width.width if width else 0))
    model = fit(stored(rounded.select("x").distinct(), "vectors"), components)
    schema = f"key {embeddings.schema[key].dataType.simpleString()}, {_RESULT}"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    return map_batches(rounded, _transform(model), schema).withColumnRenamed("key", key)


def table_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened vectors of the ``embeddings`` table."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
