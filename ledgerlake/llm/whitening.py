"""Leading principal components of embeddings, scaled so that they are uncorrelated with variance 1.

Entries are rounded down to steps of 1/1024, which makes sums exact: the result
doesn't depend on how the rows are spread over tasks. Three passes over the
vectors each leave a table whose size depends on the width of the vectors only:
their sums, their covariance, and the covariance of the finished components,
which shows how good these are.

The covariance's leading eigenvalues are found by slicing the spectrum. The
signs of the pivots of an LDLᵀ factorization of V - sI tell how many
eigenvalues lie above s. Halving intervals by that count isolates one
eigenvalue after the other, Rayleigh quotient iteration makes it precise, and
the counts on both sides of the result certify its number.

Rows whose vector is null, has a null or non-finite entry, or one beyond 2**32
in size are left out, and so are vectors of another width than most. Repeated
rows count as often as they occur. Components without variance don't exist, so
a table without two different vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import ranges

STEPS = 1024
#: Added to every level; shifts all vectors alike.
OFFSET = 100_000
COMPONENTS = 8
_LARGEST = 2.0 ** 32
_PIVOT = (1 + 17 ** 0.5) / 8


# ------------------------------------------------------------------ eigenvectors

def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    By Sylvester's law of inertia these are as many as the positive pivots of
    LDLᵀ. Pivots are single entries or blocks of two, which have one positive
    and one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = k = 0
    while k < len(a):
        column = np.abs(a[k + 1:, k])
        r = k + 1 + int(np.argmax(column)) if len(column) else k
        most = column[r - k - 1] if len(column) else 0.0
        double = False
        if abs(a[k, k]) < _PIVOT * most:
            row = np.abs(a[k:, r])
            row[r - k] = 0
            if abs(a[k, k]) * row.max() < _PIVOT * most ** 2:
                double = abs(a[r, r]) < _PIVOT * row.max()
                to = k + double
                a[[to, r]] = a[[r, to]]
                a[:, [to, r]] = a[:, [r, to]]
        if double:
            rest = a[k + 2:, k: k + 2]
            a[k + 2:, k + 2:] -= rest @ np.linalg.solve(a[k: k + 2, k: k + 2], rest.T)
            above += 1
        elif a[k, k]:
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k] / a[k, k], a[k + 1:, k])
            above += a[k, k] > 0
        k += 1 + double
    return int(above)


def _polished(matrix: np.ndarray, shift: float, known: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the ``known`` eigenvectors."""
    tiny = np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    vector, best = start, (np.inf, shift, start)
    for _ in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += tiny
            continue
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector = vector / np.linalg.norm(vector)
        shift = float(vector @ matrix @ vector)
        off = float(np.linalg.norm(matrix @ vector - shift * vector))
        if off >= best[0]:
            break
        best = off, shift, vector
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit vectors as rows."""
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    close = 8 * size * np.finfo(float).eps * top
    values, vectors = np.zeros(0), np.zeros((0, size))
    random = np.random.default_rng(size)
    for number in range(1, min(count, size) + 1):
        low, high, above_low, above_high = 0.0, top + close, size, 0
        if eigenvalues_above(matrix, close) < number:
            break
        while True:
            # Halve until the interval holds only this eigenvalue, or those that equal it.
            while (above_low > number or above_high < number - 1) and high - low > close:
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
            value, vector = _polished(matrix, (low + high) / 2, vectors, random.standard_normal(size))
            certain = (eigenvalues_above(matrix, value - close) >= number
                       > eigenvalues_above(matrix, value + close))
            if certain or high - low <= close:
                break
            # The iteration went to a neighbour: begin closer to this eigenvalue.
            middle = (low + high) / 2
            if (above := eigenvalues_above(matrix, middle)) >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


# ------------------------------------------------------------------ passes over the vectors

def _levels(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width of the column's vectors the rows that have usable ones, and these in whole steps."""
    width = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    start = np.cumsum(width) - width
    for size in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == size)
        values = flat[ranges(start[rows], width[rows])].reshape(-1, size)
        usable = (np.abs(values) < _LARGEST).all(axis=1)
        yield rows[usable], np.floor(STEPS * values[usable]).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for _, levels in _levels(batch.column(0)):
            rows, sums = total.get(levels.shape[1], (0, 0))
            total[levels.shape[1]] = rows + len(levels), sums + levels.sum(axis=0)
    for width, (rows, sums) in total.items():
        yield pa.RecordBatch.from_pydict({"width": np.full(width, width), "place": np.arange(width),
                                          "n": np.full(width, rows), "total": sums})


def _products(vectors: DataFrame, width: int, prepare) -> np.ndarray:
    """Sum over all rows of the products of each two columns of what ``prepare`` makes of the levels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, levels in _levels(batch.column(0)):
                if levels.shape[1] == width:
                    part = prepare(levels)
                    total = part.T @ part + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    found = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    i, j, value = (c.to_numpy() for c in found.toArrow().columns)
    matrix = np.zeros((int(i.max()) + 1,) * 2)
    matrix[i, j] = matrix[j, i] = value
    return matrix


def _deviation(levels: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Squared distance of each vector from the mean, times n squared, exact."""
    if n * int(np.abs(levels).max(initial=1)) < 2 ** 62 and max(map(abs, sums)) < 2 ** 62:
        apart = n * levels - np.array(sums)
        if levels.shape[1] * int(np.abs(apart).max(initial=0)) ** 2 < 2 ** 63:
            return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    apart = n * levels.astype(object) - np.array(sums, object)
    total = (apart * apart).sum(axis=1)
    return pa.array([str(x) if x < 10 ** 38 else None for x in total], pa.string()).cast(pa.decimal128(38, 0))


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component (numbered from 1 by falling variance).

    ``whitened`` is the vector's value of the component and ``explained`` the
    component's share of all variance. ``deviation`` is the vector's squared
    distance from the mean in steps, times the square of ``n``, the number of
    vectors; it is null from 10**38 on. ``identity_error`` is how far the
    covariance of all ``whitened`` values is from the identity, at most.
    """
    schema = (f"`{key}` {table.schema[key].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    vectors = table.select(vector)
    sums = (vectors.mapInArrow(_sums, "width long, place long, n long, total long").groupBy("width", "place")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    # As many rows as the vectors have entries, for each width that occurs.
    widest = sums.orderBy(F.desc("n"), F.desc("width"), "place").where("place = 0").first()
    if widest is None:
        return table.sparkSession.createDataFrame([], schema)
    width, n = widest["width"], widest["n"]
    total = [int(row["total"]) for row in sums.where(F.col("width") == width).orderBy("place").collect()]

    # Centred on whole numbers first, which keeps the products exact; the rest of the mean is below one step.
    centre = np.array([s // n for s in total])
    rest = np.array([s % n / n for s in total])
    covariance = _products(vectors, width, lambda x: (x - centre).astype(np.float64)) / n - np.outer(rest, rest)
    values, axes = leading_eigenpairs(covariance, count)
    if not len(values):
        return table.sparkSession.createDataFrame([], schema)
    scaled = (axes / np.sqrt(values)[:, None]).T

    def project(levels: np.ndarray) -> np.ndarray:
        return ((levels - centre) - rest) @ scaled

    error = float(np.abs(_products(vectors, width, project) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for batch in batches:
            for rows, levels in _levels(batch.column(1)):
                if levels.shape[1] != width or not len(rows):
                    continue
                each = pa.array(np.repeat(np.arange(len(rows)), many))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), n)), _deviation(levels, n, total).take(each),
                    pa.array(project(levels).ravel()), pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.select(key, vector).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Eight whitened components of every vector of the ``embeddings`` table.

    ``deviation`` is null where it is too large for 64 bits.
    """
    found = whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
