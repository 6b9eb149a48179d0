"""Whitened embeddings: their leading principal components, each scaled to variance 1.

Vectors are first put on a grid of whole numbers, so that sums are exact and
equal vectors can be counted once.  Spark adds up the covariance; the driver
only sees one matrix with a row and a column per dimension.

Eigenvalues are found by slicing the spectrum: a factorisation LDL^T of the
covariance less a multiple of the identity has as many positive pivots as there
are eigenvalues above that multiple.  Such counts close in on the k-th largest
eigenvalue until it is alone, Rayleigh quotient iteration finds its vector, and
the counts on both sides of the result certify that it is the k-th one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.rows import arrow_schema, record_batch, written

#: Steps of the grid per unit, and the number added to each place on it.
GRID = 64
OFFSET = 1_000_000

#: Entries beyond this count as not finite, since their sums would not fit a long.
LARGEST_ENTRY = 2.0**30

#: A component is left out if its share of the largest eigenvalue is lost in rounding.
LEAST_SHARE = 1e-11

#: Pivots of two rows are taken where a single one would be smaller than this share of the largest entry.
PIVOT = (1 + 17**0.5) / 8


def grid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, x) with every vector on the grid.

    Vectors that are null, empty or hold a null or non-finite entry go, and so do
    those of another length than most, which have no covariance with the others.
    """
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST_ENTRY, F.lit(False)))
    place = F.transform(column, lambda c: F.floor(c.cast("double") * GRID) + OFFSET)
    rows = embeddings.where(usable & (F.size(column) > 0)).select("vec_id", place.cast("array<long>").alias("x"))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (common["size"] if common else 0))


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors ``x`` of a batch as rows of a matrix."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def total(vectors: DataFrame, each: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of what ``each`` gives for parts of the vectors; ``kind`` is ``long`` or ``double``.

    Every task adds up its own part, and Spark adds the parts entry by entry.
    """
    ddl = f"entry int, amount {kind}"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = None
        for batch in batches:
            if batch.num_rows:
                part = each(matrix_of(batch)).ravel()
                parts = part if parts is None else parts + part
        if parts is not None:
            yield record_batch(schema, [np.arange(len(parts), dtype=np.int32), parts])

    sums = vectors.select("x").mapInArrow(run, ddl).groupBy("entry").agg(F.sum("amount").alias("amount"))
    return sums.toArrow().sort_by("entry").column("amount").to_numpy()


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``, from the pivots of LDL^T."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = sizes.diagonal()
        place = int(diagonal.argmax())
        largest = sizes.max()
        if largest == 0:
            break
        if diagonal[place] >= PIVOT * largest:
            chosen = [place]
            above += int(rest[place, place] > 0)
        else:
            chosen = list(np.unravel_index(sizes.argmax(), sizes.shape))
            above += 1  # such a pair has one positive and one negative eigenvalue
        others = np.delete(np.arange(len(rest)), chosen)
        beside = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(chosen, chosen)], beside.T)
        rest = (rest + rest.T) / 2
    return above


def without(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The vector at length 1, at right angles to those found."""
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
    return vector / np.linalg.norm(vector)


def iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray], rounding: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the neighbourhood of ``shift``, away from the vectors found."""
    eye = np.eye(len(matrix))
    vector = without(np.random.default_rng(len(found)).normal(size=len(matrix)), found)
    value = shift
    for step in range(30):
        try:
            vector = without(np.linalg.solve(matrix - value * eye, vector), found)
        except np.linalg.LinAlgError:
            value += rounding  # the shift met an eigenvalue exactly
            continue
        if step >= 2:  # the first steps only turn the vector towards the nearest eigenvalue
            value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - (vector @ matrix @ vector) * vector) <= rounding:
            break
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    At most ``most`` are returned, without those that are zero but for rounding.
    Equal eigenvalues get vectors at right angles to each other.
    """
    top = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    rounding = 4 * len(matrix) * np.finfo(float).eps * top
    values: list[float] = []
    vectors: list[np.ndarray] = []
    while top > 0 and len(values) < min(most, len(matrix)):
        number = len(values) + 1
        low, high = -rounding, top + rounding
        while True:
            middle = (low + high) / 2
            if high - low > rounding:
                above = count_above(matrix, middle)
                low, high = (middle, high) if above >= number else (low, middle)
                if count_above(matrix, low) > number:
                    continue  # smaller eigenvalues are still beside it
                middle = (low + high) / 2
            value, vector = iterate(matrix, middle, vectors, rounding)
            alone = low - rounding <= value <= high + rounding
            certain = count_above(matrix, value - 2 * rounding) >= number > count_above(matrix, value + 2 * rounding)
            if (alone and certain) or high - low <= rounding:
                break
        if value <= LEAST_SHARE * max([value, *values]) or value <= rounding:
            break
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)).T


@dataclass
class Whitening:
    """How to whiten vectors: sums and number of the different ones, and the components with their shares."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean; whole numbers until the division."""
        return (x * self.count - self.sums) / self.count

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance from the mean times the squared count; None if it does not fit a long."""
        apart = x * self.count - self.sums
        exact = (apart * apart).sum(1)
        return [
            value if rough < 2.0**63 else None
            for value, rough in zip(exact.tolist(), (apart.astype(float) ** 2).sum(1).tolist(), strict=True)
        ]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to (x) with every different vector counted once; None without vectors."""
    fitted = written(vectors.select("x").distinct(), "whitening")
    count = fitted.count()
    if not count:
        return None
    sums = total(fitted, lambda x: x.sum(0), "long")
    fit = Whitening(count, sums, np.empty(0), np.empty((len(sums), 0)), np.empty(0))

    def products(x: np.ndarray) -> np.ndarray:
        centred = fit.centred(x)
        return centred.T @ centred

    covariance = total(fitted, products, "double").reshape(len(sums), -1) / count
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_components(covariance, components)
    fit = Whitening(count, sums, values, directions, values / max(covariance.trace(), np.finfo(float).tiny))
    if len(values):
        reached = total(fitted, lambda x: fit.whiten(x).T @ fit.whiten(x), "double").reshape(len(values), -1) / count
        fit.identity_error = float(np.abs(reached - np.eye(len(values))).max())
    return fit


def whiten_embeddings(embeddings: DataFrame, components: int = 16, column: str = "embedding") -> DataFrame:
    """One row per usable vector and component, as ``grid_vectors`` and ``leading_components`` describe.

    Returned are vec_id, component (from 1), n (different vectors), deviation
    (n squared times the squared distance from the mean, null if too large for a
    long), whitened, explained (share of the total variance) and identity_error
    (how far the whitened covariance is from the identity).  Repeated rows each
    get their result.  Without vectors, or with one only, there are no components
    and no rows.
    """
    ddl = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    schema = arrow_schema(ddl)
    vectors = grid_vectors(embeddings, column)
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.values):
        return embeddings.sparkSession.createDataFrame([], ddl)
    shared = embeddings.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        size = len(fit.values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch)
            each = np.repeat(np.arange(len(x)), size)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                np.full(len(each), fit.count),
                pa.array(fit.deviations(x), pa.int64()).take(pa.array(each)),
                fit.whiten(x).ravel(),
                np.tile(fit.explained, len(x)),
                np.full(len(each), fit.identity_error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=schema)

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, ddl)
