"""Embeddings turned into uncorrelated components of unit variance, by slicing the covariance's spectrum.

The number of positive pivots in the LDL' factors of V - sI is the number of V's eigenvalues above s. Such
counts narrow down an interval around each leading eigenvalue until it holds no other. Rayleigh quotient
iteration then converges to the eigenvector within a few steps, and counts just beside the result certify its
number.

Vectors become whole numbers first, so that sums over any number of them are exact and do not depend on the
order in which Spark adds them up. Only sums reach the driver; their size follows from the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this, sums of whole numbers are exact in double precision.
EXACT = 1 << 53
EPSILON = np.finfo(float).eps
# Parts into which an interval of eigenvalues is cut at a time.
SLICES = 32


# ---------------------------------------------------------------------------- vectors as whole numbers

def whole_numbers(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a batch's usable vectors, and floor(scale * x) of their entries as one row each.

    Vectors that are null or hold null or non-finite entries are left out; short ones are filled up with zeros.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    filled = np.arange(width) < lengths[:, None]
    rows = np.zeros((len(lengths), width))
    rows[filled] = values
    usable = np.flatnonzero(np.isfinite(rows).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False))
    scaled = np.floor(rows[usable] * scale)
    if np.abs(scaled).max(initial=0) >= EXACT:
        raise OverflowError("vector entries are too large for exact sums")
    return usable, scaled.astype(np.int64)


def products(rows: np.ndarray) -> np.ndarray:
    """Sums over the rows of all products of two columns, exact: blocks are as long as doubles allow."""
    step = EXACT // max(1, int(np.abs(rows).max(initial=0)) ** 2)
    if not step:
        raise OverflowError("vector entries lie too far apart for exact sums")
    total = np.zeros((rows.shape[1],) * 2, np.int64)
    for start in range(0, len(rows), step):
        block = rows[start:start + step].astype(float)
        total += (block.T @ block).astype(np.int64)
    return total


def total_over(vectors: DataFrame, width: int, scale: int, measure: Callable[[np.ndarray], np.ndarray],
               exact: bool = True) -> list:
    """The sum over all vectors of what ``measure`` makes of a batch of them: an array of fixed length."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(whole_numbers(batch.column(0), width, scale)[1]).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    kind = "long" if exact else "double"
    sums = vectors.mapInArrow(partial, f"at long, part {kind}").groupBy("at").agg(
        F.sum(F.col("part").cast("decimal(38,0)") if exact else F.col("part")).alias("total")).orderBy("at")
    return [int(r["total"]) if exact else r["total"] for r in sums.collect()]


# ---------------------------------------------------------------------------- spectrum

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length:
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues lie above it: the positive pivots of LDL'."""
    tiny = EPSILON * max(np.abs(diagonal).max(), np.abs(side).max(initial=0))
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, e in zip(diagonal[1:], side):
        pivot = d - shifts - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` at right angles to the columns of ``found``."""
    vector = np.random.default_rng(found.shape[1]).standard_normal(len(matrix))
    close = False
    for step in range(50):
        # A shift that hits the eigenvalue exactly would leave nothing to solve.
        vector = np.linalg.solve(matrix - (shift + slack / 7) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector /= np.linalg.norm(vector)
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if close:
            break
        # One more step after the residual has vanished in rounding errors: it triples the exact digits.
        close = np.linalg.norm(matrix @ vector - value * vector) <= slack
        shift = value if step else shift
    return value, vector * np.copysign(1, vector[np.abs(vector).argmax()])


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors, as columns, for a covariance.

    Fewer come back where the matrix has no more that clearly exceed rounding errors. Equal eigenvalues get
    any vectors at right angles. The largest entry of each vector is positive.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not bound:
        return np.zeros(0), np.zeros((len(matrix), 0))
    slack = 8 * len(matrix) * EPSILON * bound
    bands = tridiagonal(matrix)
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(wanted, int(count_above(*bands, np.array([slack]))[0])) + 1):
        low, high = slack, bound + slack
        while True:
            cuts = np.linspace(low, high, SLICES + 1)
            above = count_above(*bands, cuts)
            here = np.flatnonzero(above[:-1] >= number)[-1]
            low, high = cuts[here], cuts[here + 1]
            narrow = high - low <= slack
            if narrow or above[here] - above[here + 1] == 1:
                value, vector = rayleigh(matrix, (low + high) / 2, vectors, slack)
                least, most = count_above(*bands, np.array([value - 2 * slack, value + 2 * slack]))
                if least >= number > most:
                    break
            if narrow:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


# ---------------------------------------------------------------------------- operator

@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned, with scaled vectors taken around ``centre``, whole numbers near their means."""

    scale: int
    count: int
    centre: np.ndarray
    # Exact sums of the centred vectors: what the rounding of the means left.
    rest: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / self.total_variance if len(self.variances) else self.variances

    def apply(self, scaled: np.ndarray) -> np.ndarray:
        """Components of scaled vectors, one row each."""
        return (scaled - self.centre - self.rest / max(1, self.count)) @ self.vectors / np.sqrt(self.variances)


def fit_whitening(embeddings: DataFrame, components: int = 32, scale: int = 64,
                  vector_column: str = "embedding") -> Whitening:
    """Learn the ``components`` leading directions of all usable vectors.

    Entries x count as floor(scale * x). Vectors that are null or hold null or non-finite entries take no part;
    shorter ones are filled up with zeros; repeated rows count each time. Without two different vectors there
    are no components. Raises an error where entries are too large for exact sums.
    """
    vectors = embeddings.select(F.col(vector_column).alias("vector"))
    width = max(0, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    count, *sums = total_over(vectors, width, scale, lambda rows: np.append(len(rows), rows.sum(axis=0))) or [0] * (width + 1)
    centre = np.array([round(Fraction(s, max(1, count))) for s in sums], np.int64)
    rest = [s - count * int(c) for s, c in zip(sums, centre)]
    around = total_over(vectors, width, scale, lambda rows: products(rows - centre)) if count else [0] * width ** 2
    covariance = np.array([float(Fraction(count * p - rest[i // width] * rest[i % width], max(1, count * count)))
                           for i, p in enumerate(around)]).reshape(width, width)
    values, found = leading_eigenpairs(covariance, components)
    return Whitening(scale, count, centre, np.array(rest, np.int64), values, found, float(np.trace(covariance)))


def whiten(embeddings: DataFrame, model: Whitening, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """(``id_column``, deviation, whitened) of every usable vector.

    ``whitened`` has one entry for each component, by falling variance; over the vectors learned from, entries
    have mean 0, variance 1 and no correlation. ``deviation`` is the vector's squared distance from the mean, times
    the squared number of vectors, which makes it a whole number. Other columns are ignored; the vectors that
    ``fit_whitening`` leaves out give no rows.
    """
    width, n, rest = len(model.centre), model.count, model.rest
    kind = embeddings.schema[id_column].dataType.simpleString()
    constant = sum(int(r) ** 2 for r in rest)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, scaled = whole_numbers(batch.column(1), width, model.scale)
            near = scaled - model.centre
            square, along = (near * near).sum(axis=1), near @ rest
            deviation = [Decimal(n * n * int(s) - 2 * n * int(a) + constant) for s, a in zip(square, along)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(usable)), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.array(list(model.apply(scaled)), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    return rows.mapInArrow(transform, f"id {kind}, deviation decimal(38,0), whitened array<double>") \
        .withColumnRenamed("id", id_column)


def identity_error(embeddings: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, by its largest entry."""
    size = len(model.variances)
    if not size:
        return 0.0

    def measure(scaled: np.ndarray) -> np.ndarray:
        z = model.apply(scaled)
        return np.vstack([z.sum(axis=0), z.T @ z])

    sums = total_over(embeddings.select(F.col(vector_column).alias("vector")), len(model.centre), model.scale, measure,
                      exact=False)
    mean, *square = np.array(sums).reshape(size + 1, size) / model.count
    return float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(size)).max())
