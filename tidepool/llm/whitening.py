"""Whiten vectors: turn and scale them so that their components are uncorrelated with variance 1.

The scatter matrix of the vectors is factored by a pivoted Cholesky
decomposition, and a one-sided Jacobi iteration turns the factor's columns until
they are orthogonal.  Their squared lengths are the eigenvalues and their
directions the components.  Working on the factor and not on the matrix keeps
small eigenvalues exact next to large ones.

Spark does all work that grows with the rows; the driver only handles matrices
of the vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import saved

LARGEST_LONG = 2 ** 63 - 1
ROUNDING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors with whole-number or float ``sums``; a component per row of ``components``.

    ``eigenvalues`` are the components' variances and ``explained`` their
    shares of the total.  ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity, at its worst entry.
    """

    n: int
    sums: tuple
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return centre(vectors, self.sums, self.n)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def centre(vectors: np.ndarray, sums: tuple, n: int) -> np.ndarray:
    """Vectors less their mean.  Whole numbers lose nothing to rounding, however large the mean is."""
    whole = np.array([total // n for total in sums], vectors.dtype)
    return (vectors - whole).astype(float) - np.array([float(total % n) / n for total in sums])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to ``matrix``, as many columns as its rank.

    Each step takes the largest variance left, so L is triangular once its rows are put in that order.
    A row of which less than ``ROUNDING`` of its own variance is left depends on those before it.
    """
    left, columns = np.array(matrix, float), []
    least = ROUNDING * left.diagonal()
    open_rows, waiting = least > 0, np.ones(len(left), bool)
    while (open_rows := open_rows & (left.diagonal() > least)).any():
        pivot = int(np.argmax(np.where(open_rows, left.diagonal(), -np.inf)))
        column = np.where(waiting, left[:, pivot], 0) / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        open_rows[pivot] = waiting[pivot] = False
        columns.append(column)
    return np.array(columns).reshape(-1, len(left)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal: a one-sided Jacobi iteration.

    A round rotates disjoint pairs all at once; over a sweep every two columns meet.
    """
    turned = np.hstack((factor, np.zeros((len(factor), factor.shape[1] % 2))))
    n = turned.shape[1]
    places = np.arange(n)
    for _ in range(sweeps if n else 0):
        worst = 0.0
        for _ in range(n - 1):
            left, right = places[:n // 2], places[:n // 2 - 1:-1]
            one, two = turned[:, left], turned[:, right]
            a, b, c = (one * one).sum(0), (two * two).sum(0), (one * two).sum(0)
            size = np.sqrt(a * b)
            far = np.abs(c) > 1e-16 * size
            worst = max(worst, float((np.abs(c[far]) / size[far]).max(initial=0)))
            ratio = (b - a) / np.where(far, 2 * c, 1)
            slope = np.where(far, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio)), 0.0)
            cosine = 1 / np.hypot(1, slope)
            turned[:, left], turned[:, right] = cosine * (one - slope * two), cosine * (slope * one + two)
            places = np.concatenate((places[:1], np.roll(places[1:], 1)))
        if worst < 1e-15:
            break
    return turned[:, :factor.shape[1]] if factor.shape[1] % 2 == 0 else turned


def eigen_of(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix in falling order, and a unit vector for each; those of 0 are left out."""
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned * turned).sum(0))
    order = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] > 0]
    return lengths[order] ** 2, (turned[:, order] / lengths[order]).T


def complete(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    entry_ok = lambda entry: entry.isNotNull() & ~F.isnan(entry.cast("double")) & (F.abs(entry.cast("double")) < float("inf"))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(vector, entry_ok), F.lit(False))


def _matrix_sum(vectors: DataFrame, cell_values) -> np.ndarray | None:
    """Add up a small matrix over all rows: a partial one for each task, summed cell by cell by Spark."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + cell_values(np.stack(batch["vector"].to_numpy()))
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.mapInPandas(partial, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return None if cells.empty else cells.sort_values("cell")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, n_components: int) -> Whitening:
    """Fit on the distinct vectors of the column ``vector``, an array of whole numbers or floats.

    Vectors that are null or hold null or non-finite entries don't count, nor
    do those with another length than most (of equally common lengths, the
    longest is taken).  There are fewer components than asked for if the
    vectors vary in fewer directions, and none without two different vectors.
    """
    usable = vectors.where(complete(F.col("vector"))).select("vector")
    whole = dict(vectors.dtypes)["vector"] in ("array<bigint>", "array<int>")
    usable = saved(usable.distinct(), "vectors")
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return Whitening(0, (), np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)
    usable, n = usable.where(F.size("vector") == length["size"]), length["count"]
    exact = "decimal(38,0)" if whole else "double"
    places = usable.select(F.posexplode("vector").alias("place", "entry")).groupBy("place").agg(
        F.sum(F.col("entry").cast(exact)).alias("total")).orderBy("place").collect()
    sums = tuple(int(row["total"]) if whole else row["total"] for row in places)

    def scatter_of(rows: np.ndarray) -> np.ndarray:
        centred = centre(rows, sums, n)
        return centred.T @ centred

    scatter = _matrix_sum(usable, scatter_of).reshape(len(sums), -1)
    values, components = eigen_of(scatter)
    trace = scatter.trace()
    values, components = values[:n_components], components[:n_components]
    model = Whitening(n, sums, components, values / n, values / (trace or 1), 0.0)
    if not len(values):
        return model

    def square_of(rows: np.ndarray) -> np.ndarray:
        whitened = model.project(rows)
        return whitened.T @ whitened

    covariance = _matrix_sum(usable, square_of).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, components, model.eigenvalues, model.explained, error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, an array with a number for each component, and ``deviation`` to rows with a ``vector``.

    ``deviation`` is the squared distance of n times the vector from the sum of
    all, for whole numbers exact, and null where no long can hold it.  Rows
    that the fit would not take are left out.
    """
    kept = rows.where(complete(F.col("vector")) & (F.size("vector") == len(model.sums)))

    def apply(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"whitened": [], "deviation": []})
        stacked = np.stack(vectors.to_numpy())
        far = model.n * model.centred(stacked)
        if (far * far).sum(1).max() * 1.01 < LARGEST_LONG and stacked.dtype.kind == "i":
            exact = model.n * (stacked - np.array([total // model.n for total in model.sums])) - np.array(
                [total % model.n for total in model.sums])
            deviation = (exact * exact).sum(1).tolist()
        else:
            deviation = [_squared_distance(vector, model) for vector in stacked.tolist()]
        return pd.DataFrame({"whitened": list(model.project(stacked)), "deviation": pd.array(deviation, "Int64")})

    found = F.pandas_udf(apply, "whitened array<double>, deviation long")(F.col("vector"))
    return kept.select("*", found.alias("_found")).select(*rows.columns, "_found.whitened", "_found.deviation")


def _squared_distance(vector: list, model: Whitening) -> int | None:
    distance = sum((model.n * entry - total) ** 2 for entry, total in zip(vector, model.sums))
    return int(distance) if distance <= LARGEST_LONG else None
