"""Ordinary least squares that also settles collinear features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions whose share of the features' variance is below this count as collinear.
COLLINEAR = 1e-12


def smallest_norm_fit(rows: DataFrame, features: Sequence[str], label: str) -> tuple[np.ndarray, float]:
    """Coefficients and intercept with the least squared error, and of those the ones of smallest norm.

    Two aggregations bring the means and spreads, then the products of the standardised columns, to
    the driver: a table of features by features, whatever the number of rows.  Its eigenvectors without
    variance are the directions that the data leave open; the coefficients get no part of them.
    Without rows everything is 0.
    """
    columns = [*features, label]
    moments = rows.agg(*[f(F.col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in columns]).first()
    if moments[0] is None:
        return np.zeros(len(features)), 0.0
    means, spreads = np.array(moments, dtype=float).reshape(2, -1)
    spreads = np.where(spreads > 1e-14 * np.abs(means), spreads, np.inf)  # a constant column explains nothing
    scaled = [(F.col(c) - F.lit(float(mean))) / F.lit(float(spread)) for c, mean, spread in zip(columns, means, spreads)]
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    products = np.zeros((size, size))
    for (i, j), value in zip(pairs, rows.agg(*[F.avg(scaled[i] * scaled[j]) for i, j in pairs]).first()):
        products[i, j] = products[j, i] = value
    values, vectors = np.linalg.eigh(products[:-1, :-1])
    known = values > COLLINEAR * size
    fitted = vectors[:, known] @ (vectors[:, known].T @ products[:-1, -1] / values[known])
    label_spread = spreads[-1] if np.isfinite(spreads[-1]) else 0.0
    coefficients = fitted * label_spread / spreads[:-1]
    varying = np.isfinite(spreads[:-1])
    open_directions = vectors[varying][:, ~known] / spreads[:-1][varying, None]
    if open_directions.size:
        own = coefficients[varying]
        coefficients[varying] = own - open_directions @ np.linalg.lstsq(open_directions, own, rcond=None)[0]
    return coefficients, float(means[-1] - coefficients @ means[:-1])


class LeastSquares(Estimator):
    """Fits :func:`smallest_norm_fit` and returns it as a transformer that can be saved."""

    def __init__(self, features: Sequence[str], label: str):
        super().__init__()
        self.features, self.label = features, label

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        coefficients, intercept = smallest_norm_fit(dataset, self.features, self.label)
        terms = [f"({float(c)!r}D) * `{name}`" for c, name in zip(coefficients, self.features)]
        return SQLTransformer(statement=f"SELECT *, {' + '.join([f'({intercept!r}D)', *terms])} AS prediction FROM __THIS__")
