import numpy as np
import pytest

from vendorscope.operators.least_squares import LeastSquares, smallest_norm_fit

NAMES = ["a", "b", "c", "d"]


def table(spark, x, y):
    rows = [(*map(float, values), float(label)) for values, label in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join(f"{name} double" for name in [*NAMES, "y"]))


def features(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4)) * [1, 1e6, 1e-3, 20] + [5, 1e7, 0, -3]
    if kind == "collinear":
        x[:, 3] = 2 * x[:, 0] - 3e-6 * x[:, 1] + 1
    if kind == "constant":
        x[:, 1] = 7
        x[:, 2] = x[:, 0]
    if kind == "few rows":
        x = x[:3]
    return x


@pytest.mark.parametrize("kind", ["full", "collinear", "constant", "few rows"])
def test_coefficients_are_those_of_smallest_norm(spark, kind):
    x = features(kind)
    y = x @ [1.5, 2e-6, 100.0, -0.3] + np.random.default_rng(4).normal(size=len(x))
    centred = x - x.mean(axis=0)
    expected = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-13)[0]
    found, intercept = smallest_norm_fit(table(spark, x, y), NAMES, "y")
    spread = np.ptp(y)
    new = features("full") + 0.5  # rows off the plane of the collinear ones too
    predicted = new @ found + intercept
    assert np.abs(predicted - ((new - x.mean(axis=0)) @ expected + y.mean())).max() < 1e-6 * max(spread, np.ptp(predicted))


def test_fitted_model_predicts(spark):
    x = features("full")
    rows = table(spark, x, x @ [1.0, 0.0, 2.0, 3.0] - 4)
    for row in LeastSquares(NAMES, "y").fit(rows).transform(rows).collect():
        assert row.prediction == pytest.approx(row.y, abs=1e-6)
    assert smallest_norm_fit(rows.limit(0), NAMES, "y")[1] == 0.0
