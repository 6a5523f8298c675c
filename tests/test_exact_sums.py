"""Exact sums of doubles against ``math.fsum``."""

import math
import random

import pytest
from pyspark.sql import functions as F

from vendorscope.functions import exact_sums
from vendorscope.functions.exact_sums import Tally, round_cents

TALLY = Tally(("g",), {"x": "x"}, {"rows": ("count", "1"), "last": ("max", "i")})


def value_of(rng, kind):
    if kind == "prices":
        return rng.choice([None, 0.0, round(rng.uniform(-50, 5000), 2), round(rng.uniform(0, 1), 3), 1.005])
    if kind == "magnitudes":
        return rng.choice([-1, 1]) * rng.random() * 2.0 ** rng.randint(-90, 90)
    if kind == "extremes":
        return rng.choice([5e-324, -5e-324, 1e-310, 2.0**-72, 2.0**47, 2e12, 1.7e308, -1.7e308, 1.0, -1e16, 3e-20])
    if kind == "usual":  # near ties of rounding again, of values that share the usual scale
        high = rng.choice([2.0**28, 2.0**29, 2.0**30, 2.0**36, 2.0**38, 2.0**46])
        return rng.choice([-1, 1]) * rng.choice([high, high, high * 2.0**-53, high * 2.0**-52, 2.0**-70, 0.1])
    low, high = rng.choice([(1.0, 2.0**-53), (2.0**53, 1.0), (1e300, 1e284)])  # near ties of rounding
    return rng.choice([low, -low, high, -high, high / 2, 2.0**-1000])


@pytest.mark.parametrize("kind", ["prices", "magnitudes", "extremes", "ties", "usual"])
def test_sums_are_those_of_fsum(spark, kind):
    rng = random.Random(kind)
    groups = [[value_of(rng, kind) for _ in range(rng.randint(1, 40))] for _ in range(300)]
    rows = [(g, i, x) for g, values in enumerate(groups) for i, x in enumerate(values)]
    frame = spark.createDataFrame(rows, "g long, i long, x double").repartition(5)
    whole = TALLY.totals(TALLY.partial(frame))
    first, second = TALLY.partial(frame.where("i % 2 = 0")), TALLY.partial(frame.where("i % 2 = 1"))
    merged = TALLY.totals(TALLY.merge(first.unionByName(second)))
    for table in (whole, merged):
        found = {row.g: row for row in table.collect()}
        for g, values in enumerate(groups):
            present = [x for x in values if x is not None]
            try:
                total = math.fsum(present) if present else None
            except OverflowError:  # raised even where only an intermediate sum is too large
                continue
            assert (found[g].x, found[g].x_n) == (total, len(present)), (g, values)
            assert (found[g].rows, found[g].last) == (len(values), len(values) - 1)


def test_usual_sums_need_no_array_functions(spark, monkeypatch):
    general = exact_sums._carried
    monkeypatch.setattr(exact_sums, "_carried", lambda parts: F.when(F.raise_error(F.lit("general")).isNull(), general(parts)))
    values = [(g, i, x) for g in range(50) for i, x in enumerate([0.1 * g, 5.37, -1234.56, 2e9, None])]
    frame = spark.createDataFrame([*values, (50, 0, None)], "g long, i long, x double")
    found = {row.g: row.x for row in TALLY.totals(TALLY.partial(frame)).collect()}
    assert found == {g: math.fsum([0.1 * g, 5.37, -1234.56, 2e9]) for g in range(50)} | {50: None}


def test_sums_of_very_many_values(spark):
    frame = spark.range(100_000).selectExpr("0L AS g", "id AS i", "0.1D AS x")
    assert TALLY.totals(TALLY.partial(frame)).first().x == math.fsum([0.1] * 100_000)


def test_infinite_values_give_infinite_sums(spark):
    frame = spark.createDataFrame([(1, 1, math.inf), (1, 2, -1e308), (2, 1, -math.inf)], "g long, i long, x double")
    assert {row.g: row.x for row in TALLY.totals(TALLY.partial(frame)).collect()} == {1: math.inf, 2: -math.inf}


def test_rounding_follows_the_binary_value(spark):
    values = [1.015, 0.545, 0.125, 0.375, -0.125, 1.0050004, 2e12]
    frame = spark.createDataFrame([(x,) for x in values], "x double")
    assert [row[0] for row in frame.select(round_cents("x")).collect()] == [1.01, 0.55, 0.12, 0.38, -0.12, 1.01, 2e12]
