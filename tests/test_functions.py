"""Column functions against plain-Python computations, including edge rows."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from vendorscope.functions.exact_sums import Tally, exact_mean_cents
from vendorscope.functions.ranking import average_rank
from vendorscope.functions.time import age_in_months, parse_date_text, recency_days, timestamp_literal


def test_exact_mean_rounds_ties_half_to_even(spark):
    rng = random.Random(7)
    groups = [[float(rng.randint(-40, 400)) / rng.choice([1, 2]) for _ in range(rng.choice([1, 8, 40, 200]))] for _ in range(300)]
    groups.append([1.0] * 197 + [2.0] * 3)  # 1.015
    frame = spark.createDataFrame([(g, x) for g, values in enumerate(groups) for x in values], "g long, x double")
    tally = Tally(("g",), {"x": "x"})
    found = dict(tally.totals(tally.partial(frame)).select("g", exact_mean_cents("x")).collect())
    assert found == {g: float(round(Fraction(sum(values)) / len(values), 2)) for g, values in enumerate(groups)}
    assert found[300] == 1.02


def test_average_rank_ties_and_nulls(spark):
    values = [1, 1, 2, None, 3, 3, 3]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "g long, i long, v long")
    asc = df.select("i", average_rank("v", ["g"]).alias("r")).orderBy("i").collect()
    assert [r["r"] for r in asc] == [1.5, 1.5, 3.0, None, 5.0, 5.0, 5.0]
    desc = df.select("i", average_rank("v", ["g"], descending=True).alias("r")).orderBy("i").collect()
    assert [r["r"] for r in desc] == [5.5, 5.5, 4.0, None, 2.0, 2.0, 2.0]


def test_age_truncates_and_recency_floors(spark):
    as_of = dt.datetime(2024, 2, 1)
    moments = [
        as_of - dt.timedelta(days=59),
        as_of - dt.timedelta(days=60),
        as_of + dt.timedelta(days=45),
        as_of - dt.timedelta(hours=2),
        as_of + dt.timedelta(hours=1),
        None,
    ]
    df = spark.createDataFrame([(i, m.isoformat(sep=" ") if m else None) for i, m in enumerate(moments)], "i long, t string")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    clock = timestamp_literal(as_of)
    rows = df.select("i", age_in_months("t", clock).alias("age"), recency_days("t", clock).alias("rec")).orderBy("i").collect()
    assert [r["age"] for r in rows] == [1, 2, -1, 0, 0, None]
    assert [r["rec"] for r in rows] == [59, 60, -45, 0, -1, None]


def test_parse_date_text(spark):
    cases = {
        "2024-1-5": dt.datetime(2024, 1, 5),
        " 2024-01-05 ": dt.datetime(2024, 1, 5),
        "2024-01-05 10:20:30": dt.datetime(2024, 1, 5, 10, 20, 30),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2023-02-29": None,
        "2024-02-30": None,
        "2024-01-05 24:00:00": None,
        "2024-01-05 23:59:60": None,
        "2024-01-05 10:00": None,
        "2024-01-05T10:00:00": None,
        "2024-01-05  10:00:00": None,
        "05/01/2024": None,
        "N/A": None,
        "": None,
        "24-01-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_date_text("s").alias("t")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_ranks_are_doubles(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(0, 1.0), (0, 2.0)], "g long, v double")
    assert isinstance(df.select(average_rank("v", ["g"]).alias("r")).schema["r"].dataType, T.DoubleType)


def test_parse_date_text_rejects_line_breaks_and_year_zero(spark):
    df = spark.createDataFrame([("2024-01-05\n",), ("0000-01-05",), (" 2024-01-05 ",)], "s string")
    assert [r[0] is None for r in df.select(parse_date_text("s")).collect()] == [True, True, False]
