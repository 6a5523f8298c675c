"""The distributed rank equals the window rank, including one oversized group."""

import random

import pytest
from pyspark.sql import functions as F

from vendorscope.config import BEST_FIRST
from vendorscope.functions.ranking import average_rank, average_rank_distributed
from vendorscope.plans import shortlist


def test_matches_window_rank_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(0, i, rng.choice([None, rng.randint(0, 50) / 2])) for i in range(3000)]  # one hot group
    rows += [(g, i, rng.choice([None, float(rng.randint(0, 5))])) for g in range(1, 200) for i in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "g long, i long, v double").repartition(16)
    for descending in (False, True):
        expected = df.withColumn("r", average_rank("v", ["g"], descending))
        got = average_rank_distributed(df, "v", ["g"], descending, "r")
        diff = expected.select("g", "i", "r").exceptAll(got.select("g", "i", "r"))
        assert diff.count() == 0
        assert got.count() == df.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shortlist_same_either_way(spark, request, which):
    data_dir = request.getfixturevalue(which)
    window = shortlist.shortlist_by_score(spark, data_dir)
    distributed = shortlist.shortlist_by_score(spark, data_dir, BEST_FIRST.replace(rank_method="distributed"))
    assert window.exceptAll(distributed).count() == 0
    assert distributed.exceptAll(window).count() == 0
    ranks = shortlist.feature_ranks(spark, data_dir, BEST_FIRST.replace(rank_method="distributed"))
    base = shortlist.feature_ranks(spark, data_dir)
    assert ranks.select(*base.columns).exceptAll(base).count() == 0
    assert ranks.where(F.col("rank_base_price").isNull()).count() == base.where(F.col("rank_base_price").isNull()).count()
