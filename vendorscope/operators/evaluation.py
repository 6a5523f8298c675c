"""Model evaluation: coefficient of determination, leaderboard, winner choice.

All three read a few aggregated numbers per model; only those reach the
driver-side plan, never the scored rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.config import MODEL_NAMES, SAVE_TIE_ORDER


def _r2(sse: Column, sst: Column, n: Column) -> Column:
    """1 - SSE/SST; with constant labels 1 if every prediction is exact, else 0."""
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )


def r_squared_table(
    df: DataFrame,
    label: str,
    predictions: Mapping[str, Column],
    test_flag: str = "is_test",
    digits: int | None = None,
) -> DataFrame:
    """One row per model: ``r2_all`` over all rows and ``r2_test`` over held-out rows.

    A single aggregation computes every model's squared errors and the label's
    spread, so the scored rows are read once.
    """
    y = F.col(label)
    test = F.col(test_flag)
    aggs = [
        F.count(y).alias("n_all"),
        (F.var_pop(y) * F.count(y)).alias("sst_all"),
        F.count(F.when(test, y)).alias("n_test"),
        (F.var_pop(F.when(test, y)) * F.count(F.when(test, y))).alias("sst_test"),
    ]
    for name, pred in predictions.items():
        err = (y - pred) * (y - pred)
        aggs.append(F.sum(err).alias(f"sse_all_{name}"))
        aggs.append(F.sum(F.when(test, err)).alias(f"sse_test_{name}"))
    totals = df.where(y.isNotNull()).agg(*aggs)
    per_model = F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                _r2(F.col(f"sse_all_{name}"), F.col("sst_all"), F.col("n_all")).alias("r2_all"),
                _r2(F.col(f"sse_test_{name}"), F.col("sst_test"), F.col("n_test")).alias("r2_test"),
            )
            for name in predictions
        ]
    )
    out = totals.select(F.inline(per_model))
    if digits is not None:
        out = out.select("model", F.round("r2_all", digits).alias("r2_all"), F.round("r2_test", digits).alias("r2_test"))
    return out


def _priority(order: Sequence[str]) -> Column:
    expr = None
    for i, name in enumerate(order):
        expr = (F.when(F.col("model") == name, F.lit(i))) if expr is None else expr.when(F.col("model") == name, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def leaderboard(r2: DataFrame, r2_col: str, tie_order: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Models by ``r2_col`` descending; equal values in ``tie_order``; the first is best.

    The table has one row per model, so its unpartitioned window sorts a
    handful of rows.
    """
    w = Window.orderBy(F.col(r2_col).desc_nulls_last(), _priority(tie_order))
    return r2.withColumn("position", F.row_number().over(w).cast("long")).withColumn(
        "is_best", F.col("position") == 1
    )


def choose_model(r2: DataFrame, r2_col: str, tie_order: Sequence[str] = SAVE_TIE_ORDER) -> DataFrame:
    """One row: the model with the highest ``r2_col``; equal values follow ``tie_order``."""
    rank_key = F.struct(F.col(r2_col), (-_priority(tie_order)).alias("pref"))
    return r2.where(F.col(r2_col).isNotNull()).agg(
        F.max_by("model", rank_key).alias("model"), F.max_by(F.col(r2_col), rank_key).alias("r2")
    )


def holdout_flag(keys: Sequence[str], seed: int = 42, share: tuple[int, int] = (1, 5)) -> Column:
    """Repeatable held-out flag from the key alone.

    ``h`` is the unsigned number in the first 8 hex digits of
    ``md5('seed|key1|key2')``; the row is held out when ``h % b < a`` for a
    share of ``a/b``.  Independent of row order, partitioning and other rows.
    """
    a, b = share
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(b)) < F.lit(a)
