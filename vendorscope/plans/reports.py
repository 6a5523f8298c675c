"""Diagnostics, pair analytics and evaluation reports over the shortlist inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorscope.config import AS_WRITTEN, BEST_FIRST, FEATURES, MODEL_NAMES, ShortlistConfig
from vendorscope.functions.exact_sums import Tally, exact_mean_cents, mean_cents
from vendorscope.operators import diagnostics
from vendorscope.operators.cleaning import clean_suppliers
from vendorscope.operators.evaluation import choose_model, holdout_flag, leaderboard, r_squared_table
from vendorscope.operators.features import null_feature_names
from vendorscope.operators.positions import dense_codes, global_position
from vendorscope.operators.scoring import ITEM_GROUP, rank_in_item
from vendorscope.plans.shortlist import as_sources, scored_pairs, scoped_lines, unit_features
from vendorscope.session import cut_lineage
from vendorscope.sources.tables import load_purchases, load_suppliers

# ---- data quality -----------------------------------------------------------


def unknown_suppliers(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Suppliers with scoped lines but no master row in the unit (their lines are dropped)."""
    master = load_suppliers(spark, as_sources(data_dir).suppliers, config.unit_id)
    return diagnostics.unknown_suppliers(scoped_lines(spark, data_dir, config), master)


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers listed more than once in a unit's master, and whether the copies disagree."""
    return diagnostics.master_conflicts(load_suppliers(spark, as_sources(data_dir).suppliers, None))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated purchase lines per unit (NaN kept, so NaN equals NaN)."""
    lines = load_purchases(spark, as_sources(data_dir).purchases, None, nan_as_null=False)
    return diagnostics.duplicate_lines(lines)


def scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, usable-line, supplier and item counts per unit, item type and organization."""
    return diagnostics.scope_summary(load_purchases(spark, as_sources(data_dir).purchases, None))


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered and received value per unit, supplier and currency, whole history."""
    return diagnostics.supplier_spend(load_purchases(spark, as_sources(data_dir).purchases, None))


def order_type_values(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Distinct order types among the scoped lines, null included."""
    return diagnostics.order_type_values(scoped_lines(spark, data_dir, config))


def org_names_by_id(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Distinct spellings of each scoped organization's name."""
    return diagnostics.org_names_by_id(scoped_lines(spark, data_dir, config))


def frequency_preview(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """First five rows of the pair and supplier order-frequency tables."""
    return diagnostics.frequency_preview(scoped_lines(spark, data_dir, config))


# ---- pair analytics ---------------------------------------------------------


def ranked_pairs(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Scored pairs with the best-first and as-written ranks and shortlist flags.

    Both ranks partition by (unit, item), so they share one shuffle with the
    feature ranks.
    """
    scored = scored_pairs(spark, data_dir, config)
    best = rank_in_item(scored, "score", True, name="rank_best_first")
    both = rank_in_item(best, "score", False, name="rank_as_written")
    return both.withColumns(
        {
            "shortlisted": F.coalesce(_condition(config.k, BEST_FIRST.ties, "rank_best_first"), F.lit(False)),
            "shortlisted_as_written": F.coalesce(
                _condition(config.k, AS_WRITTEN.ties, "rank_as_written"), F.lit(False)
            ),
        }
    )


def _condition(k: int, ties: str, rank: str) -> Column:
    col = F.col(rank)
    if ties == "within":
        return col <= F.lit(float(k))
    return col.isin([float(i) for i in range(1, k + 1)])


def item_price_spread(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Lowest and highest average supplier price per item, and their ratio."""
    features = unit_features(spark, data_dir, config)
    return (
        features.groupBy("item_id")
        .agg(
            F.count("base_price").alias("suppliers"),
            F.min("base_price").alias("min_price"),
            F.max("base_price").alias("max_price"),
        )
        .where(F.col("suppliers") >= 1)
        .withColumn(
            "spread_ratio",
            F.when(F.col("min_price") > 0, F.col("max_price") / F.col("min_price")),
        )
    )


def supplier_scorecard(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Per supplier: items, scored items, shortlisted items, best rank, mean score."""
    pairs = ranked_pairs(spark, data_dir, config)
    return pairs.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("score").alias("scored"),
        F.count_if("shortlisted").alias("shortlisted"),
        F.min(F.when(F.col("shortlisted"), F.col("rank_best_first"))).alias("best_rank"),
        F.avg("score").alias("mean_score"),
    )


def item_competition(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Per item: competing, scored and shortlisted suppliers, and the score range."""
    pairs = ranked_pairs(spark, data_dir, config)
    return pairs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count("score").alias("scored"),
        F.count_if("shortlisted").alias("shortlisted"),
        F.count_if("shortlisted_as_written").alias("shortlisted_as_written"),
        F.max("score").alias("top_score"),
        F.min("score").alias("bottom_score"),
    )


def tie_gaps(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Items whose exact-rank shortlist loses suppliers to ties, with both shortlist sizes."""
    pairs = ranked_pairs(spark, data_dir, config)
    per_item = pairs.groupBy("item_id").agg(
        F.count("score").alias("scored"),
        F.count_if("shortlisted_as_written").alias("kept_as_written"),
        F.count_if("shortlisted").alias("kept_best_first"),
    )
    return per_item.where(
        (F.col("scored") >= 1) & (F.col("kept_as_written") < F.least(F.lit(config.k), F.col("scored")))
    ).select("item_id", "scored", "kept_as_written", "kept_best_first")


def excluded_pairs(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Pairs left out of scoring because a feature is missing, naming those features."""
    features = null_feature_names(unit_features(spark, data_dir, config))
    return features.where(F.size("null_features") > 0).select("item_id", "supplier_id", "null_features")


def registration_extremes(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Newest and oldest registered suppliers among those with feature pairs.

    Ties on the date go to the smallest supplier id; null dates are ignored.
    """
    src = as_sources(data_dir)
    active = unit_features(spark, src, config).select("unit_id", "supplier_id").distinct()
    master = clean_suppliers(load_suppliers(spark, src.suppliers, config.unit_id))
    dated = (
        master.join(active, ["unit_id", "supplier_id"], "left_semi")
        .where(F.col("registration_date").isNotNull())
    )
    newest_key = F.struct(F.col("registration_date"), (-F.col("supplier_id")).alias("tiebreak"))
    oldest_key = F.struct(F.col("registration_date"), F.col("supplier_id"))
    return dated.agg(
        F.max_by("supplier_id", newest_key).alias("newest_supplier_id"),
        F.max("registration_date").alias("newest_registration"),
        F.min_by("supplier_id", oldest_key).alias("oldest_supplier_id"),
        F.min("registration_date").alias("oldest_registration"),
    )


def lead_deviance(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Mean deviation of lead days from the standard per feature pair, exact, 2 decimals."""
    src = as_sources(data_dir)
    lines = scoped_lines(spark, src, config).where(
        F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull()
    )
    master = clean_suppliers(load_suppliers(spark, src.suppliers, config.unit_id)).select("unit_id", "supplier_id")
    tally = Tally(("unit_id", "supplier_id", "item_id"), {"deviance": f"{float(config.standard_lead_days)!r}D - lead_days"})
    per_pair = tally.totals(tally.partial(lines))
    return per_pair.join(master, ["unit_id", "supplier_id"], "left_semi").select(
        "supplier_id", "item_id", exact_mean_cents("deviance").alias("lead_deviance")
    )


def encode_ids(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Dense zero-based supplier and item codes of the feature pairs, in numeric order.

    The pairs are materialized once, so both code tables and the final join
    read them instead of re-running the feature plan three times.
    """
    pairs = cut_lineage(unit_features(spark, data_dir, config).select("supplier_id", "item_id"))
    suppliers = dense_codes(pairs, "supplier_id", "supplier_code")
    items = dense_codes(pairs, "item_id", "item_code")
    return pairs.join(suppliers, "supplier_id").join(items, "item_id").select(
        "supplier_id", "item_id", "supplier_code", "item_code"
    )


# ---- model inputs -----------------------------------------------------------


def eligible_pairs(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Pairs with a score, their nine features and the held-out flag."""
    scored = scored_pairs(spark, data_dir, config).where(F.col("score").isNotNull())
    return scored.withColumn("is_test", holdout_flag(["supplier_id", "item_id"], config.seed, config.test_share))


def feature_matrix(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """The nine features as an array of doubles with the score as label."""
    scored = scored_pairs(spark, data_dir, config).where(F.col("score").isNotNull())
    return scored.select(
        "supplier_id",
        "item_id",
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
        F.col("score").cast("double").alias("score"),
    )


def train_test_split(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Repeatable held-out flag for every scored pair."""
    return eligible_pairs(spark, data_dir, config).select("supplier_id", "item_id", "is_test")


# ---- stand-in predictions ---------------------------------------------------
# Fixed functions of the score that let the prediction-consuming steps be
# checked exactly, without a trained model.


def stand_in_predictions() -> dict[str, Column]:
    y = F.col("score")
    return {
        "random_forest": y + F.pmod(F.col("supplier_id"), F.lit(3)),
        "linear": y / 2,
        "decision_tree": F.floor(y).cast("double"),
        "gradient_boosting": y - F.pmod(F.col("item_id"), F.lit(2)),
    }


def _stand_in_ranked(spark: SparkSession, data_dir: str, config: ShortlistConfig) -> DataFrame:
    scored = scored_pairs(spark, data_dir, config).where(F.col("score").isNotNull())
    with_p = scored.withColumn("prediction", stand_in_predictions()["random_forest"])
    return rank_in_item(with_p, "prediction", False, ITEM_GROUP, name="predicted_rank")


def rank_summary(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Mean predicted within-item rank and recency per pair, on a stand-in prediction."""
    ranked = _stand_in_ranked(spark, data_dir, config)
    return ranked.groupBy("unit_id", "item_id", "supplier_id").agg(
        F.avg("predicted_rank").alias("supplier_rank_predicted"),
        F.avg(F.col("recency").cast("double")).alias("recency"),
    ).drop("unit_id")


def model_report(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Item, supplier, score and predicted rank, placed in item and score order."""
    ranked = _stand_in_ranked(spark, data_dir, config).select(
        "item_id", "supplier_id", F.col("score").cast("double").alias("score"), "predicted_rank"
    )
    return global_position(ranked, ["item_id", "score", "supplier_id"])


def sort_by_rank(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """All scored pairs placed in predicted-rank order across items."""
    ranked = _stand_in_ranked(spark, data_dir, config).select("item_id", "supplier_id", "predicted_rank")
    return global_position(ranked, ["predicted_rank", "item_id", "supplier_id"])


def r_squared_stand_ins(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """R² of the four stand-in predictions on all and on held-out pairs, 6 decimals."""
    pairs = eligible_pairs(spark, data_dir, config)
    return r_squared_table(pairs, "score", stand_in_predictions(), digits=6)


def model_leaderboard_stand_ins(
    spark: SparkSession, data_dir: str, evaluate_on: str = "all", config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """Leaderboard of the stand-ins by R² with the leaderboard tie order."""
    r2 = r_squared_stand_ins(spark, data_dir, config).select(
        "model", F.col("r2_all" if evaluate_on == "all" else "r2_test").alias("r2")
    )
    return leaderboard(r2, "r2", MODEL_NAMES)


def select_best_model_stand_ins(
    spark: SparkSession, data_dir: str, evaluate_on: str = "all", config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """The stand-in to save: highest R², ties prefer tree, boosting, linear, forest."""
    r2 = r_squared_stand_ins(spark, data_dir, config)
    return choose_model(r2, "r2_all" if evaluate_on == "all" else "r2_test")


def supplier_delivery_performance(
    spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """How reliably each supplier delivers within the unit's scope.

    Per supplier of the scoped lines: lines; timed_lines (with a lead time);
    on_time_share, the share of timed lines within the standard lead time;
    mean_lead_days (2 decimals); and full_receipt_share,
    the share of lines with both quantities whose receipt covers the order.
    """
    lines = scoped_lines(spark, data_dir, config).where(F.col("supplier_id").isNotNull())
    both = F.col("order_qty").isNotNull() & F.col("receive_qty").isNotNull()
    flagged = lines.withColumn("full", F.when(both, F.col("receive_qty") >= F.col("order_qty")))
    tally = Tally(
        ("supplier_id",),
        {"lead": "lead_days"},
        {
            "lines": ("count", "1"),
            "on_time": ("count", f"if(lead_days <= {config.standard_lead_days}, 1, NULL)"),
            "with_quantities": ("count", "full"),
            "full_receipts": ("count", "if(full, 1, NULL)"),
        },
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return tally.totals(tally.partial(flagged)).select(
        "supplier_id",
        "lines",
        F.col("lead_n").alias("timed_lines"),
        share("on_time", "lead_n").alias("on_time_share"),
        mean_cents("lead").alias("mean_lead_days"),
        share("full_receipts", "with_quantities").alias("full_receipt_share"),
    )


def item_price_trend(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Quarterly unit price of every supplier of every item, and its change.

    Over the scoped lines with a supplier, item, order date and price: per
    (item, supplier, quarter of the order date) the lines and the mean
    price (2 decimals), and the change from that pair's previous
    quarter with orders (null for its first).  Shows whether a supplier's
    price advantage on an item holds over time.  The change looks back along
    one pair's quarters only, so each window partition is a handful of rows.
    """
    lines = scoped_lines(spark, data_dir, config).where(
        F.col("supplier_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("po_date").isNotNull()
        & F.col("base_price").isNotNull()
    )
    tally = Tally(("item_id", "supplier_id", "quarter"), {"price": "base_price"})
    quarterly = tally.totals(tally.partial(lines.withColumn("quarter", F.trunc(F.to_date("po_date"), "quarter")))).select(
        "item_id", "supplier_id", "quarter", F.col("price_n").alias("lines"), mean_cents("price").alias("mean_price")
    )
    previous = F.lag("mean_price").over(Window.partitionBy("item_id", "supplier_id").orderBy("quarter"))
    return quarterly.withColumn("price_change", F.round(F.col("mean_price") - previous, 2))
