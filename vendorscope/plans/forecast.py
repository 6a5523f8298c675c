"""Forecasts for new order lines, learned from past deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.functions.exact_sums import Tally
from vendorscope.functions.time import timestamp_literal
from vendorscope.plans.shortlist import as_sources
from vendorscope.session import cut_lineage
from vendorscope.sources.tables import Sources, load_purchases

#: What a line's lead time may depend on, in the order in which the effects are learned.
EFFECTS = (("supplier_id", "item_id"), ("supplier_id",), ("item_id",), ("po_type_key",))


def learn_effects(lines: DataFrame, shrink: float) -> tuple[float, list[tuple[tuple[str, ...], DataFrame]]]:
    """The mean lead time, and how far each supplier, item and order type lies from it.

    Each effect is the mean of what the earlier ones leave unexplained, drawn toward zero as if
    ``shrink`` more lines had none.  The broad effects are learned first.
    """
    mean = lines.agg(F.avg("lead_days")).first()[0]
    rest = lines.withColumn("rest", F.col("lead_days") - F.lit(mean))
    effects = []
    for keys in reversed(EFFECTS):
        tally = Tally(keys, {"rest": "rest"})
        known = rest.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        name = "_".join(("by", *keys))
        effect = cut_lineage(
            tally.totals(tally.partial(known)).select(*keys, (F.col("rest") / (F.col("rest_n") + shrink)).alias(name))
        )
        effects.append((keys, effect))
        rest = rest.join(effect, list(keys), "left").withColumn("rest", F.col("rest") - F.coalesce(name, F.lit(0.0))).drop(name)
    return mean, effects


def forecast_lead_days(
    spark: SparkSession,
    data: "str | Sources",
    cutoff: dt.datetime = dt.datetime(2024, 1, 1),
    shrink: float = 10.0,
) -> DataFrame:
    """The expected lead time of every line ordered at or after ``cutoff``, from deliveries made before it.

    Suppliers and items that are missing or new get what is known of the rest of the line, at least the
    mean lead time; with nothing to learn from, forecasts are null.
    """
    lines = load_purchases(spark, as_sources(data).purchases, None).withColumn("po_type_key", F.lower(F.trim("po_type")))
    clock = timestamp_literal(cutoff)
    past = lines.where((F.col("po_date") < clock) & (F.col("issue_date") < clock) & F.col("lead_days").isNotNull())
    mean, effects = learn_effects(past.select("supplier_id", "item_id", "po_type_key", "lead_days"), shrink)
    due = lines.where(F.col("po_date") >= clock).select(
        "unit_id", "supplier_id", "item_id", "po_id", "po_date", "lead_days", "po_type_key"
    )
    forecast = F.lit(mean).cast("double")
    for keys, effect in effects:
        due = due.join(effect, list(keys), "left")
        forecast = forecast + F.coalesce("_".join(("by", *keys)), F.lit(0.0))
    return due.select(
        "unit_id", "supplier_id", "item_id", "po_id", "po_date", "lead_days", forecast.alias("predicted_lead_days")
    )
