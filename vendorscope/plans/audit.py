"""Audits of shortlists: what would have been published then, what followed, and what decides them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorscope.config import BEST_FIRST, CRITERIA, ShortlistConfig
from vendorscope.functions.exact_sums import Tally
from vendorscope.functions.time import timestamp_literal
from vendorscope.operators.features import UNIT_PAIR, UNIT_SUPPLIER, build_features, features_of_pairs, pair_tally
from vendorscope.operators.scoring import (
    ITEM_GROUP,
    composite_score,
    is_top,
    keep_top,
    rank_column,
    rank_in_item,
)
from vendorscope.plans.shortlist import as_sources, scored_pairs, scoped_lines, shortlist_from_scores
from vendorscope.sources.tables import Sources, load_published, load_suppliers

YEARLY_CLOCKS = tuple(dt.datetime(year, 1, 1) for year in range(2020, 2025))


def _shortlist(
    spark: SparkSession, data: "str | Sources", issued_by: dt.datetime, clock: dt.datetime, config: ShortlistConfig
) -> DataFrame:
    """The score shortlist at ``clock`` from the lines issued by ``issued_by``."""
    lines = scoped_lines(spark, data, config).where(F.col("issue_date") <= timestamp_literal(issued_by))
    suppliers = load_suppliers(spark, as_sources(data).suppliers, config.unit_id)
    scored = composite_score(build_features(lines, suppliers, clock, config.cost_unit), method=config.rank_method)
    return shortlist_from_scores(scored, config.replace(as_of=clock))


def shortlist_as_of(
    spark: SparkSession,
    data: "str | Sources",
    as_of: dt.datetime = dt.datetime(2024, 7, 1),
    config: ShortlistConfig = BEST_FIRST,
) -> DataFrame:
    """The shortlist as it would have been published at ``as_of``, from the lines issued by then."""
    return _shortlist(spark, data, as_of, as_of, config)


def shortlist_stability(
    spark: SparkSession,
    data: "str | Sources",
    first: dt.datetime = dt.datetime(2024, 1, 1),
    second: dt.datetime = dt.datetime(2025, 1, 1),
    config: ShortlistConfig = BEST_FIRST,
) -> DataFrame:
    """Per item, the share of shortlisted suppliers that stay from ``first`` to ``second``.

    The ``_clock`` columns use the lines of ``first`` at both dates, so they show
    the churn that ages and recencies cause by themselves.
    """
    key = ["item_id", "supplier_id"]
    members = lambda issued_by, clock: _shortlist(spark, data, issued_by, clock, config).select(*key)
    new = members(second, second).withColumn("stays", F.lit(1))
    aged = members(first, second).withColumn("stays_by_clock", F.lit(1))
    both = members(first, first).join(new, key, "left").join(aged, key, "left")
    return both.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count("stays").alias("stayed"),
        (F.count("stays") / F.count(F.lit(1))).alias("stay_share"),
        F.count("stays_by_clock").alias("stayed_clock"),
        (F.count("stays_by_clock") / F.count(F.lit(1))).alias("stay_share_clock"),
    )


def mixed_currency_prices(
    spark: SparkSession, data: "str | Sources", config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """Items whose suppliers are compared on prices in different currencies.

    ``mixed_suppliers`` counts suppliers whose own lines for the item mix currencies,
    so that their average price does too.
    """
    known = load_suppliers(spark, as_sources(data).suppliers, config.unit_id).select("supplier_id")
    currency = F.upper(F.trim("currency_code"))
    priced = scoped_lines(spark, data, config).where(
        F.col("base_price").isNotNull() & F.col("currency_code").isNotNull() & F.col("item_id").isNotNull()
    )
    distinct = priced.join(known, "supplier_id", "left_semi").select("item_id", "supplier_id", currency.alias("currency")).distinct()
    pairs = distinct.groupBy("item_id", "supplier_id").agg(F.collect_set("currency").alias("own"))
    items = pairs.groupBy("item_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("own")))).alias("currencies"),
        F.count(F.lit(1)).alias("suppliers"),
        F.count_if(F.size("own") > 1).alias("mixed_suppliers"),
    )
    return items.where(F.size("currencies") > 1)


def shortlists_at(
    spark: SparkSession, data: "str | Sources", clocks: tuple[dt.datetime, ...], config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """(as_of, item_id, supplier_id) of the shortlists at several clocks, from one scan of the lines.

    Lines are summed by the stretch between clocks in which they were issued.  A clock's sums
    are those of its own and all earlier stretches, so only pair rows are repeated per clock,
    after all stretches of a pair have met in one partition.
    """
    times = F.array(*[timestamp_literal(clock) for clock in sorted(clocks)])
    # The first clock by which a line was issued; later lines count for none.
    since = F.array_min(F.filter(times, lambda clock: F.col("issue_date") <= clock))
    lines = scoped_lines(spark, data, config).withColumn("since", since)
    issued = lines.where(F.col("since").isNotNull() & F.col("supplier_id").isNotNull())
    at_clocks = lambda df: df.withColumn("as_of", F.explode(F.filter(times, lambda clock: clock >= F.col("since"))))
    parts = pair_tally(config.cost_unit, ("since", *UNIT_PAIR)).partial(issued.where(F.col("item_id").isNotNull()))
    # A fixed count, since Spark would join small partitions before their rows are repeated.
    together = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *UNIT_PAIR)
    pairs = pair_tally(keys=("as_of", *UNIT_PAIR)).merge(at_clocks(together))
    yearly = issued.groupBy("since", *UNIT_SUPPLIER).agg(F.count("po_id").alias("n"))
    frequency = at_clocks(yearly).groupBy("as_of", *UNIT_SUPPLIER).agg(F.sum("n").alias("total_sup_freq"))
    suppliers = load_suppliers(spark, as_sources(data).suppliers, config.unit_id)
    features = features_of_pairs(pairs, frequency, suppliers, F.col("as_of"), by=("as_of",))
    by = ("as_of", *ITEM_GROUP)
    scored = composite_score(features, by, config.rank_method).where(F.col("score").isNotNull())
    ranked = rank_in_item(scored, "score", config.best_first, by, method=config.rank_method)
    return keep_top(ranked, config.k, config.ties).select("as_of", "item_id", "supplier_id")


def backtest_shortlist(
    spark: SparkSession,
    data: "str | Sources",
    clocks: tuple[dt.datetime, ...] = YEARLY_CLOCKS,
    config: ShortlistConfig = BEST_FIRST,
) -> DataFrame:
    """How shortlisted suppliers and the others delivered the same items in the year after each clock.

    Per clock and group: lines, items, the mean price against the item's mean price over both groups,
    the mean lead time and the share of lines received in full.  Items that only one group delivered
    count for neither.  A mean over no lines is null; prices of zero or less are left out.
    """
    times = F.array(*[timestamp_literal(clock) for clock in clocks])
    follows = lambda clock: (clock < F.col("issue_date")) & (F.col("issue_date") <= clock + F.expr("INTERVAL 1 YEAR"))
    later = scoped_lines(spark, data, config).where(F.col("supplier_id").isNotNull() & F.col("item_id").isNotNull())
    later = later.withColumn("as_of", F.explode(F.filter(times, follows)))
    listed = shortlists_at(spark, data, clocks, config).withColumn("listed", F.lit(True))
    grouped = later.join(listed, ["as_of", "item_id", "supplier_id"], "left").withColumn(
        "shortlisted", F.coalesce("listed", F.lit(False))
    )
    tally = Tally(
        ("as_of", "item_id", "shortlisted"),
        {"price": "if(base_price > 0, base_price, NULL)", "lead": "lead_days"},
        {
            "lines": ("count", "1"),
            "with_quantities": ("count", "receive_qty + order_qty"),
            "full": ("count", "if(receive_qty >= order_qty, 1, NULL)"),
        },
    )
    both = Window.partitionBy("as_of", "item_id")
    # Both groups of an item, a few rows, go to one partition for the totals and the window.
    items = tally.totals(tally.partial(grouped).repartition("as_of", "item_id")).withColumns({
        "groups": F.count(F.lit(1)).over(both),
        "item_price": F.sum("price").over(both) / F.sum("price_n").over(both),
    })
    per_group = items.where(F.col("groups") == 2).groupBy("as_of", "shortlisted")
    mean = lambda total, count: F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))
    return per_group.agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("items"),
        mean(F.col("price") / F.col("item_price"), "price_n").alias("price_index"),
        mean("lead", "lead_n").alias("mean_lead_days"),
        mean("full", "with_quantities").alias("full_share"),
    )


def off_shortlist_spend(
    spark: SparkSession, data: "str | Sources", config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """Value of the published items bought on and off the shortlist, and off-list receipts at the listed price.

    Prices are compared only within one currency and unit of measure; null is a group of its own.
    Lines need a supplier, a price above zero and a received quantity.
    """
    pairs = load_published(spark, as_sources(data).published).where(F.col("unit_id") == config.unit_id)
    listed = pairs.select("item_id", "supplier_id").distinct().withColumn("listed", F.lit(True))
    normal = lambda column: F.upper(F.trim(column))
    lines = scoped_lines(spark, data, config).where(
        F.col("supplier_id").isNotNull() & (F.col("base_price") > 0) & F.col("receive_qty").isNotNull()
    )
    marked = (
        lines.join(listed.select("item_id").distinct(), "item_id", "left_semi")
        .join(listed, ["item_id", "supplier_id"], "left")
        .withColumns({"currency": normal("currency_code"), "uom": normal("uom_name")})
    )
    tally = Tally(
        ("item_id", "currency", "uom"),
        {
            "listed_value": "if(listed, base_price * receive_qty, NULL)",
            "off_list_value": "if(listed, NULL, base_price * receive_qty)",
            "price": "if(listed, base_price, NULL)",
            "off_list_qty": "if(listed, NULL, receive_qty)",
        },
    )
    none = F.lit(0.0)
    return tally.totals(tally.partial(marked)).withColumn("listed_price", F.col("price") / F.col("price_n")).select(
        *tally.keys,
        F.coalesce("listed_value", none).alias("listed_value"),
        F.coalesce("off_list_value", none).alias("off_list_value"),
        "listed_price",
        (F.col("listed_price") * F.coalesce("off_list_qty", none)).alias("off_list_at_listed_price"),
    )


def criterion_influence(
    spark: SparkSession, data: "str | Sources", config: ShortlistConfig = BEST_FIRST
) -> DataFrame:
    """How many shortlist places change when one criterion is left out of the score; one row per criterion.

    All ten shortlists come from one table of ranks, in windows over the same items.
    """
    ranked = scored_pairs(spark, data, config).where(F.col("score").isNotNull())
    scores = {name: F.col("score") - sign * F.col(rank_column(name)) for name, sign in CRITERIA}
    ranked = ranked.select(*ITEM_GROUP, "supplier_id", "score", *[score.alias(name) for name, score in scores.items()])
    for value in ("score", *scores):
        ranked = rank_in_item(ranked, value, config.best_first, name=f"{value}_place", method=config.rank_method)
    top = lambda value: is_top(f"{value}_place", config.k, config.ties)
    count = lambda condition, name: F.count_if(condition).alias(name)
    per_item = ranked.groupBy(*ITEM_GROUP).agg(*[
        F.struct(
            count(top("score") & top(name), "kept"),
            count(top("score") & ~top(name), "dropped"),
            count(~top("score") & top(name), "added"),
        ).alias(name)
        for name in scores
    ])
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    changes = per_item.agg(*[
        F.struct(
            F.lit(name).alias("criterion"),
            total(f"{name}.kept").alias("kept"),
            total(f"{name}.dropped").alias("dropped"),
            total(f"{name}.added").alias("added"),
            F.count_if(F.col(f"{name}.dropped") + F.col(f"{name}.added") > 0).alias("items_changed"),
        ).alias(name)
        for name in scores
    ])
    return changes.select(F.inline(F.array(*scores)))
