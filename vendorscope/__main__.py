"""Run one vendorscope job from the command line.

    python -m vendorscope shortlist_by_score --data /data/procurement --output /out/shortlist
    spark-submit vendorscope/__main__.py refresh_shortlist --data /data/procurement \\
        --published /shared/published/supplier_rank

Without ``--output`` the first rows are printed.  ``--preset as_written``
selects the legacy wiring; ``--unit`` and ``--as-of`` override the scope and
clock.  Jobs that replace or merge the published table write to
``--published`` (default: ``<data>/supplier_rank.parquet``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from vendorscope.config import AS_WRITTEN, BEST_FIRST
from vendorscope.plans import audit, feed, models, publish, reports, shortlist, sketches
from vendorscope.session import build_session
from vendorscope.sources.tables import Sources

# Jobs taking (spark, data, config).
CONFIGURABLE = {
    "supplier_features": shortlist.supplier_features,
    "criterion_ranks": shortlist.feature_ranks,
    "pair_scores": shortlist.pair_scores,
    "shortlist_by_score": shortlist.shortlist_by_score,
    "shortlist_all_units": shortlist.shortlist_all_units,
    "unknown_suppliers": reports.unknown_suppliers,
    "item_price_spread": reports.item_price_spread,
    "supplier_scorecard": reports.supplier_scorecard,
    "item_competition": reports.item_competition,
    "tie_gaps": reports.tie_gaps,
    "excluded_pairs": reports.excluded_pairs,
    "registration_extremes": reports.registration_extremes,
    "lead_deviance": reports.lead_deviance,
    "encode_ids": reports.encode_ids,
    "feature_matrix": reports.feature_matrix,
    "train_test_split": reports.train_test_split,
    "supplier_delivery_performance": reports.supplier_delivery_performance,
    "item_price_trend": reports.item_price_trend,
    "predict_pairs": models.predict_pairs,
    "model_leaderboard": models.model_leaderboard,
    "model_feature_importance": models.model_feature_importance,
    "save_best_model": models.save_best_model,
    "predict_with_saved_model": models.predict_with_saved_model,
    "shortlist_by_model": models.shortlist_by_model,
    "refresh_shortlist": publish.refresh_shortlist,
    "upsert_shortlist": publish.upsert_shortlist,
    "refresh_model_shortlist": publish.refresh_model_shortlist,
    "shortlist_change_set": publish.shortlist_change_set,
    "shortlist_diff": publish.shortlist_diff,
    "refresh_on_arrival": feed.refresh_on_arrival,
}

# Jobs taking (spark, data) only.
PLAIN = {
    "shortlist_as_of": audit.shortlist_as_of,
    "shortlist_stability": audit.shortlist_stability,
    "mixed_currency_prices": audit.mixed_currency_prices,
    "master_conflicts": reports.master_conflicts,
    "duplicate_lines": reports.duplicate_lines,
    "scope_summary": reports.scope_summary,
    "supplier_spend": reports.supplier_spend,
    "items_per_supplier": sketches.items_per_supplier,
    "suppliers_per_item": sketches.suppliers_per_item,
    "lead_days_quantiles": sketches.lead_days_quantiles,
    "heavy_suppliers": sketches.heavy_suppliers,
    "ingest_feed": feed.ingest_feed,
    "quarantine_feed": feed.quarantine_feed,
    "land_feed_batches": feed.land_feed_batches,
    "stream_pair_profile": feed.stream_pair_profile,
    "stream_supplier_activity": feed.stream_supplier_activity,
    "late_feed_lines": feed.late_feed_lines,
    "feed_batch_summary": feed.feed_batch_summary,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vendorscope", description="Run one supplier-shortlist job.")
    parser.add_argument("job", choices=sorted({**CONFIGURABLE, **PLAIN}))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--published", help="published shortlist table to replace or merge")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--preset", choices=["best_first", "as_written"], default="best_first")
    parser.add_argument("--unit", type=int)
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat)
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    base = Sources.from_dir(args.data)
    data = Sources(base.purchases, base.suppliers, args.published or base.published, base.feed)
    if args.job in PLAIN:
        result = PLAIN[args.job](spark, data)
    else:
        config = AS_WRITTEN if args.preset == "as_written" else BEST_FIRST
        if args.unit is not None:
            config = config.replace(unit_id=args.unit)
        if args.as_of is not None:
            config = config.replace(as_of=args.as_of)
        elif args.job == "refresh_on_arrival":
            config = config.replace(as_of=feed.FEED_AS_OF)
        result = CONFIGURABLE[args.job](spark, data, config)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
