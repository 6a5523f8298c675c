"""Output column names and types of the jobs, in order."""

import tempfile

import pytest

from vendorscope.plans import feed, publish, reports, shortlist, sketches

SCHEMAS = {
    shortlist.purchase_lines: (
        "unit_id bigint, item_type_id bigint, purchase_org_id bigint, purchase_org string, "
        "po_type string, supplier_id bigint, supplier_name string, po_no string, po_id bigint, "
        "item_id bigint, item_name string, currency_code string, po_net_value double, "
        "total_amount double, total_qty double, uom_name string, base_price double, "
        "order_qty double, final_price double, reference_qty double, receive_qty double, "
        "rest_qty double, po_date timestamp_ntz, issue_date timestamp_ntz, transaction_qty double, "
        "transaction_value double, lead_days double"
    ),
    shortlist.clean_supplier_master: (
        "row_seq bigint, unit_id bigint, supplier_id bigint, supplier_name string, "
        "registration_date timestamp_ntz, status string"
    ),
    shortlist.supplier_features: (
        "supplier_id bigint, item_id bigint, base_price double, receive_qty double, "
        "time_to_deliver double, item_sup_freq bigint, total_sup_freq bigint, cost_lac double, "
        "age_in_months bigint, qty_deviance double, recency bigint"
    ),
    shortlist.feature_ranks: (
        "supplier_id bigint, item_id bigint, rank_base_price double, rank_receive_qty double, "
        "rank_time_to_deliver double, rank_item_sup_freq double, rank_total_sup_freq double, "
        "rank_cost_lac double, rank_age_in_months double, rank_qty_deviance double, "
        "rank_recency double"
    ),
    shortlist.pair_scores: (
        "supplier_id bigint, item_id bigint, score double"
    ),
    shortlist.shortlist_by_score: (
        "unit_id bigint, item_id bigint, supplier_id bigint, supplier_rank double, recency double, "
        "inserted_at timestamp_ntz"
    ),
    shortlist.shortlist_all_units: (
        "unit_id bigint, item_id bigint, supplier_id bigint, supplier_rank double, recency double, "
        "inserted_at timestamp_ntz"
    ),
    reports.unknown_suppliers: (
        "supplier_id bigint, lines bigint, items bigint, last_issue timestamp_ntz"
    ),
    reports.master_conflicts: (
        "unit_id bigint, supplier_id bigint, rows bigint, kept_row_seq bigint, "
        "registration_dates bigint, conflicting boolean"
    ),
    reports.duplicate_lines: (
        "unit_id bigint, lines bigint, distinct_lines bigint, repeated bigint"
    ),
    reports.scope_summary: (
        "unit_id bigint, item_type_id bigint, purchase_org_id bigint, lines bigint, "
        "keyed_lines bigint, suppliers bigint, items bigint"
    ),
    reports.supplier_spend: (
        "unit_id bigint, supplier_id bigint, currency string, lines bigint, ordered_value double, "
        "received_value double"
    ),
    reports.org_names_by_id: (
        "purchase_org_id bigint, purchase_org_names array<string>"
    ),
    reports.frequency_preview: (
        "kind string, supplier_id bigint, item_id bigint, freq bigint"
    ),
    reports.item_price_spread: (
        "item_id bigint, suppliers bigint, min_price double, max_price double, spread_ratio double"
    ),
    reports.supplier_scorecard: (
        "supplier_id bigint, items bigint, scored bigint, shortlisted bigint, best_rank double, "
        "mean_score double"
    ),
    reports.item_competition: (
        "item_id bigint, suppliers bigint, scored bigint, shortlisted bigint, "
        "shortlisted_as_written bigint, top_score double, bottom_score double"
    ),
    reports.tie_gaps: (
        "item_id bigint, scored bigint, kept_as_written bigint, kept_best_first bigint"
    ),
    reports.excluded_pairs: (
        "item_id bigint, supplier_id bigint, null_features array<string>"
    ),
    reports.registration_extremes: (
        "newest_supplier_id bigint, newest_registration timestamp_ntz, oldest_supplier_id bigint, "
        "oldest_registration timestamp_ntz"
    ),
    reports.lead_deviance: (
        "supplier_id bigint, item_id bigint, lead_deviance double"
    ),
    reports.encode_ids: (
        "supplier_id bigint, item_id bigint, supplier_code bigint, item_code bigint"
    ),
    reports.feature_matrix: (
        "supplier_id bigint, item_id bigint, features array<double>, score double"
    ),
    reports.train_test_split: (
        "supplier_id bigint, item_id bigint, is_test boolean"
    ),
    reports.rank_summary: (
        "item_id bigint, supplier_id bigint, supplier_rank_predicted double, recency double"
    ),
    reports.model_report: (
        "item_id bigint, supplier_id bigint, score double, predicted_rank double, position bigint"
    ),
    reports.sort_by_rank: (
        "item_id bigint, supplier_id bigint, predicted_rank double, position bigint"
    ),
    reports.r_squared_stand_ins: (
        "model string, r2_all double, r2_test double"
    ),
    reports.model_leaderboard_stand_ins: (
        "model string, r2 double, position bigint, is_best boolean"
    ),
    reports.select_best_model_stand_ins: (
        "model string, r2 double"
    ),
    reports.supplier_delivery_performance: (
        "supplier_id bigint, lines bigint, timed_lines bigint, on_time_share double, "
        "mean_lead_days double, full_receipt_share double"
    ),
    reports.item_price_trend: (
        "item_id bigint, supplier_id bigint, quarter date, lines bigint, mean_price double, "
        "price_change double"
    ),
    sketches.items_per_supplier: (
        "supplier_id bigint, items_estimate bigint"
    ),
    sketches.suppliers_per_item: (
        "item_id bigint, suppliers_estimate bigint"
    ),
    sketches.lead_days_quantiles: (
        "supplier_id bigint, lines bigint, median_lead double, p90_lead double"
    ),
    sketches.heavy_suppliers: (
        "supplier_id bigint, share_estimate double"
    ),
    publish.shortlist_change_set: (
        "item_id bigint, supplier_id bigint, action string"
    ),
    publish.shortlist_diff: (
        "item_id bigint, supplier_id bigint, old_rank double, new_rank double, change string"
    ),
    feed.quarantine_feed: (
        "feed_seq bigint, batch_id bigint, arrived_at timestamp_ntz, reason string, "
        "po_date_text string, issue_date_text string"
    ),
    feed.stream_pair_profile: (
        "unit_id bigint, supplier_id bigint, item_id bigint, lines bigint, po_lines bigint, "
        "received double, price_sum double, price_count bigint, last_issue timestamp_ntz"
    ),
    feed.stream_supplier_activity: (
        "unit_id bigint, supplier_id bigint, lines bigint, ordered_value double, "
        "first_po timestamp_ntz, last_issue timestamp_ntz"
    ),
    feed.late_feed_lines: (
        "feed_seq bigint, batch_id bigint, arrived_at timestamp_ntz, issue_date timestamp_ntz, "
        "lateness_days bigint"
    ),
    feed.feed_batch_summary: (
        "batch_id bigint, records bigint, distinct_records bigint, good bigint, bad bigint, "
        "first_arrival timestamp_ntz, last_arrival timestamp_ntz"
    ),
}


@pytest.mark.parametrize("job", list(SCHEMAS), ids=lambda job: job.__name__)
def test_columns_and_types(spark, data_root, job):
    kwargs = {"store": tempfile.mkdtemp(prefix="store-")} if job.__module__.endswith(".feed") and job.__name__.startswith("stream") else {}
    df = job(spark, f"{data_root}/sf0.001", **kwargs)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[job]
