-- uses: _feed_records
-- Purchase lines plus accepted feed records, NaN as null, with feed_seq and batch_id.
SELECT unit_id, item_type_id, purchase_org_id, purchase_org, po_type, supplier_id, supplier_name, po_no, po_id,
       item_id, item_name, currency_code,
       CASE WHEN isnan(po_net_value) THEN NULL ELSE po_net_value END AS po_net_value,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
       CASE WHEN isnan(total_qty) THEN NULL ELSE total_qty END AS total_qty,
       uom_name,
       CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS base_price,
       CASE WHEN isnan(order_qty) THEN NULL ELSE order_qty END AS order_qty,
       CASE WHEN isnan(final_price) THEN NULL ELSE final_price END AS final_price,
       CASE WHEN isnan(reference_qty) THEN NULL ELSE reference_qty END AS reference_qty,
       CASE WHEN isnan(receive_qty) THEN NULL ELSE receive_qty END AS receive_qty,
       CASE WHEN isnan(rest_qty) THEN NULL ELSE rest_qty END AS rest_qty,
       po_date, issue_date,
       CASE WHEN isnan(transaction_qty) THEN NULL ELSE transaction_qty END AS transaction_qty,
       CASE WHEN isnan(transaction_value) THEN NULL ELSE transaction_value END AS transaction_value,
       CASE WHEN isnan(lead_days) THEN NULL ELSE lead_days END AS lead_days,
       CAST(NULL AS BIGINT) AS feed_seq, CAST(NULL AS BIGINT) AS batch_id
FROM procurement_info
UNION ALL
SELECT unit_id, item_type_id, purchase_org_id, purchase_org, po_type, supplier_id, supplier_name, po_no, po_id,
       item_id, item_name, currency_code,
       CASE WHEN isnan(po_net_value) THEN NULL ELSE po_net_value END,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END,
       CASE WHEN isnan(total_qty) THEN NULL ELSE total_qty END,
       uom_name,
       CASE WHEN isnan(base_price) THEN NULL ELSE base_price END,
       CASE WHEN isnan(order_qty) THEN NULL ELSE order_qty END,
       CASE WHEN isnan(final_price) THEN NULL ELSE final_price END,
       CASE WHEN isnan(reference_qty) THEN NULL ELSE reference_qty END,
       CASE WHEN isnan(receive_qty) THEN NULL ELSE receive_qty END,
       CASE WHEN isnan(rest_qty) THEN NULL ELSE rest_qty END,
       po_ts, issue_ts,
       CASE WHEN isnan(transaction_qty) THEN NULL ELSE transaction_qty END,
       CASE WHEN isnan(transaction_value) THEN NULL ELSE transaction_value END,
       CASE WHEN isnan(lead_days) THEN NULL ELSE lead_days END,
       feed_seq, batch_id
FROM _feed_records
WHERE po_ok AND issue_ok
