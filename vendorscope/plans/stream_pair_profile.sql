-- uses: _feed_records, _purchase_history
-- Per (unit, supplier, item) of the history: lines, order lines, exact receipts and price sums, last issue.
SELECT unit_id, supplier_id, item_id, count(*) AS lines, count(po_id) AS po_lines,
       coalesce(CAST(sum(TRY_CAST(receive_qty * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0, 0) AS received,
       CAST(sum(TRY_CAST(base_price * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 AS price_sum,
       count(base_price) AS price_count, max(issue_date) AS last_issue
FROM _purchase_history
WHERE unit_id IS NOT NULL AND supplier_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY unit_id, supplier_id, item_id
