-- uses: _feed_records, _purchase_history
-- Per (unit, supplier) of the history: lines, exact ordered value, first order, last issue.
SELECT unit_id, supplier_id, count(*) AS lines,
       coalesce(CAST(sum(TRY_CAST(total_amount * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0, 0) AS ordered_value,
       min(po_date) AS first_po, max(issue_date) AS last_issue
FROM _purchase_history
WHERE supplier_id IS NOT NULL
GROUP BY unit_id, supplier_id
