-- Distinct non-null items per supplier over all units (exact).
SELECT supplier_id, count(DISTINCT item_id) AS items_estimate
FROM procurement_info
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
