-- Distinct non-null suppliers per item over all units (exact).
SELECT item_id, count(DISTINCT supplier_id) AS suppliers_estimate
FROM procurement_info
WHERE item_id IS NOT NULL
GROUP BY item_id
