-- Suppliers with scoped lines of unit 144 but no master row in the unit.
SELECT supplier_id, count(*) AS lines, count(DISTINCT item_id) AS items, max(issue_date) AS last_issue
FROM procurement_info p
WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11 AND supplier_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM supplier_info s WHERE s.unit_id = 144 AND s.supplier_id = p.supplier_id)
GROUP BY supplier_id
