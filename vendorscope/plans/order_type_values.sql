-- Distinct order types of the scoped lines, null included.
SELECT DISTINCT po_type
FROM procurement_info
WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11
