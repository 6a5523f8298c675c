-- Counts per unit, item type and purchasing organization; nulls form their own groups.
SELECT unit_id, item_type_id, purchase_org_id,
       count(*) AS lines,
       count(*) FILTER (WHERE supplier_id IS NOT NULL AND item_id IS NOT NULL) AS keyed_lines,
       count(DISTINCT supplier_id) AS suppliers,
       count(DISTINCT item_id) AS items
FROM procurement_info
GROUP BY unit_id, item_type_id, purchase_org_id
