-- Distinct spellings of each scoped organization's name, null first, then by code point.
SELECT purchase_org_id, list_sort(list(DISTINCT purchase_org), 'ASC', 'NULLS FIRST') AS purchase_org_names
FROM (SELECT purchase_org_id, purchase_org FROM procurement_info
      WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11)
GROUP BY purchase_org_id
