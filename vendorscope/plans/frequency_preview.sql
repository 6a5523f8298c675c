-- First five pair and supplier order-frequency rows of the scoped lines, in key order.
(SELECT 'pair' AS kind, supplier_id, item_id, count(po_id) AS freq
 FROM procurement_info
 WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11 AND supplier_id IS NOT NULL AND item_id IS NOT NULL
 GROUP BY supplier_id, item_id ORDER BY supplier_id, item_id LIMIT 5)
UNION ALL
(SELECT 'supplier' AS kind, supplier_id, CAST(NULL AS BIGINT) AS item_id, count(po_id) AS freq
 FROM procurement_info
 WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11 AND supplier_id IS NOT NULL
 GROUP BY supplier_id ORDER BY supplier_id LIMIT 5)
