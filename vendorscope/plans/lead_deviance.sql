-- uses: clean_suppliers
-- Mean of (12 - lead_days) per feature pair, exact in 1e-6 units, half-even to 2 decimals.
WITH pairs AS (
    SELECT p.supplier_id, p.item_id,
           sum(12000000 - CAST(round(CASE WHEN isnan(p.lead_days) THEN NULL ELSE p.lead_days END * 1000000) AS HUGEINT)) * 100 AS n,
           count(CASE WHEN isnan(p.lead_days) THEN NULL ELSE p.lead_days END) * 1000000 AS d
    FROM procurement_info p
    WHERE p.unit_id = 144 AND p.item_type_id = 1 AND p.purchase_org_id = 11
      AND p.supplier_id IS NOT NULL AND p.item_id IS NOT NULL
      AND p.supplier_id IN (SELECT supplier_id FROM clean_suppliers)
    GROUP BY p.supplier_id, p.item_id
),
rem AS (
    SELECT *, CASE WHEN d > 0 THEN ((n % d) + d) % d END AS r FROM pairs
)
SELECT supplier_id, item_id,
       CAST(((n - r) // d + CASE WHEN 2 * r > d OR (2 * r = d AND ((n - r) // d) % 2 <> 0) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0 AS lead_deviance
FROM rem
