-- Suppliers with at least one percent of all lines that name a supplier (exact share).
WITH counts AS (SELECT supplier_id, count(*) AS n FROM procurement_info WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
SELECT supplier_id, n * 100.0 / (SELECT sum(n) FROM counts) AS share_estimate
FROM counts
WHERE n * 100.0 / (SELECT sum(n) FROM counts) >= 1
