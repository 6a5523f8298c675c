-- Suppliers listed more than once in a unit's master; a null date counts as one value.
SELECT unit_id, supplier_id, count(*) AS rows, min(row_seq) AS kept_row_seq,
       count(DISTINCT registration_date) + max(CASE WHEN registration_date IS NULL THEN 1 ELSE 0 END) AS registration_dates,
       count(DISTINCT registration_date) + max(CASE WHEN registration_date IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM supplier_info
GROUP BY unit_id, supplier_id
HAVING count(*) > 1
