-- Nine features per (unit, supplier, item) of every unit, item type 1, organization 11,
-- as of 2025-01-01, over views procurement_info and supplier_info (DuckDB).
-- Doubles are summed as whole numbers of 2**-70, so totals are exact; every value is
-- rounded to two decimals as a double: times 100, half-to-even, over 100.
WITH lines AS (
    SELECT unit_id, supplier_id, item_id, po_id, issue_date,
           CASE WHEN isnan(base_price) THEN NULL ELSE base_price END AS price,
           CASE WHEN isnan(receive_qty) THEN NULL ELSE receive_qty END AS received,
           CASE WHEN isnan(order_qty) THEN NULL ELSE order_qty END AS ordered,
           CASE WHEN isnan(lead_days) THEN NULL ELSE lead_days END AS lead
    FROM procurement_info
    WHERE item_type_id = 1 AND purchase_org_id = 11 AND supplier_id IS NOT NULL
),
master AS (
    SELECT unit_id, supplier_id, registration_date
    FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, supplier_id ORDER BY row_seq) AS rn
          FROM supplier_info)
    WHERE rn = 1
),
totals AS (
    SELECT unit_id, supplier_id, count(po_id) AS total_sup_freq FROM lines GROUP BY unit_id, supplier_id
),
pairs AS (
    SELECT unit_id, supplier_id, item_id,
           CAST(sum(CAST(price * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 AS price, count(price) AS price_n,
           CAST(sum(CAST(received * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 AS received,
           CAST(sum(CAST(lead * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 AS lead, count(lead) AS lead_n,
           CAST(sum(CAST((ordered - received) * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 AS deviance, count(ordered - received) AS deviance_n,
           CAST(sum(CAST((round_even(price * received / 100000 * 100, 0) / 100) * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 AS cost,
           count(po_id) AS item_sup_freq,
           max(issue_date) AS last_issue
    FROM lines
    WHERE item_id IS NOT NULL
    GROUP BY unit_id, supplier_id, item_id
),
clock AS (
    SELECT epoch_us(TIMESTAMP '2025-01-01 00:00:00') AS now_us
)
SELECT p.unit_id, p.supplier_id, p.item_id,
       round_even(p.price / nullif(p.price_n, 0) * 100, 0) / 100 AS base_price,
       round_even(coalesce(p.received, 0) * 100, 0) / 100 AS receive_qty,
       round_even(p.lead / nullif(p.lead_n, 0) * 100, 0) / 100 AS time_to_deliver,
       p.item_sup_freq,
       t.total_sup_freq,
       round_even(coalesce(p.cost, 0) * 100, 0) / 100 AS cost_lac,
       CAST(CASE WHEN c.now_us - epoch_us(m.registration_date) >= 0
                 THEN (c.now_us - epoch_us(m.registration_date)) // 2592000000000
                 ELSE -((epoch_us(m.registration_date) - c.now_us) // 2592000000000) END AS BIGINT) AS age_in_months,
       round_even(p.deviance / nullif(p.deviance_n, 0) * 100, 0) / 100 AS qty_deviance,
       CAST(floor((c.now_us - epoch_us(p.last_issue)) / 86400000000.0) AS BIGINT) AS recency
FROM pairs p
JOIN master m ON m.unit_id = p.unit_id AND m.supplier_id = p.supplier_id
JOIN totals t ON t.unit_id = p.unit_id AND t.supplier_id = p.supplier_id
CROSS JOIN clock c
