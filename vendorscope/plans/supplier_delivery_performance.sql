-- Per supplier of unit 144's scoped lines: lines, timed lines, share within 12 days,
-- exact half-even mean lead days, and share of lines received in full.
WITH lines AS (
    SELECT supplier_id,
           CASE WHEN isnan(lead_days) THEN NULL ELSE lead_days END AS lead,
           CASE WHEN isnan(order_qty) THEN NULL ELSE order_qty END AS ordered,
           CASE WHEN isnan(receive_qty) THEN NULL ELSE receive_qty END AS received
    FROM procurement_info
    WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11 AND supplier_id IS NOT NULL
),
agg AS (
    SELECT supplier_id, count(*) AS lines, count(lead) AS timed_lines,
           count(*) FILTER (WHERE lead <= 12) AS on_time,
           sum(CAST(round(lead * 1000000) AS HUGEINT)) AS n,
           count(lead) * 10000 AS d,
           count(*) FILTER (WHERE ordered IS NOT NULL AND received IS NOT NULL) AS with_quantities,
           count(*) FILTER (WHERE received >= ordered) AS full_receipts
    FROM lines GROUP BY supplier_id
),
rem AS (SELECT *, CASE WHEN d > 0 THEN ((n % d) + d) % d END AS r FROM agg)
SELECT supplier_id, lines, timed_lines,
       CASE WHEN timed_lines > 0 THEN on_time / timed_lines END AS on_time_share,
       CAST(((n - r) // d + CASE WHEN 2 * r > d OR (2 * r = d AND ((n - r) // d) % 2 <> 0) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0 AS mean_lead_days,
       CASE WHEN with_quantities > 0 THEN full_receipts / with_quantities END AS full_receipt_share
FROM rem
