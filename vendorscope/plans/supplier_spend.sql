-- Ordered and received value per unit, supplier and normalised currency, exact sums
-- in whole numbers of 2**-70.
SELECT unit_id, supplier_id, upper(trim(currency_code)) AS currency, count(*) AS lines,
       coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0, 0) AS ordered_value,
       coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(transaction_value) THEN NULL ELSE transaction_value END * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0, 0) AS received_value
FROM procurement_info
WHERE supplier_id IS NOT NULL
GROUP BY unit_id, supplier_id, upper(trim(currency_code))
