-- Per item, supplier and quarter of the order date (unit 144 scope): lines,
-- mean price to two decimals, and its change from the pair's previous quarter.
WITH lines AS (
    SELECT item_id, supplier_id, CAST(date_trunc('quarter', po_date) AS DATE) AS quarter,
           base_price AS price
    FROM procurement_info
    WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11
      AND supplier_id IS NOT NULL AND item_id IS NOT NULL AND po_date IS NOT NULL
      AND base_price IS NOT NULL AND NOT isnan(base_price)
),
means AS (
    SELECT item_id, supplier_id, quarter, count(*) AS lines,
           round_even(CAST(sum(CAST(price * 1180591620717411303424.0 AS HUGEINT)) AS DOUBLE) / 1180591620717411303424.0 / count(*) * 100, 0) / 100 AS mean_price
    FROM lines GROUP BY item_id, supplier_id, quarter
)
SELECT item_id, supplier_id, quarter, lines, mean_price,
       round(mean_price - lag(mean_price) OVER (PARTITION BY item_id, supplier_id ORDER BY quarter), 2) AS price_change
FROM means
