-- Value of published items bought on and off the shortlist of unit 144, per currency and unit of measure.
WITH published AS (SELECT DISTINCT item_id, supplier_id FROM supplier_rank WHERE unit_id = 144),
lines AS (
    SELECT p.item_id, upper(trim(currency_code)) AS currency, upper(trim(uom_name)) AS uom, base_price AS price,
           receive_qty AS qty, l.supplier_id IS NOT NULL AS listed
    FROM procurement_info p LEFT JOIN published l ON l.item_id = p.item_id AND l.supplier_id = p.supplier_id
    WHERE unit_id = 144 AND item_type_id = 1 AND purchase_org_id = 11 AND p.supplier_id IS NOT NULL
      AND p.item_id IN (SELECT item_id FROM published)
      AND base_price > 0 AND NOT isnan(base_price) AND receive_qty IS NOT NULL AND NOT isnan(receive_qty)
)
SELECT item_id, currency, uom,
       coalesce(sum(price * qty) FILTER (WHERE listed), 0) AS listed_value,
       coalesce(sum(price * qty) FILTER (WHERE NOT listed), 0) AS off_list_value,
       avg(price) FILTER (WHERE listed) AS listed_price,
       avg(price) FILTER (WHERE listed) * coalesce(sum(qty) FILTER (WHERE NOT listed), 0) AS off_list_at_listed_price
FROM lines GROUP BY item_id, currency, uom
