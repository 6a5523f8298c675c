-- uses: supplier_features
-- Lowest and highest pair price per item and their ratio.
SELECT item_id, count(base_price) AS suppliers, min(base_price) AS min_price, max(base_price) AS max_price,
       CASE WHEN min(base_price) > 0 THEN max(base_price) / min(base_price) END AS spread_ratio
FROM supplier_features
GROUP BY item_id
HAVING count(base_price) >= 1
