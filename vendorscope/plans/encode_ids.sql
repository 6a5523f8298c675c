-- uses: supplier_features
-- Dense zero-based codes of supplier and item ids in numeric order.
SELECT supplier_id, item_id,
       dense_rank() OVER (ORDER BY supplier_id) - 1 AS supplier_code,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_code
FROM supplier_features
