-- uses: supplier_features
-- Pairs with at least one null feature, naming those features in feature order.
SELECT item_id, supplier_id,
       list_filter([
           CASE WHEN base_price IS NULL THEN 'base_price' END,
           CASE WHEN receive_qty IS NULL THEN 'receive_qty' END,
           CASE WHEN time_to_deliver IS NULL THEN 'time_to_deliver' END,
           CASE WHEN item_sup_freq IS NULL THEN 'item_sup_freq' END,
           CASE WHEN total_sup_freq IS NULL THEN 'total_sup_freq' END,
           CASE WHEN cost_lac IS NULL THEN 'cost_lac' END,
           CASE WHEN age_in_months IS NULL THEN 'age_in_months' END,
           CASE WHEN qty_deviance IS NULL THEN 'qty_deviance' END,
           CASE WHEN recency IS NULL THEN 'recency' END], lambda x: x IS NOT NULL) AS null_features
FROM supplier_features
WHERE base_price IS NULL OR receive_qty IS NULL OR time_to_deliver IS NULL OR item_sup_freq IS NULL
   OR total_sup_freq IS NULL OR cost_lac IS NULL OR age_in_months IS NULL OR qty_deviance IS NULL OR recency IS NULL
