-- uses: supplier_features, pair_scores
-- The nine features as doubles in model order, with the score, for scored pairs.
SELECT f.supplier_id, f.item_id,
       [CAST(f.base_price AS DOUBLE), CAST(f.receive_qty AS DOUBLE), CAST(f.time_to_deliver AS DOUBLE),
        CAST(f.item_sup_freq AS DOUBLE), CAST(f.total_sup_freq AS DOUBLE), CAST(f.cost_lac AS DOUBLE),
        CAST(f.age_in_months AS DOUBLE), CAST(f.qty_deviance AS DOUBLE), CAST(f.recency AS DOUBLE)] AS features,
       s.score
FROM supplier_features f JOIN pair_scores s USING (supplier_id, item_id)
WHERE s.score IS NOT NULL
