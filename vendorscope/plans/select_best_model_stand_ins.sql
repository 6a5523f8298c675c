-- uses: supplier_features, pair_scores, train_test_split, r_squared_stand_ins
-- The stand-in with the highest r2_all; ties prefer tree, boosting, linear, forest.
SELECT model, r2_all AS r2
FROM r_squared_stand_ins
WHERE r2_all IS NOT NULL
ORDER BY r2_all DESC,
         CASE model WHEN 'decision_tree' THEN 0 WHEN 'gradient_boosting' THEN 1 WHEN 'linear' THEN 2 ELSE 3 END
LIMIT 1
