-- uses: supplier_features, pair_scores, train_test_split, r_squared_stand_ins
-- Stand-ins by r2_all descending; ties in forest, linear, tree, boosting order.
SELECT model, r2_all AS r2,
       row_number() OVER (ORDER BY r2_all DESC NULLS LAST,
           CASE model WHEN 'random_forest' THEN 0 WHEN 'linear' THEN 1 WHEN 'decision_tree' THEN 2 ELSE 3 END) AS position,
       row_number() OVER (ORDER BY r2_all DESC NULLS LAST,
           CASE model WHEN 'random_forest' THEN 0 WHEN 'linear' THEN 1 WHEN 'decision_tree' THEN 2 ELSE 3 END) = 1 AS is_best
FROM r_squared_stand_ins
