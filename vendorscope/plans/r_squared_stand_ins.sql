-- uses: supplier_features, pair_scores, train_test_split
-- R² of four stand-in predictions on all and on held-out pairs, 6 decimals.
WITH preds AS (
    SELECT s.score AS y, t.is_test, m.model,
           CASE m.model WHEN 'random_forest' THEN s.score + s.supplier_id % 3
                        WHEN 'linear' THEN s.score / 2
                        WHEN 'decision_tree' THEN floor(s.score)
                        ELSE s.score - s.item_id % 2 END AS p
    FROM pair_scores s JOIN train_test_split t USING (supplier_id, item_id)
    CROSS JOIN (VALUES ('random_forest'), ('linear'), ('decision_tree'), ('gradient_boosting')) AS m(model)
    WHERE s.score IS NOT NULL
),
sums AS (
    SELECT model,
           sum((y - p) * (y - p)) AS sse_all, var_pop(y) * count(y) AS sst_all, count(y) AS n_all,
           sum((y - p) * (y - p)) FILTER (WHERE is_test) AS sse_test,
           var_pop(y) FILTER (WHERE is_test) * count(y) FILTER (WHERE is_test) AS sst_test,
           count(y) FILTER (WHERE is_test) AS n_test
    FROM preds GROUP BY model
)
SELECT model,
       round(CASE WHEN n_all = 0 THEN NULL WHEN sst_all = 0 THEN CASE WHEN sse_all = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse_all / sst_all END, 6) AS r2_all,
       round(CASE WHEN n_test = 0 THEN NULL WHEN sst_test = 0 THEN CASE WHEN sse_test = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse_test / sst_test END, 6) AS r2_test
FROM sums
