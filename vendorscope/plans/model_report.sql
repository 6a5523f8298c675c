-- uses: supplier_features, pair_scores
-- Score and stand-in predicted rank, placed in item, score and supplier order.
SELECT item_id, supplier_id, score, predicted_rank,
       row_number() OVER (ORDER BY item_id, score, supplier_id) AS position
FROM (
    SELECT item_id, supplier_id, score,
           (rank() OVER w + count(score + supplier_id % 3) OVER w) / 2.0 AS predicted_rank
    FROM pair_scores WHERE score IS NOT NULL
    WINDOW w AS (PARTITION BY item_id ORDER BY score + supplier_id % 3)
)
