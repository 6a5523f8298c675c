-- uses: supplier_features, pair_scores
-- Scored pairs placed by stand-in predicted rank, then item, then supplier.
SELECT item_id, supplier_id, predicted_rank,
       row_number() OVER (ORDER BY predicted_rank, item_id, supplier_id) AS position
FROM (
    SELECT item_id, supplier_id,
           (rank() OVER w + count(score + supplier_id % 3) OVER w) / 2.0 AS predicted_rank
    FROM pair_scores WHERE score IS NOT NULL
    WINDOW w AS (PARTITION BY item_id ORDER BY score + supplier_id % 3)
)
