-- uses: supplier_features, pair_scores
-- Mean ascending rank of the stand-in prediction score + supplier_id mod 3, and recency.
SELECT item_id, supplier_id, avg(r) AS supplier_rank_predicted, avg(CAST(recency AS DOUBLE)) AS recency
FROM (
    SELECT s.item_id, s.supplier_id, f.recency,
           (rank() OVER w + count(s.score + s.supplier_id % 3) OVER w) / 2.0 AS r
    FROM pair_scores s JOIN supplier_features f USING (supplier_id, item_id)
    WHERE s.score IS NOT NULL
    WINDOW w AS (PARTITION BY s.item_id ORDER BY s.score + s.supplier_id % 3)
)
GROUP BY item_id, supplier_id
