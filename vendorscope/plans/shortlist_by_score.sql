-- uses: supplier_features, pair_scores
-- Score shortlist of unit 144, best first: rank <= 3 among the item's scored pairs.
SELECT CAST(144 AS BIGINT) AS unit_id, item_id, supplier_id, supplier_rank,
       CAST(recency AS DOUBLE) AS recency, TIMESTAMP '2025-01-01 00:00:00' AS inserted_at
FROM (
    SELECT s.item_id, s.supplier_id, f.recency,
           (rank() OVER w + count(s.score) OVER w) / 2.0 AS supplier_rank
    FROM pair_scores s JOIN supplier_features f USING (supplier_id, item_id)
    WHERE s.score IS NOT NULL
    WINDOW w AS (PARTITION BY s.item_id ORDER BY s.score DESC)
)
WHERE supplier_rank <= 3
