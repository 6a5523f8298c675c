-- uses: supplier_features, pair_scores, shortlist_by_score, shortlist_by_score_as_written
-- Items whose exact-rank shortlist keeps fewer than min(3, scored) suppliers.
SELECT * FROM (
    SELECT p.item_id, count(p.score) AS scored, count(w.supplier_id) AS kept_as_written,
           count(b.supplier_id) AS kept_best_first
    FROM pair_scores p
    LEFT JOIN shortlist_by_score b ON b.item_id = p.item_id AND b.supplier_id = p.supplier_id
    LEFT JOIN shortlist_by_score_as_written w ON w.item_id = p.item_id AND w.supplier_id = p.supplier_id
    GROUP BY p.item_id
)
WHERE scored >= 1 AND kept_as_written < least(3, scored)
