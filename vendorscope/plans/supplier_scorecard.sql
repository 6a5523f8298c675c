-- uses: supplier_features, pair_scores, shortlist_by_score
-- Per supplier: pairs, scored pairs, shortlist rows, best rank, mean score.
SELECT p.supplier_id, count(*) AS items, count(p.score) AS scored, count(s.supplier_id) AS shortlisted,
       min(s.supplier_rank) AS best_rank, avg(p.score) AS mean_score
FROM pair_scores p
LEFT JOIN shortlist_by_score s ON s.item_id = p.item_id AND s.supplier_id = p.supplier_id
GROUP BY p.supplier_id
