-- uses: supplier_features, pair_scores, shortlist_by_score, shortlist_by_score_as_written
-- Per item: competing, scored and shortlisted suppliers and the score range.
SELECT p.item_id, count(*) AS suppliers, count(p.score) AS scored,
       count(b.supplier_id) AS shortlisted, count(w.supplier_id) AS shortlisted_as_written,
       max(p.score) AS top_score, min(p.score) AS bottom_score
FROM pair_scores p
LEFT JOIN shortlist_by_score b ON b.item_id = p.item_id AND b.supplier_id = p.supplier_id
LEFT JOIN shortlist_by_score_as_written w ON w.item_id = p.item_id AND w.supplier_id = p.supplier_id
GROUP BY p.item_id
