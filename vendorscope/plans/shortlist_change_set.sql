-- uses: supplier_features, pair_scores, shortlist_by_score
-- Each fresh shortlist row: 'update' when the published table has its key (any unit), else 'insert'.
SELECT s.item_id, s.supplier_id,
       CASE WHEN EXISTS (SELECT 1 FROM supplier_rank r WHERE r.item_id = s.item_id AND r.supplier_id = s.supplier_id)
            THEN 'update' ELSE 'insert' END AS action
FROM shortlist_by_score s
