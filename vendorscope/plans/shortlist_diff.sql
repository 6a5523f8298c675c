-- uses: supplier_features, pair_scores, shortlist_by_score
-- Published versus fresh shortlist by (item, supplier): added, removed, changed or same.
SELECT coalesce(o.item_id, n.item_id) AS item_id, coalesce(o.supplier_id, n.supplier_id) AS supplier_id,
       o.supplier_rank AS old_rank, n.supplier_rank AS new_rank,
       CASE WHEN o.item_id IS NULL THEN 'added'
            WHEN n.item_id IS NULL THEN 'removed'
            WHEN o.supplier_rank <> n.supplier_rank THEN 'changed'
            ELSE 'same' END AS change
FROM supplier_rank o
FULL OUTER JOIN shortlist_by_score n ON o.item_id = n.item_id AND o.supplier_id = n.supplier_id
