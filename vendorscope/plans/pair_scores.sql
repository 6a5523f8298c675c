-- uses: criterion_ranks
-- Composite score: five ranks added, four subtracted; null when any rank is null.
SELECT supplier_id, item_id,
       CAST(rank_receive_qty + rank_item_sup_freq + rank_total_sup_freq + rank_cost_lac + rank_age_in_months
            - rank_base_price - rank_time_to_deliver - rank_qty_deviance - rank_recency AS DOUBLE) AS score
FROM criterion_ranks
