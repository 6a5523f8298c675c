-- uses: supplier_features
-- Ascending mean-position rank of each feature within the item; null stays null.
SELECT supplier_id, item_id,
    CASE WHEN base_price IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY base_price NULLS LAST) + count(base_price) OVER (PARTITION BY item_id ORDER BY base_price NULLS LAST)) / 2.0 END AS rank_base_price,
    CASE WHEN receive_qty IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY receive_qty NULLS LAST) + count(receive_qty) OVER (PARTITION BY item_id ORDER BY receive_qty NULLS LAST)) / 2.0 END AS rank_receive_qty,
    CASE WHEN time_to_deliver IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY time_to_deliver NULLS LAST) + count(time_to_deliver) OVER (PARTITION BY item_id ORDER BY time_to_deliver NULLS LAST)) / 2.0 END AS rank_time_to_deliver,
    CASE WHEN item_sup_freq IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY item_sup_freq NULLS LAST) + count(item_sup_freq) OVER (PARTITION BY item_id ORDER BY item_sup_freq NULLS LAST)) / 2.0 END AS rank_item_sup_freq,
    CASE WHEN total_sup_freq IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY total_sup_freq NULLS LAST) + count(total_sup_freq) OVER (PARTITION BY item_id ORDER BY total_sup_freq NULLS LAST)) / 2.0 END AS rank_total_sup_freq,
    CASE WHEN cost_lac IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY cost_lac NULLS LAST) + count(cost_lac) OVER (PARTITION BY item_id ORDER BY cost_lac NULLS LAST)) / 2.0 END AS rank_cost_lac,
    CASE WHEN age_in_months IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY age_in_months NULLS LAST) + count(age_in_months) OVER (PARTITION BY item_id ORDER BY age_in_months NULLS LAST)) / 2.0 END AS rank_age_in_months,
    CASE WHEN qty_deviance IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY qty_deviance NULLS LAST) + count(qty_deviance) OVER (PARTITION BY item_id ORDER BY qty_deviance NULLS LAST)) / 2.0 END AS rank_qty_deviance,
    CASE WHEN recency IS NOT NULL THEN (rank() OVER (PARTITION BY item_id ORDER BY recency NULLS LAST) + count(recency) OVER (PARTITION BY item_id ORDER BY recency NULLS LAST)) / 2.0 END AS rank_recency
FROM supplier_features
