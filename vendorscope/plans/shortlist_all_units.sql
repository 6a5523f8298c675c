-- uses: _supplier_features_all_units
-- Score shortlist of every unit, best first: ranks and scores never mix units.
WITH ranked AS (
    SELECT unit_id, item_id, supplier_id, recency,
        CASE WHEN base_price IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY base_price NULLS LAST) + count(base_price) OVER (PARTITION BY unit_id, item_id ORDER BY base_price NULLS LAST)) / 2.0 END AS r_base_price,
        CASE WHEN receive_qty IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY receive_qty NULLS LAST) + count(receive_qty) OVER (PARTITION BY unit_id, item_id ORDER BY receive_qty NULLS LAST)) / 2.0 END AS r_receive_qty,
        CASE WHEN time_to_deliver IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY time_to_deliver NULLS LAST) + count(time_to_deliver) OVER (PARTITION BY unit_id, item_id ORDER BY time_to_deliver NULLS LAST)) / 2.0 END AS r_time_to_deliver,
        CASE WHEN item_sup_freq IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY item_sup_freq NULLS LAST) + count(item_sup_freq) OVER (PARTITION BY unit_id, item_id ORDER BY item_sup_freq NULLS LAST)) / 2.0 END AS r_item_sup_freq,
        CASE WHEN total_sup_freq IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY total_sup_freq NULLS LAST) + count(total_sup_freq) OVER (PARTITION BY unit_id, item_id ORDER BY total_sup_freq NULLS LAST)) / 2.0 END AS r_total_sup_freq,
        CASE WHEN cost_lac IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY cost_lac NULLS LAST) + count(cost_lac) OVER (PARTITION BY unit_id, item_id ORDER BY cost_lac NULLS LAST)) / 2.0 END AS r_cost_lac,
        CASE WHEN age_in_months IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY age_in_months NULLS LAST) + count(age_in_months) OVER (PARTITION BY unit_id, item_id ORDER BY age_in_months NULLS LAST)) / 2.0 END AS r_age_in_months,
        CASE WHEN qty_deviance IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY qty_deviance NULLS LAST) + count(qty_deviance) OVER (PARTITION BY unit_id, item_id ORDER BY qty_deviance NULLS LAST)) / 2.0 END AS r_qty_deviance,
        CASE WHEN recency IS NOT NULL THEN (rank() OVER (PARTITION BY unit_id, item_id ORDER BY recency NULLS LAST) + count(recency) OVER (PARTITION BY unit_id, item_id ORDER BY recency NULLS LAST)) / 2.0 END AS r_recency
    FROM _supplier_features_all_units
),
scored AS (
    SELECT unit_id, item_id, supplier_id, recency,
           r_receive_qty + r_item_sup_freq + r_total_sup_freq + r_cost_lac + r_age_in_months
             - r_base_price - r_time_to_deliver - r_qty_deviance - r_recency AS score
    FROM ranked
),
shortlist AS (
    SELECT *, (rank() OVER w + count(score) OVER w) / 2.0 AS supplier_rank
    FROM scored WHERE score IS NOT NULL
    WINDOW w AS (PARTITION BY unit_id, item_id ORDER BY score DESC)
)
SELECT unit_id, item_id, supplier_id, CAST(supplier_rank AS DOUBLE) AS supplier_rank,
       CAST(recency AS DOUBLE) AS recency, TIMESTAMP '2025-01-01 00:00:00' AS inserted_at
FROM shortlist
WHERE supplier_rank <= 3
