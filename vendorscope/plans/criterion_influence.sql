-- uses: criterion_ranks, pair_scores
-- Places of the shortlist that change when one criterion's rank is left out of the score.
WITH scored AS (
    SELECT * FROM criterion_ranks JOIN pair_scores USING (supplier_id, item_id) WHERE score IS NOT NULL
),
signs(criterion, sign) AS (
    VALUES ('base_price', -1), ('receive_qty', 1), ('time_to_deliver', -1), ('item_sup_freq', 1), ('total_sup_freq', 1),
           ('cost_lac', 1), ('age_in_months', 1), ('qty_deviance', -1), ('recency', -1)
),
ranks AS (
    UNPIVOT (SELECT supplier_id, item_id, score, COLUMNS('rank_.*') FROM scored)
    ON COLUMNS('rank_.*') INTO NAME name VALUE place
),
scores AS (
    SELECT criterion, item_id, supplier_id, score, score - sign * place AS other
    FROM ranks JOIN signs ON name = 'rank_' || criterion
),
listed AS (
    SELECT criterion, item_id,
           rank() OVER (PARTITION BY criterion, item_id ORDER BY score DESC)
             + (count(*) OVER (PARTITION BY criterion, item_id, score) - 1) / 2.0 <= 3 AS before,
           rank() OVER (PARTITION BY criterion, item_id ORDER BY other DESC)
             + (count(*) OVER (PARTITION BY criterion, item_id, other) - 1) / 2.0 <= 3 AS after
    FROM scores
)
SELECT criterion,
       count(*) FILTER (WHERE before AND after) AS kept,
       count(*) FILTER (WHERE before AND NOT after) AS dropped,
       count(*) FILTER (WHERE after AND NOT before) AS added,
       count(DISTINCT item_id) FILTER (WHERE before <> after) AS items_changed
FROM listed GROUP BY criterion
