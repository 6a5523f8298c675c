-- Lines, distinct lines over all columns, and repeats per unit.
WITH totals AS (SELECT unit_id, count(*) AS lines FROM procurement_info GROUP BY unit_id),
     distinct_rows AS (SELECT unit_id, count(*) AS distinct_lines FROM (SELECT DISTINCT * FROM procurement_info) GROUP BY unit_id)
SELECT t.unit_id, t.lines, d.distinct_lines, t.lines - d.distinct_lines AS repeated
FROM totals t JOIN distinct_rows d USING (unit_id)
