-- One row per feed_seq (copies are identical) with each date text checked and read:
-- trimmed, Y-M-D with a four-digit year, optionally ' HH:MM:SS', a real date and time.
WITH records AS (
    SELECT * FROM procurement_feed QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY batch_id) = 1
),
read AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(po_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2})?')
             THEN coalesce(try_strptime(trim(po_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(po_date), '%Y-%m-%d')) END AS po_ts,
        CASE WHEN regexp_full_match(trim(issue_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2})?')
             THEN coalesce(try_strptime(trim(issue_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(issue_date), '%Y-%m-%d')) END AS issue_ts
    FROM records
)
SELECT *, (po_date IS NULL OR po_ts IS NOT NULL) AS po_ok, (issue_date IS NULL OR issue_ts IS NOT NULL) AS issue_ok
FROM read
