-- uses: _feed_records
-- Accepted records delivered more than 30 days after their issue date, with whole days late.
SELECT feed_seq, batch_id, arrived_at, issue_ts AS issue_date,
       (epoch_us(arrived_at) - epoch_us(issue_ts)) // 86400000000 AS lateness_days
FROM _feed_records
WHERE po_ok AND issue_ok AND issue_ts IS NOT NULL
  AND epoch_us(arrived_at) - epoch_us(issue_ts) > 30 * 86400000000
