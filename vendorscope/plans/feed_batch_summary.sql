-- uses: _feed_records
-- Per delivery batch: rows received, distinct records, accepted and quarantined records, arrival span.
SELECT f.batch_id, count(*) AS records, count(DISTINCT f.feed_seq) AS distinct_records,
       count(DISTINCT f.feed_seq) FILTER (WHERE r.po_ok AND r.issue_ok) AS good,
       count(DISTINCT f.feed_seq) FILTER (WHERE NOT (r.po_ok AND r.issue_ok)) AS bad,
       min(f.arrived_at) AS first_arrival, max(f.arrived_at) AS last_arrival
FROM procurement_feed f JOIN _feed_records r USING (feed_seq)
GROUP BY f.batch_id
