-- uses: _feed_records
-- Records with an unreadable date text, the failing field(s) and both raw texts.
SELECT feed_seq, batch_id, arrived_at,
       CASE WHEN NOT po_ok AND NOT issue_ok THEN 'po_date,issue_date' WHEN NOT po_ok THEN 'po_date' ELSE 'issue_date' END AS reason,
       po_date AS po_date_text, issue_date AS issue_date_text
FROM _feed_records
WHERE NOT (po_ok AND issue_ok)
