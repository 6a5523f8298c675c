-- uses: _feed_records, _purchase_history
-- The history after every batch landed once: purchase lines plus accepted records.
SELECT * FROM _purchase_history
