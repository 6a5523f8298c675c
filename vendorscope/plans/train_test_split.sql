-- uses: pair_scores
-- Held out when the first 8 hex digits of md5('42|supplier|item') are 0 modulo 5.
SELECT supplier_id, item_id,
       CAST(('0x' || substr(md5('42|' || CAST(supplier_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 < 1 AS is_test
FROM pair_scores
WHERE score IS NOT NULL
