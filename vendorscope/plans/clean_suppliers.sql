-- Unit 144's master: the smallest row_seq per supplier, without bin.
SELECT row_seq, unit_id, supplier_id, supplier_name, registration_date, status
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY row_seq) AS rn
      FROM supplier_info WHERE unit_id = 144)
WHERE rn = 1
