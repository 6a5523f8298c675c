-- Unit 144's supplier master rows, unchanged.
SELECT row_seq, unit_id, supplier_id, supplier_name, registration_date, bin, status
FROM supplier_info
WHERE unit_id = 144
