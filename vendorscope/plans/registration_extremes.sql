-- uses: supplier_features, clean_suppliers
-- Newest and oldest registration among suppliers with feature pairs; ties to the smallest id.
WITH dated AS (
    SELECT supplier_id, registration_date FROM clean_suppliers
    WHERE registration_date IS NOT NULL AND supplier_id IN (SELECT supplier_id FROM supplier_features)
)
SELECT (SELECT supplier_id FROM dated ORDER BY registration_date DESC, supplier_id LIMIT 1) AS newest_supplier_id,
       (SELECT max(registration_date) FROM dated) AS newest_registration,
       (SELECT supplier_id FROM dated ORDER BY registration_date ASC, supplier_id LIMIT 1) AS oldest_supplier_id,
       (SELECT min(registration_date) FROM dated) AS oldest_registration
