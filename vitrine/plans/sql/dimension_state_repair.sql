-- The right state for customers and sellers whose stored state is invalid or missing.
WITH
{warehouse}
, codes AS (
  SELECT unnest(['AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA',
                 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO']) AS code
), places AS (
  SELECT 'dim_customer' AS table_name, customer_id AS natural_key, zip_prefix, state FROM dim_customer
  UNION ALL SELECT 'dim_seller', seller_id, zip_prefix, state FROM dim_seller
), ranked AS (
  SELECT zip_prefix, state, row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) AS place
  FROM places WHERE state IN (FROM codes) GROUP BY zip_prefix, state
)
SELECT p.table_name, p.natural_key, p.state, coalesce(c.code, r.state) AS repaired_state,
       CASE WHEN c.code IS NOT NULL THEN 'spelling' WHEN r.state IS NOT NULL THEN 'zip_prefix' END AS source
FROM places p
LEFT JOIN codes c ON c.code = upper(trim(p.state, ' '))
LEFT JOIN ranked r ON r.zip_prefix = p.zip_prefix AND r.place = 1
WHERE p.state IS NULL OR p.state NOT IN (FROM codes)
