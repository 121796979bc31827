-- One number per customer_unique_id, in order of first extract and then key.
WITH p AS (
  SELECT customer_unique_id, min(extract_date) AS first_extract_date
  FROM raw_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       CAST(row_number() OVER (ORDER BY first_extract_date, customer_unique_id) AS INTEGER) AS person_sk,
       first_extract_date
FROM p
