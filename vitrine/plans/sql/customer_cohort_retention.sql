-- Persons by the month of their first purchase, and the share that bought in each later month.
WITH
{warehouse}
, months AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', f.purchase_date_id) AS DATE) AS month
  FROM fact_order_item f JOIN dim_customer c ON c.customer_sk = f.customer_sk
  WHERE c.customer_unique_id IS NOT NULL AND f.purchase_date_id IS NOT NULL
), cohorts AS (
  SELECT person, min(month) AS cohort_month FROM months GROUP BY person
), sizes AS (
  SELECT cohort_month, count(*) AS persons FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS buyers, 100.0::DOUBLE * count(*) / any_value(s.persons) AS retention_pct
FROM months m JOIN cohorts c USING (person) JOIN sizes s USING (cohort_month)
GROUP BY ALL
