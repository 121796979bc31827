-- Recency, frequency and value of every person, scored by the share of persons with a worse value.
WITH
{warehouse}
, persons AS (
  SELECT c.customer_unique_id, max(f.purchase_date_id) AS last_day, count(DISTINCT f.order_id) AS frequency,
         sum(coalesce(f.price + f.freight_value, 0)) AS monetary
  FROM fact_order_item f JOIN dim_customer c ON c.customer_sk = f.customer_sk
  WHERE c.customer_unique_id IS NOT NULL AND f.purchase_date_id IS NOT NULL
  GROUP BY c.customer_unique_id
)
SELECT customer_unique_id, CAST(max(last_day) OVER () - last_day AS INTEGER) AS recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM persons
