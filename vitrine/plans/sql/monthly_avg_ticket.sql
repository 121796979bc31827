-- Average ticket per purchase month: revenue over distinct orders, exact half-up cents.
WITH
{warehouse}
, per_month AS (
  SELECT d.year, d.month, sum(f.price + f.freight_value) AS rev, count(DISTINCT f.order_id) AS n
  FROM fact_order_item f JOIN dim_date d ON d.date_id = f.purchase_date_id
  GROUP BY d.year, d.month
)
SELECT year, month,
       CASE WHEN rev IS NULL THEN NULL
            WHEN rev >= 0 THEN ((2 * CAST(rev * 100 AS BIGINT) + n) // (2 * n)) / 100.0
            ELSE -((2 * CAST(-rev * 100 AS BIGINT) + n) // (2 * n)) / 100.0 END AS ticket_medio
FROM per_month ORDER BY year, month
