-- Orders per extract by how far payments miss the items' price plus freight, with the cumulative share.
WITH paid AS (
  SELECT extract_date, order_id, sum(payment_value) AS paid
  FROM raw_payments WHERE order_id IS NOT NULL GROUP BY ALL
), billed AS (
  SELECT extract_date, order_id, sum(price + freight_value) AS billed
  FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT extract_date, abs(paid - billed) AS gap, count(*) AS n_orders
  FROM paid JOIN billed USING (extract_date, order_id) GROUP BY ALL
)
SELECT extract_date, gap, n_orders,
       CASE WHEN gap IS NOT NULL THEN
         100.0 * sum(n_orders) OVER (PARTITION BY extract_date ORDER BY gap NULLS LAST)::DOUBLE
         / sum(n_orders) OVER (PARTITION BY extract_date) END AS cum_pct
FROM gaps
