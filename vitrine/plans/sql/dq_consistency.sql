-- The consistency report: four business rules per extract.
SELECT * FROM (
SELECT extract_date, 'delivered_has_date' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date IS NOT NULL ELSE TRUE END) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_orders
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'delivered_after_purchase' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date >= order_purchase_timestamp ELSE TRUE END) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_orders
GROUP BY extract_date
UNION ALL
SELECT * FROM (
WITH pairs AS (
  SELECT i.extract_date, i.shipping_limit_date, o.order_purchase_timestamp, o.order_id IS NOT NULL AS matched
  FROM raw_order_items i
  LEFT JOIN raw_orders o ON o.extract_date = i.extract_date AND o.order_id = i.order_id
), agg AS (
  SELECT extract_date,
         count(*) FILTER (WHERE matched AND shipping_limit_date >= order_purchase_timestamp) AS p,
         count(*) FILTER (WHERE matched) AS n
  FROM pairs GROUP BY extract_date
)
SELECT extract_date, 'shipping_limit_after_purchase' AS rule, CASE WHEN n > 0 THEN ((20000 * p + n) // (2 * n)) / 100.0 END AS pass_pct FROM agg
)
UNION ALL
SELECT * FROM (
WITH paid AS (
  SELECT extract_date, order_id, sum(payment_value) AS paid
  FROM raw_payments WHERE order_id IS NOT NULL GROUP BY extract_date, order_id
), billed AS (
  SELECT extract_date, order_id, sum(price + freight_value) AS billed
  FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY extract_date, order_id
), agg AS (
  SELECT p.extract_date,
         count(*) FILTER (WHERE abs(p.paid - b.billed) <= 1.00) AS p,
         count(*) AS n
  FROM paid p JOIN billed b ON b.extract_date = p.extract_date AND b.order_id = p.order_id
  GROUP BY p.extract_date
), batches AS (
  SELECT DISTINCT extract_date FROM raw_payments
  UNION SELECT DISTINCT extract_date FROM raw_order_items
)
SELECT x.extract_date, 'sum(payments)≈sum(items)' AS rule,
       CASE WHEN coalesce(a.n, 0) > 0 THEN ((20000 * coalesce(a.p, 0) + coalesce(a.n, 0)) // (2 * coalesce(a.n, 0))) / 100.0 END AS pass_pct
FROM batches x LEFT JOIN agg a ON a.extract_date = x.extract_date
)
) ORDER BY extract_date, rule
