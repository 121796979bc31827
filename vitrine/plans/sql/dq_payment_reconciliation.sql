-- Share of orders whose payments match item price plus freight within 1.00, per extract.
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
