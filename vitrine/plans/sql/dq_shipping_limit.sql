-- Share of (item, order) pairs of one extract whose shipping limit is not before the purchase.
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
