-- The on-time rate per extract as one labelled metric, rounded half to even in doubles.
WITH r AS (
  SELECT extract_date,
         CASE WHEN count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) > 0
              THEN CAST(100.0 * count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS DOUBLE)
                   / count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
         END AS ontime_pct
  FROM raw_orders GROUP BY extract_date
)
SELECT extract_date, 'on_time_delivery_rate' AS metric, round_even(ontime_pct * 100, 0) / 100 AS value FROM r
