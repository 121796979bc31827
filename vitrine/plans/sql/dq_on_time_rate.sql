-- Percent of order rows delivered at or before the estimate among rows with both times; unrounded.
SELECT extract_date,
       CASE WHEN count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) > 0
            THEN 100.0 * count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)
                 / count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
       END AS ontime_pct
FROM raw_orders
GROUP BY extract_date
