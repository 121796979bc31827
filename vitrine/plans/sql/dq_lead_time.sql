-- Calendar days from purchase to delivery, one row per order row with both times.
SELECT extract_date, order_id,
       CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS lead_time_days
FROM raw_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
