-- Order tracking: status and delivery time from the latest extract, every other column from the first.
WITH r AS (SELECT DISTINCT * FROM raw_orders)
SELECT order_id,
       arg_min_null(customer_id, extract_date) AS customer_id,
       arg_max_null(order_status, extract_date) AS order_status,
       arg_min_null(order_purchase_timestamp, extract_date) AS order_purchase_timestamp,
       arg_min_null(order_approved_at, extract_date) AS order_approved_at,
       arg_min_null(order_delivered_carrier_date, extract_date) AS order_delivered_carrier_date,
       arg_max_null(order_delivered_customer_date, extract_date) AS order_delivered_customer_date,
       arg_min_null(order_estimated_delivery_date, extract_date) AS order_estimated_delivery_date,
       min(extract_date) AS first_extract_date, max(extract_date) AS last_extract_date
FROM r GROUP BY order_id
