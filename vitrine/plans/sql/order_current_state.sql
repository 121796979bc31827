-- Latest version of every order: all columns from the latest extract holding it.
WITH r AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL),
latest AS (
  SELECT order_id, max(extract_date) AS last_extract_date, count(DISTINCT extract_date) AS n_extracts
  FROM r GROUP BY order_id
)
SELECT r.order_id, r.customer_id, r.order_status, r.order_purchase_timestamp, r.order_approved_at,
       r.order_delivered_carrier_date, r.order_delivered_customer_date, r.order_estimated_delivery_date,
       l.last_extract_date, l.n_extracts
FROM r JOIN latest l ON l.order_id = r.order_id AND r.extract_date = l.last_extract_date
