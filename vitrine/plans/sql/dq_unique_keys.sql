-- Surplus rows of the four single-column natural keys, per extract.
SELECT * FROM (
  SELECT extract_date, 'raw_orders.order_id' AS entity, count(*) - count(DISTINCT order_id) AS duplicates FROM raw_orders GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_customers.customer_id', count(*) - count(DISTINCT customer_id) FROM raw_customers GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_sellers.seller_id', count(*) - count(DISTINCT seller_id) FROM raw_sellers GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_products.product_id', count(*) - count(DISTINCT product_id) FROM raw_products GROUP BY extract_date
) ORDER BY extract_date, entity
