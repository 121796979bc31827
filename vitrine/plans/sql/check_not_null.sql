-- Rows with NULL in each required column, per extract, zeros included.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, extract_date, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM raw_customers GROUP BY extract_date
UNION ALL
SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, extract_date, count(*) FILTER (WHERE seller_id IS NULL) AS null_rows FROM raw_sellers GROUP BY extract_date
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, extract_date, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM raw_products GROUP BY extract_date
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, extract_date, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM raw_orders GROUP BY extract_date
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, extract_date, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM raw_order_items GROUP BY extract_date
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, extract_date, count(*) FILTER (WHERE order_item_id IS NULL) AS null_rows FROM raw_order_items GROUP BY extract_date
UNION ALL
SELECT 'raw_payments' AS table_name, 'order_id' AS column_name, extract_date, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM raw_payments GROUP BY extract_date
UNION ALL
SELECT 'raw_payments' AS table_name, 'payment_sequential' AS column_name, extract_date, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_rows FROM raw_payments GROUP BY extract_date
