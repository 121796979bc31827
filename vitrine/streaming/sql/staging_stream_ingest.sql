-- Rows stored per (table, extract) after the whole input has streamed in: the source counts.
SELECT * FROM (
  SELECT 'raw_customers' AS table_name, extract_date, count(*) AS row_count FROM raw_customers GROUP BY extract_date
  UNION ALL SELECT 'raw_orders' AS table_name, extract_date, count(*) AS row_count FROM raw_orders GROUP BY extract_date
  UNION ALL SELECT 'raw_order_items' AS table_name, extract_date, count(*) AS row_count FROM raw_order_items GROUP BY extract_date
  UNION ALL SELECT 'raw_products' AS table_name, extract_date, count(*) AS row_count FROM raw_products GROUP BY extract_date
  UNION ALL SELECT 'raw_sellers' AS table_name, extract_date, count(*) AS row_count FROM raw_sellers GROUP BY extract_date
  UNION ALL SELECT 'raw_payments' AS table_name, extract_date, count(*) AS row_count FROM raw_payments GROUP BY extract_date
  UNION ALL SELECT 'raw_reviews' AS table_name, extract_date, count(*) AS row_count FROM raw_reviews GROUP BY extract_date
) ORDER BY table_name, extract_date
