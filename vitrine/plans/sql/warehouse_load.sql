-- Rows of each warehouse table after every extract is loaded.
WITH
{warehouse}

SELECT * FROM (
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL
SELECT 'dim_seller' AS table_name, count(*) AS row_count FROM dim_seller
UNION ALL
SELECT 'fact_order_item' AS table_name, count(*) AS row_count FROM fact_order_item
UNION ALL
SELECT 'fact_payment' AS table_name, count(*) AS row_count FROM fact_payment
) ORDER BY table_name
