-- Every column of every extract: rows, NULLs, different values, least and greatest value as text.
WITH cells AS (
  SELECT 'raw_customers' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_customers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_orders' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_orders)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_order_items' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_products' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_products)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_sellers' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_sellers)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_payments' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_payments)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_reviews' AS table_name, * FROM (SELECT extract_date, CAST(COLUMNS(* EXCLUDE extract_date) AS VARCHAR) FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
  UNION ALL
  SELECT 'raw_category_translation' AS table_name, CAST(NULL AS DATE) AS extract_date, * FROM raw_category_translation
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), valued AS (
  -- Numbers are ordered by value, everything else as text.
  SELECT *, CASE WHEN column_name IN (
    'customer_zip_code_prefix', 'seller_zip_code_prefix', 'order_item_id', 'price', 'freight_value',
    'product_name_lenght', 'product_description_lenght', 'product_photos_qty', 'product_weight_g',
    'product_length_cm', 'product_height_cm', 'product_width_cm', 'payment_sequential',
    'payment_installments', 'payment_value', 'review_score') THEN CAST(v AS DECIMAL(38,2)) END AS number
  FROM cells
)
SELECT table_name, extract_date, column_name, count(*) AS n_rows, count(*) - count(v) AS null_rows,
       count(DISTINCT v) AS distinct_values,
       coalesce(arg_min(v, number), min(v)) AS min_value, coalesce(arg_max(v, number), max(v)) AS max_value
FROM valued GROUP BY ALL
