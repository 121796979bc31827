-- Every period in which a dimension attribute held one value.
WITH seen AS (
  SELECT 'dim_customer' AS table_name, customer_id AS natural_key, extract_date, unnest([
    {'c': 'customer_unique_id', 'v': customer_unique_id}, {'c': 'zip_prefix', 'v': customer_zip_code_prefix::VARCHAR},
    {'c': 'city', 'v': customer_city}, {'c': 'state', 'v': customer_state}]) AS a
  FROM raw_customers
  UNION ALL
  SELECT 'dim_seller', seller_id, extract_date, unnest([
    {'c': 'zip_prefix', 'v': seller_zip_code_prefix::VARCHAR}, {'c': 'city', 'v': seller_city}, {'c': 'state', 'v': seller_state}])
  FROM raw_sellers
  UNION ALL
  SELECT 'dim_product', product_id, extract_date, unnest([
    {'c': 'category_name', 'v': p.product_category_name}, {'c': 'category_name_en', 'v': t.product_category_name_english},
    {'c': 'weight_g', 'v': product_weight_g::VARCHAR}, {'c': 'length_cm', 'v': product_length_cm::VARCHAR},
    {'c': 'height_cm', 'v': product_height_cm::VARCHAR}, {'c': 'width_cm', 'v': product_width_cm::VARCHAR}])
  FROM raw_products p LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
), history AS (
  SELECT DISTINCT table_name, natural_key, a.c AS column_name, a.v AS value, extract_date FROM seen WHERE a.v IS NOT NULL
), starts AS (
  SELECT *, lag(value) OVER (PARTITION BY table_name, natural_key, column_name ORDER BY extract_date) AS before FROM history
)
SELECT table_name, natural_key, column_name, value, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY table_name, natural_key, column_name ORDER BY extract_date) AS valid_to
FROM starts WHERE value IS DISTINCT FROM before
