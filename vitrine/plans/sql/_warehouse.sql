cust_rows AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_prefix,
         customer_city AS city, customer_state AS state, extract_date
  FROM raw_customers
), dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY min(extract_date), customer_id) AS INTEGER) AS customer_sk,
         customer_id,
         arg_max(customer_unique_id, extract_date) FILTER (WHERE customer_unique_id IS NOT NULL) AS customer_unique_id,
         arg_max(zip_prefix, extract_date) FILTER (WHERE zip_prefix IS NOT NULL) AS zip_prefix,
         arg_max(city, extract_date) FILTER (WHERE city IS NOT NULL) AS city,
         arg_max(state, extract_date) FILTER (WHERE state IS NOT NULL) AS state
  FROM cust_rows GROUP BY customer_id
), sell_rows AS (
  SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_prefix, seller_city AS city,
         seller_state AS state, extract_date
  FROM raw_sellers
), dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY min(extract_date), seller_id) AS INTEGER) AS seller_sk,
         seller_id,
         arg_max(zip_prefix, extract_date) FILTER (WHERE zip_prefix IS NOT NULL) AS zip_prefix,
         arg_max(city, extract_date) FILTER (WHERE city IS NOT NULL) AS city,
         arg_max(state, extract_date) FILTER (WHERE state IS NOT NULL) AS state
  FROM sell_rows GROUP BY seller_id
), prod_rows AS (
  SELECT DISTINCT p.product_id, p.product_category_name AS category_name,
         t.product_category_name_english AS category_name_en, p.product_weight_g AS weight_g,
         p.product_length_cm AS length_cm, p.product_height_cm AS height_cm,
         p.product_width_cm AS width_cm, p.extract_date
  FROM raw_products p
  LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
), dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY min(extract_date), product_id) AS INTEGER) AS product_sk,
         product_id,
         arg_max(category_name, extract_date) FILTER (WHERE category_name IS NOT NULL) AS category_name,
         arg_max(category_name_en, extract_date) FILTER (WHERE category_name_en IS NOT NULL) AS category_name_en,
         arg_max(weight_g, extract_date) FILTER (WHERE weight_g IS NOT NULL) AS weight_g,
         arg_max(length_cm, extract_date) FILTER (WHERE length_cm IS NOT NULL) AS length_cm,
         arg_max(height_cm, extract_date) FILTER (WHERE height_cm IS NOT NULL) AS height_cm,
         arg_max(width_cm, extract_date) FILTER (WHERE width_cm IS NOT NULL) AS width_cm
  FROM prod_rows GROUP BY product_id
), dates AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS d FROM raw_orders
  UNION SELECT CAST(order_approved_at AS DATE) FROM raw_orders
  UNION SELECT CAST(order_delivered_customer_date AS DATE) FROM raw_orders
  UNION SELECT CAST(order_estimated_delivery_date AS DATE) FROM raw_orders
  UNION SELECT CAST(shipping_limit_date AS DATE) FROM raw_order_items
  UNION SELECT CAST(review_creation_date AS DATE) FROM raw_reviews
  UNION SELECT CAST(review_answer_timestamp AS DATE) FROM raw_reviews
), dim_date AS (
  SELECT d AS date_id, CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
         CAST(weekofyear(d) AS SMALLINT) AS week, CAST(dayofweek(d) AS SMALLINT) AS dow
  FROM dates WHERE d IS NOT NULL
), used_items AS (
  SELECT i.order_id, i.order_item_id, i.extract_date, o.customer_id, i.seller_id, i.product_id,
         CAST(o.order_purchase_timestamp AS DATE) AS purchase_date_id,
         CAST(o.order_approved_at AS DATE) AS approved_date_id,
         CAST(i.shipping_limit_date AS DATE) AS shipping_limit_date_id,
         CAST(o.order_delivered_customer_date AS DATE) AS delivered_customer_date_id,
         CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date_id,
         o.order_status, i.price, i.freight_value
  FROM raw_order_items i
  JOIN raw_orders o ON o.extract_date = i.extract_date AND o.order_id = i.order_id
  JOIN raw_customers c ON c.extract_date = o.extract_date AND c.customer_id = o.customer_id
  JOIN raw_sellers s ON s.extract_date = i.extract_date AND s.seller_id = i.seller_id
  JOIN raw_products p ON p.extract_date = i.extract_date AND p.product_id = i.product_id
), item_keys AS (
  SELECT order_id, order_item_id, min(extract_date) AS first_e,
         arg_min_null(customer_id, extract_date) AS customer_id,
         arg_min_null(seller_id, extract_date) AS seller_id,
         arg_min_null(product_id, extract_date) AS product_id,
         arg_min_null(purchase_date_id, extract_date) AS purchase_date_id,
         arg_min_null(approved_date_id, extract_date) AS approved_date_id,
         arg_min_null(shipping_limit_date_id, extract_date) AS shipping_limit_date_id,
         arg_max_null(delivered_customer_date_id, extract_date) AS delivered_customer_date_id,
         arg_min_null(estimated_delivery_date_id, extract_date) AS estimated_delivery_date_id,
         arg_max_null(order_status, extract_date) AS order_status,
         arg_max_null(price, extract_date) AS price,
         arg_max_null(freight_value, extract_date) AS freight_value
  FROM used_items GROUP BY order_id, order_item_id
), fact_order_item AS (
  SELECT CAST(row_number() OVER (ORDER BY k.first_e, k.order_id, k.order_item_id) AS BIGINT) AS fact_id,
         k.order_id, k.order_item_id, c.customer_sk, s.seller_sk, p.product_sk,
         k.purchase_date_id, k.approved_date_id, k.shipping_limit_date_id,
         k.delivered_customer_date_id, k.estimated_delivery_date_id, k.order_status,
         k.price, k.freight_value
  FROM item_keys k
  JOIN dim_customer c ON c.customer_id = k.customer_id
  JOIN dim_seller s ON s.seller_id = k.seller_id
  JOIN dim_product p ON p.product_id = k.product_id
), used_payments AS (
  SELECT y.order_id, y.payment_sequential, y.extract_date, y.payment_type, y.payment_installments,
         y.payment_value, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date_id
  FROM raw_payments y
  JOIN raw_orders o ON o.extract_date = y.extract_date AND o.order_id = y.order_id
), fact_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY min(extract_date), order_id, payment_sequential) AS BIGINT) AS payment_id,
         order_id, payment_sequential,
         arg_max_null(payment_type, extract_date) AS payment_type,
         arg_max_null(payment_installments, extract_date) AS payment_installments,
         arg_max_null(payment_value, extract_date) AS payment_value,
         arg_min_null(purchase_date_id, extract_date) AS purchase_date_id
  FROM used_payments GROUP BY order_id, payment_sequential
)
