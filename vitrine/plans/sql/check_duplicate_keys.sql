-- Keys held by two or more rows of one extract, with the number of distinct whole rows among them.
  SELECT 'raw_customers' AS table_name, extract_date, CAST(customer_id AS VARCHAR) AS key_1, CAST(NULL AS INTEGER) AS key_2,
         count(*) AS n_rows, count(DISTINCT {'customer_id': customer_id, 'customer_unique_id': customer_unique_id, 'customer_zip_code_prefix': customer_zip_code_prefix, 'customer_city': customer_city, 'customer_state': customer_state, 'extract_date': extract_date}) AS n_variants
  FROM raw_customers WHERE customer_id IS NOT NULL
  GROUP BY extract_date, customer_id HAVING count(*) > 1
UNION ALL
  SELECT 'raw_sellers' AS table_name, extract_date, CAST(seller_id AS VARCHAR) AS key_1, CAST(NULL AS INTEGER) AS key_2,
         count(*) AS n_rows, count(DISTINCT {'seller_id': seller_id, 'seller_zip_code_prefix': seller_zip_code_prefix, 'seller_city': seller_city, 'seller_state': seller_state, 'extract_date': extract_date}) AS n_variants
  FROM raw_sellers WHERE seller_id IS NOT NULL
  GROUP BY extract_date, seller_id HAVING count(*) > 1
UNION ALL
  SELECT 'raw_products' AS table_name, extract_date, CAST(product_id AS VARCHAR) AS key_1, CAST(NULL AS INTEGER) AS key_2,
         count(*) AS n_rows, count(DISTINCT {'product_id': product_id, 'product_category_name': product_category_name, 'product_name_lenght': product_name_lenght, 'product_description_lenght': product_description_lenght, 'product_photos_qty': product_photos_qty, 'product_weight_g': product_weight_g, 'product_length_cm': product_length_cm, 'product_height_cm': product_height_cm, 'product_width_cm': product_width_cm, 'extract_date': extract_date}) AS n_variants
  FROM raw_products WHERE product_id IS NOT NULL
  GROUP BY extract_date, product_id HAVING count(*) > 1
UNION ALL
  SELECT 'raw_orders' AS table_name, extract_date, CAST(order_id AS VARCHAR) AS key_1, CAST(NULL AS INTEGER) AS key_2,
         count(*) AS n_rows, count(DISTINCT {'order_id': order_id, 'customer_id': customer_id, 'order_status': order_status, 'order_purchase_timestamp': order_purchase_timestamp, 'order_approved_at': order_approved_at, 'order_delivered_carrier_date': order_delivered_carrier_date, 'order_delivered_customer_date': order_delivered_customer_date, 'order_estimated_delivery_date': order_estimated_delivery_date, 'extract_date': extract_date}) AS n_variants
  FROM raw_orders WHERE order_id IS NOT NULL
  GROUP BY extract_date, order_id HAVING count(*) > 1
UNION ALL
  SELECT 'raw_order_items' AS table_name, extract_date, CAST(order_id AS VARCHAR) AS key_1, CAST(order_item_id AS INTEGER) AS key_2,
         count(*) AS n_rows, count(DISTINCT {'order_id': order_id, 'order_item_id': order_item_id, 'product_id': product_id, 'seller_id': seller_id, 'shipping_limit_date': shipping_limit_date, 'price': price, 'freight_value': freight_value, 'extract_date': extract_date}) AS n_variants
  FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  GROUP BY extract_date, order_id, order_item_id HAVING count(*) > 1
UNION ALL
  SELECT 'raw_payments' AS table_name, extract_date, CAST(order_id AS VARCHAR) AS key_1, CAST(payment_sequential AS INTEGER) AS key_2,
         count(*) AS n_rows, count(DISTINCT {'order_id': order_id, 'payment_sequential': payment_sequential, 'payment_type': payment_type, 'payment_installments': payment_installments, 'payment_value': payment_value, 'extract_date': extract_date}) AS n_variants
  FROM raw_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  GROUP BY extract_date, order_id, payment_sequential HAVING count(*) > 1
