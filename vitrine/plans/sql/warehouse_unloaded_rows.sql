-- Item and payment rows that no fact uses, with what their extract lacks.
WITH items AS (
  SELECT 'raw_order_items' AS table_name, i.extract_date, i.order_id, i.order_item_id AS line_number, i.price + i.freight_value AS amount,
    NOT EXISTS (FROM raw_orders o WHERE o.extract_date = i.extract_date AND o.order_id = i.order_id) AS missing_order,
    NOT EXISTS (FROM raw_orders o JOIN raw_customers c ON c.extract_date = o.extract_date AND c.customer_id = o.customer_id
                WHERE o.extract_date = i.extract_date AND o.order_id = i.order_id) AS missing_customer,
    NOT EXISTS (FROM raw_sellers s WHERE s.extract_date = i.extract_date AND s.seller_id = i.seller_id) AS missing_seller,
    NOT EXISTS (FROM raw_products p WHERE p.extract_date = i.extract_date AND p.product_id = i.product_id) AS missing_product
  FROM raw_order_items i
), payments AS (
  SELECT 'raw_payments' AS table_name, y.extract_date, y.order_id, y.payment_sequential AS line_number, y.payment_value AS amount,
    NOT EXISTS (FROM raw_orders o WHERE o.extract_date = y.extract_date AND o.order_id = y.order_id) AS missing_order,
    NULL::BOOLEAN AS missing_customer, NULL::BOOLEAN AS missing_seller, NULL::BOOLEAN AS missing_product
  FROM raw_payments y
), flagged AS (
  SELECT * REPLACE (CASE WHEN NOT missing_order THEN missing_customer END AS missing_customer) FROM items
  UNION ALL SELECT * FROM payments
), sorted AS (
  SELECT *, missing_order OR coalesce(missing_customer, false) OR coalesce(missing_seller, false) OR coalesce(missing_product, false) AS unloaded
  FROM flagged
)
SELECT * EXCLUDE (unloaded), EXISTS (
    FROM sorted o WHERE NOT o.unloaded AND o.table_name = s.table_name AND o.order_id = s.order_id AND o.line_number = s.line_number
  ) AS loaded_otherwise
FROM sorted s WHERE unloaded
