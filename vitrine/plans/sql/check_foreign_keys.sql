-- The nine foreign keys of the two facts: checked (non-NULL) and orphan rows.
WITH
{warehouse}

SELECT 'fact_order_item.customer_sk' AS child, 'dim_customer.customer_sk' AS parent, count(customer_sk) AS checked_rows,
       count(*) FILTER (WHERE customer_sk IS NOT NULL AND customer_sk NOT IN (SELECT customer_sk FROM dim_customer)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.seller_sk' AS child, 'dim_seller.seller_sk' AS parent, count(seller_sk) AS checked_rows,
       count(*) FILTER (WHERE seller_sk IS NOT NULL AND seller_sk NOT IN (SELECT seller_sk FROM dim_seller)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.product_sk' AS child, 'dim_product.product_sk' AS parent, count(product_sk) AS checked_rows,
       count(*) FILTER (WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM dim_product)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.purchase_date_id' AS child, 'dim_date.date_id' AS parent, count(purchase_date_id) AS checked_rows,
       count(*) FILTER (WHERE purchase_date_id IS NOT NULL AND purchase_date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.approved_date_id' AS child, 'dim_date.date_id' AS parent, count(approved_date_id) AS checked_rows,
       count(*) FILTER (WHERE approved_date_id IS NOT NULL AND approved_date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.shipping_limit_date_id' AS child, 'dim_date.date_id' AS parent, count(shipping_limit_date_id) AS checked_rows,
       count(*) FILTER (WHERE shipping_limit_date_id IS NOT NULL AND shipping_limit_date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.delivered_customer_date_id' AS child, 'dim_date.date_id' AS parent, count(delivered_customer_date_id) AS checked_rows,
       count(*) FILTER (WHERE delivered_customer_date_id IS NOT NULL AND delivered_customer_date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_order_item.estimated_delivery_date_id' AS child, 'dim_date.date_id' AS parent, count(estimated_delivery_date_id) AS checked_rows,
       count(*) FILTER (WHERE estimated_delivery_date_id IS NOT NULL AND estimated_delivery_date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_order_item
UNION ALL
SELECT 'fact_payment.purchase_date_id' AS child, 'dim_date.date_id' AS parent, count(purchase_date_id) AS checked_rows,
       count(*) FILTER (WHERE purchase_date_id IS NOT NULL AND purchase_date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_payment
