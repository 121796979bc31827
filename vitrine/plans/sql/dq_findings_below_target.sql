-- Quality percentages below the 98.00 target; NULLs and uniqueness counts are never findings.
SELECT dimension, extract_date, label, value, 98.0 AS target FROM (
SELECT 'completeness' AS dimension, CAST(NULL AS DATE) AS extract_date, feature AS label, completeness_pct AS value FROM (
WITH
{warehouse}
, f AS (
  SELECT count(*) AS n, count(price) AS price, count(freight_value) AS freight, count(purchase_date_id) AS pdate FROM fact_order_item
), c AS (SELECT count(*) AS n, count(city) AS city, count(state) AS state FROM dim_customer),
p AS (SELECT count(*) AS n, count(category_name) AS cat FROM dim_product),
m AS (
  SELECT 'fact_order_item.price' AS feature, price AS ok, n FROM f
  UNION ALL SELECT 'fact_order_item.freight_value', freight, n FROM f
  UNION ALL SELECT 'fact_order_item.purchase_date_id', pdate, n FROM f
  UNION ALL SELECT 'dim_customer.city', city, n FROM c
  UNION ALL SELECT 'dim_customer.state', state, n FROM c
  UNION ALL SELECT 'dim_product.category_name', cat, n FROM p
)
SELECT feature, CASE WHEN n > 0 THEN ((20000 * ok + n) // (2 * n)) / 100.0 END AS completeness_pct FROM m ORDER BY feature
)
UNION ALL
SELECT 'uniqueness', extract_date, entity, CAST(duplicates AS DOUBLE) FROM (
SELECT * FROM (
SELECT * FROM (
SELECT * FROM (
  SELECT extract_date, 'raw_orders.order_id' AS entity, count(*) - count(DISTINCT order_id) AS duplicates FROM raw_orders GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_customers.customer_id', count(*) - count(DISTINCT customer_id) FROM raw_customers GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_sellers.seller_id', count(*) - count(DISTINCT seller_id) FROM raw_sellers GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_products.product_id', count(*) - count(DISTINCT product_id) FROM raw_products GROUP BY extract_date
) ORDER BY extract_date, entity
)
UNION ALL
SELECT * FROM (
SELECT * FROM (
  SELECT extract_date, 'raw_order_items(order_id,order_item_id)' AS entity,
         count(*) - count(DISTINCT {'a': order_id, 'b': order_item_id}) AS duplicates
  FROM raw_order_items GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_payments(order_id,payment_sequential)',
         count(*) - count(DISTINCT {'a': order_id, 'b': payment_sequential})
  FROM raw_payments GROUP BY extract_date
) ORDER BY extract_date, entity
)
) ORDER BY extract_date, entity
)
UNION ALL
SELECT 'validity', extract_date, rule, pass_pct FROM (
SELECT * FROM (
SELECT extract_date, 'price>0' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE price > 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_order_items
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'freight>=0' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE freight_value >= 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_order_items
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'seller_state in UF' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE seller_state IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_sellers
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'customer_state in UF' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE customer_state IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_customers
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'dims>0 (produto)' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE coalesce(product_weight_g, 1) > 0 AND coalesce(product_length_cm, 1) > 0 AND coalesce(product_height_cm, 1) > 0 AND coalesce(product_width_cm, 1) > 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_products
GROUP BY extract_date
) ORDER BY extract_date, rule
)
UNION ALL
SELECT 'consistency', extract_date, rule, pass_pct FROM (
SELECT * FROM (
SELECT extract_date, 'delivered_has_date' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date IS NOT NULL ELSE TRUE END) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_orders
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'delivered_after_purchase' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date >= order_purchase_timestamp ELSE TRUE END) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_orders
GROUP BY extract_date
UNION ALL
SELECT * FROM (
WITH pairs AS (
  SELECT i.extract_date, i.shipping_limit_date, o.order_purchase_timestamp, o.order_id IS NOT NULL AS matched
  FROM raw_order_items i
  LEFT JOIN raw_orders o ON o.extract_date = i.extract_date AND o.order_id = i.order_id
), agg AS (
  SELECT extract_date,
         count(*) FILTER (WHERE matched AND shipping_limit_date >= order_purchase_timestamp) AS p,
         count(*) FILTER (WHERE matched) AS n
  FROM pairs GROUP BY extract_date
)
SELECT extract_date, 'shipping_limit_after_purchase' AS rule, CASE WHEN n > 0 THEN ((20000 * p + n) // (2 * n)) / 100.0 END AS pass_pct FROM agg
)
UNION ALL
SELECT * FROM (
WITH paid AS (
  SELECT extract_date, order_id, sum(payment_value) AS paid
  FROM raw_payments WHERE order_id IS NOT NULL GROUP BY extract_date, order_id
), billed AS (
  SELECT extract_date, order_id, sum(price + freight_value) AS billed
  FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY extract_date, order_id
), agg AS (
  SELECT p.extract_date,
         count(*) FILTER (WHERE abs(p.paid - b.billed) <= 1.00) AS p,
         count(*) AS n
  FROM paid p JOIN billed b ON b.extract_date = p.extract_date AND b.order_id = p.order_id
  GROUP BY p.extract_date
), batches AS (
  SELECT DISTINCT extract_date FROM raw_payments
  UNION SELECT DISTINCT extract_date FROM raw_order_items
)
SELECT x.extract_date, 'sum(payments)≈sum(items)' AS rule,
       CASE WHEN coalesce(a.n, 0) > 0 THEN ((20000 * coalesce(a.p, 0) + coalesce(a.n, 0)) // (2 * coalesce(a.n, 0))) / 100.0 END AS pass_pct
FROM batches x LEFT JOIN agg a ON a.extract_date = x.extract_date
)
) ORDER BY extract_date, rule
)
UNION ALL
SELECT 'timeliness', extract_date, metric, value FROM (
WITH r AS (
  SELECT extract_date,
         CASE WHEN count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) > 0
              THEN CAST(100.0 * count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date) AS DOUBLE)
                   / count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
         END AS ontime_pct
  FROM raw_orders GROUP BY extract_date
)
SELECT extract_date, 'on_time_delivery_rate' AS metric, round_even(ontime_pct * 100, 0) / 100 AS value FROM r
)
) WHERE dimension IN ('completeness', 'validity', 'consistency', 'timeliness') AND value IS NOT NULL AND value < 98.0
