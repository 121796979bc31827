-- Completeness of the six critical warehouse columns after each extract's load.
WITH
{warehouse}
,
grid AS (SELECT DISTINCT extract_date AS e FROM (
    SELECT extract_date FROM raw_orders
    UNION ALL SELECT extract_date FROM raw_customers
    UNION ALL SELECT extract_date FROM raw_order_items
    UNION ALL SELECT extract_date FROM raw_products
    UNION ALL SELECT extract_date FROM raw_sellers
    UNION ALL SELECT extract_date FROM raw_payments
    UNION ALL SELECT extract_date FROM raw_reviews)),
item_state AS (
  SELECT g.e, u.order_id, u.order_item_id,
         arg_max_null(u.price, u.extract_date) AS price,
         arg_max_null(u.freight_value, u.extract_date) AS freight_value,
         arg_min_null(u.purchase_date_id, u.extract_date) AS purchase_date_id
  FROM grid g JOIN used_items u ON u.extract_date <= g.e
  GROUP BY g.e, u.order_id, u.order_item_id
),
item_m AS (
  SELECT e, count(*) AS n, count(price) AS price, count(freight_value) AS freight, count(purchase_date_id) AS pdate
  FROM item_state GROUP BY e
),
cust_state AS (
  SELECT g.e, c.customer_id,
         max(CASE WHEN c.city IS NOT NULL THEN 1 ELSE 0 END) AS city,
         max(CASE WHEN c.state IS NOT NULL THEN 1 ELSE 0 END) AS state
  FROM grid g JOIN cust_rows c ON c.extract_date <= g.e GROUP BY g.e, c.customer_id
),
cust_m AS (SELECT e, count(*) AS n, CAST(sum(city) AS BIGINT) AS city, CAST(sum(state) AS BIGINT) AS state FROM cust_state GROUP BY e),
prod_state AS (
  SELECT g.e, p.product_id, max(CASE WHEN p.category_name IS NOT NULL THEN 1 ELSE 0 END) AS cat
  FROM grid g JOIN prod_rows p ON p.extract_date <= g.e GROUP BY g.e, p.product_id
),
prod_m AS (SELECT e, count(*) AS n, CAST(sum(cat) AS BIGINT) AS cat FROM prod_state GROUP BY e),
m AS (
  SELECT g.e, 'fact_order_item.price' AS feature, coalesce(i.price, 0) AS ok, coalesce(i.n, 0) AS n FROM grid g LEFT JOIN item_m i ON i.e = g.e
  UNION ALL SELECT g.e, 'fact_order_item.freight_value', coalesce(i.freight, 0), coalesce(i.n, 0) FROM grid g LEFT JOIN item_m i ON i.e = g.e
  UNION ALL SELECT g.e, 'fact_order_item.purchase_date_id', coalesce(i.pdate, 0), coalesce(i.n, 0) FROM grid g LEFT JOIN item_m i ON i.e = g.e
  UNION ALL SELECT g.e, 'dim_customer.city', coalesce(c.city, 0), coalesce(c.n, 0) FROM grid g LEFT JOIN cust_m c ON c.e = g.e
  UNION ALL SELECT g.e, 'dim_customer.state', coalesce(c.state, 0), coalesce(c.n, 0) FROM grid g LEFT JOIN cust_m c ON c.e = g.e
  UNION ALL SELECT g.e, 'dim_product.category_name', coalesce(p.cat, 0), coalesce(p.n, 0) FROM grid g LEFT JOIN prod_m p ON p.e = g.e
)
SELECT e AS extract_date, feature, CASE WHEN n > 0 THEN ((20000 * ok + n) // (2 * n)) / 100.0 END AS completeness_pct
FROM m ORDER BY extract_date, feature
