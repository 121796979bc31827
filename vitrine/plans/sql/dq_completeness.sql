-- Percent non-NULL of six critical warehouse columns, exact half-up, by feature.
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
