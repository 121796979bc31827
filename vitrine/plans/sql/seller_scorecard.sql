-- Orders, revenue, cancellations, late deliveries and review scores of every seller.
WITH
{warehouse}
, sold AS (
  SELECT s.seller_id, f.* FROM fact_order_item f JOIN dim_seller s ON s.seller_sk = f.seller_sk
), scores AS (
  SELECT o.seller_id, count(*) AS reviews, avg(r.review_score) AS avg_score
  FROM (SELECT DISTINCT seller_id, order_id FROM sold) o
  JOIN (SELECT DISTINCT review_id, order_id, review_score FROM raw_reviews WHERE review_score IS NOT NULL) r USING (order_id)
  GROUP BY o.seller_id
)
SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price + freight_value) AS receita,
       100.0::DOUBLE * count(*) FILTER (WHERE order_status = 'canceled') / count(*) AS canceled_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE delivered_customer_date_id > estimated_delivery_date_id)
         / nullif(count(*) FILTER (WHERE delivered_customer_date_id IS NOT NULL AND estimated_delivery_date_id IS NOT NULL), 0) AS late_pct,
       coalesce(any_value(reviews), 0) AS reviews, any_value(avg_score) AS avg_score
FROM sold LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
