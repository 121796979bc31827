-- Mean score of distinct reviews by days between the promised and the real delivery.
WITH reviews AS (
  SELECT DISTINCT review_id, order_id, review_score FROM raw_reviews
  WHERE order_id IS NOT NULL AND review_score IS NOT NULL
), latest AS (
  SELECT o.order_id, max(order_delivered_customer_date) AS delivered, max(order_estimated_delivery_date) AS estimated
  FROM raw_orders o
  JOIN (SELECT order_id, max(extract_date) AS extract_date FROM raw_orders GROUP BY order_id) l USING (order_id, extract_date)
  GROUP BY o.order_id
)
SELECT CAST(CAST(delivered AS DATE) - CAST(estimated AS DATE) AS INTEGER) AS delay_days,
       count(*) AS reviews, avg(review_score) AS avg_score
FROM reviews JOIN latest USING (order_id) GROUP BY ALL
