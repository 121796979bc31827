-- Revenue, items and distinct orders per seller and purchase month.
WITH
{warehouse}

SELECT s.seller_id, d.year, d.month, sum(f.price + f.freight_value) AS receita,
       count(*) AS items, count(DISTINCT f.order_id) AS orders
FROM fact_order_item f
JOIN dim_seller s ON s.seller_sk = f.seller_sk
JOIN dim_date d ON d.date_id = f.purchase_date_id
GROUP BY s.seller_id, d.year, d.month
ORDER BY s.seller_id, d.year, d.month
