-- Item revenue per seller, highest first.
WITH
{warehouse}
SELECT s.seller_id, sum(f.price + f.freight_value) AS receita
FROM fact_order_item f JOIN dim_seller s ON s.seller_sk = f.seller_sk
GROUP BY s.seller_id
ORDER BY receita DESC NULLS FIRST, s.seller_id
