-- The ten English categories with most item revenue; NULL is one group.
WITH
{warehouse}
SELECT p.category_name_en, sum(f.price + f.freight_value) AS receita
FROM fact_order_item f JOIN dim_product p ON p.product_sk = f.product_sk
GROUP BY p.category_name_en
ORDER BY receita DESC NULLS FIRST, p.category_name_en ASC NULLS FIRST
LIMIT 10
