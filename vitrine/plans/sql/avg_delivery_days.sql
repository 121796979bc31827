-- Mean days from purchase to delivery over items with both dates.
WITH
{warehouse}
SELECT CAST(avg(delivered_customer_date_id - purchase_date_id) AS DOUBLE) AS media_dias
FROM fact_order_item
WHERE delivered_customer_date_id IS NOT NULL AND purchase_date_id IS NOT NULL
