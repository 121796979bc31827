-- Share of order rows consistent with: a delivered order has a delivery time.
SELECT extract_date, 'delivered_has_date' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date IS NOT NULL ELSE TRUE END) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_orders
GROUP BY extract_date
