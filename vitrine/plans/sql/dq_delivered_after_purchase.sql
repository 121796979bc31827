-- Share of order rows consistent with: a delivered order was delivered at or after purchase.
SELECT extract_date, 'delivered_after_purchase' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date >= order_purchase_timestamp ELSE TRUE END) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_orders
GROUP BY extract_date
