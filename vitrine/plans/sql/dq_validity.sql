-- The validity report: five domain rules per extract.
SELECT * FROM (
SELECT extract_date, 'price>0' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE price > 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_order_items
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'freight>=0' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE freight_value >= 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_order_items
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'seller_state in UF' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE seller_state IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_sellers
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'customer_state in UF' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE customer_state IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_customers
GROUP BY extract_date
UNION ALL
SELECT extract_date, 'dims>0 (produto)' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE coalesce(product_weight_g, 1) > 0 AND coalesce(product_length_cm, 1) > 0 AND coalesce(product_height_cm, 1) > 0 AND coalesce(product_width_cm, 1) > 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_products
GROUP BY extract_date
) ORDER BY extract_date, rule
