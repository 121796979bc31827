-- Share of product rows whose weight and three sizes are positive or missing, per extract.
SELECT extract_date, 'dims>0 (produto)' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE coalesce(product_weight_g, 1) > 0 AND coalesce(product_length_cm, 1) > 0 AND coalesce(product_height_cm, 1) > 0 AND coalesce(product_width_cm, 1) > 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_products
GROUP BY extract_date
