-- Latest known catalogue entry of every product: per column, the value of the latest extract where it is non-NULL.
WITH r AS (SELECT DISTINCT * FROM raw_products)
SELECT product_id,
       arg_max(product_category_name, extract_date) FILTER (WHERE product_category_name IS NOT NULL) AS product_category_name,
       arg_max(product_name_lenght, extract_date) FILTER (WHERE product_name_lenght IS NOT NULL) AS product_name_lenght,
       arg_max(product_description_lenght, extract_date) FILTER (WHERE product_description_lenght IS NOT NULL) AS product_description_lenght,
       arg_max(product_photos_qty, extract_date) FILTER (WHERE product_photos_qty IS NOT NULL) AS product_photos_qty,
       arg_max(product_weight_g, extract_date) FILTER (WHERE product_weight_g IS NOT NULL) AS product_weight_g,
       arg_max(product_length_cm, extract_date) FILTER (WHERE product_length_cm IS NOT NULL) AS product_length_cm,
       arg_max(product_height_cm, extract_date) FILTER (WHERE product_height_cm IS NOT NULL) AS product_height_cm,
       arg_max(product_width_cm, extract_date) FILTER (WHERE product_width_cm IS NOT NULL) AS product_width_cm
FROM r GROUP BY product_id
