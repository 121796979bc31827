-- Share of item rows with a positive price, per extract; exact half-up percentage.
SELECT extract_date, 'price>0' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE price > 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_order_items
GROUP BY extract_date
