-- Share of item rows with a non-negative freight value, per extract.
SELECT extract_date, 'freight>=0' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE freight_value >= 0) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_order_items
GROUP BY extract_date
