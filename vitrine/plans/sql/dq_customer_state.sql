-- Share of customer rows whose state is one of the 27 state codes, per extract.
SELECT extract_date, 'customer_state in UF' AS rule,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE customer_state IN ('AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA','PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO')) + count(*)) // (2 * count(*))) / 100.0 END AS pass_pct
FROM raw_customers
GROUP BY extract_date
