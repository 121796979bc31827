-- Thirty equal-width bins of each extract's lead times, empty bins included.
WITH v AS (
  SELECT extract_date, CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS BIGINT) AS d
  FROM raw_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
), r AS (
  SELECT extract_date, min(d) AS lo, max(d) AS hi FROM v GROUP BY extract_date
), bins AS (
  SELECT r.extract_date, r.lo, r.hi, b.i AS bin FROM r CROSS JOIN range(30) AS b(i)
), counted AS (
  SELECT v.extract_date,
         CASE WHEN r.hi > r.lo THEN least((30 * (v.d - r.lo)) // (r.hi - r.lo), 29) ELSE 15 END AS bin,
         count(*) AS n
  FROM v JOIN r ON r.extract_date = v.extract_date
  GROUP BY 1, 2
)
SELECT b.extract_date, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN b.hi > b.lo THEN CAST(b.lo AS DOUBLE) + b.bin * CAST(b.hi - b.lo AS DOUBLE) / 30
            ELSE CAST(b.lo AS DOUBLE) - 0.5 + b.bin / 30.0 END AS lower,
       CASE WHEN b.hi > b.lo THEN CAST(b.lo AS DOUBLE) + (b.bin + 1) * CAST(b.hi - b.lo AS DOUBLE) / 30
            ELSE CAST(b.lo AS DOUBLE) - 0.5 + b.bin / 30.0 + 1.0 / 30 END AS upper,
       coalesce(c.n, 0) AS n
FROM bins b LEFT JOIN counted c ON c.extract_date = b.extract_date AND c.bin = b.bin
ORDER BY 1, 2
