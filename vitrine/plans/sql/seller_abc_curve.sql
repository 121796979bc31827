-- ABC classes of sellers by cumulative revenue share (80 and 95 percent edges).
WITH
{warehouse}
, rev AS (
  SELECT s.seller_id, sum(f.price + f.freight_value) AS receita
  FROM fact_order_item f JOIN dim_seller s ON s.seller_sk = f.seller_sk
  GROUP BY s.seller_id
), ranked AS (
  SELECT seller_id, receita,
         CAST(row_number() OVER (ORDER BY receita DESC, seller_id) AS INTEGER) AS rank,
         sum(receita) OVER (ORDER BY receita DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(receita) OVER () AS total
  FROM rev WHERE receita IS NOT NULL
)
SELECT seller_id, receita, rank, CAST(cum AS DOUBLE) * 100 / CAST(total AS DOUBLE) AS cum_share_pct,
       CASE WHEN cum * 100 <= 80 * total THEN 'A' WHEN cum * 100 <= 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked WHERE total > 0 ORDER BY rank
