-- For every product, the ten other products that most of its buyers also bought.
WITH
{warehouse}
, bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_id
  FROM fact_order_item f
  JOIN dim_customer c ON c.customer_sk = f.customer_sk
  JOIN dim_product p ON p.product_sk = f.product_sk
  WHERE c.customer_unique_id IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS persons FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON b.person = a.person AND b.product_id <> a.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id) AS INTEGER) AS rank
  FROM pairs
)
SELECT r.product_id, r.rank, r.other_product_id, r.shared_buyers, 100.0::DOUBLE * r.shared_buyers / b.persons AS share_pct
FROM ranked r JOIN buyers b USING (product_id)
WHERE r.rank <= 10
