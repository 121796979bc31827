-- What each load added to, and changed in, the revenue of every purchase month.
WITH
{warehouse}
, history AS (
  SELECT extract_date, first_value(purchase_date_id) OVER w AS bought,
         coalesce(price + freight_value, 0) AS after, lag(coalesce(price + freight_value, 0)) OVER w AS before
  FROM used_items WINDOW w AS (PARTITION BY order_id, order_item_id ORDER BY extract_date)
), months AS (
  SELECT extract_date, CAST(date_trunc('month', bought) AS DATE) AS purchase_month,
         count(*) FILTER (WHERE before IS NULL) AS new_items,
         coalesce(sum(after) FILTER (WHERE before IS NULL), 0) AS new_revenue,
         count(*) FILTER (WHERE after <> before) AS corrected_items,
         coalesce(sum(after - before), 0) AS correction
  FROM history GROUP BY ALL
)
SELECT *, sum(new_revenue + correction) OVER (PARTITION BY purchase_month ORDER BY extract_date) AS total_revenue
FROM months
