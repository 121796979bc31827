-- Surplus rows of the two composite natural keys, per extract; NULL members are ordinary values.
SELECT * FROM (
  SELECT extract_date, 'raw_order_items(order_id,order_item_id)' AS entity,
         count(*) - count(DISTINCT {'a': order_id, 'b': order_item_id}) AS duplicates
  FROM raw_order_items GROUP BY extract_date
  UNION ALL
  SELECT extract_date, 'raw_payments(order_id,payment_sequential)',
         count(*) - count(DISTINCT {'a': order_id, 'b': payment_sequential})
  FROM raw_payments GROUP BY extract_date
) ORDER BY extract_date, entity
