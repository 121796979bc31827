-- The item fact after every extract: frozen columns from first use, four updatable from last.
WITH
{warehouse}
SELECT * FROM fact_order_item
