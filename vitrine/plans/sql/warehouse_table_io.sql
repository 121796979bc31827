-- The item fact as stored and read back in its lookup layout.
WITH
{warehouse}
SELECT * FROM fact_order_item
