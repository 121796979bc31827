-- The customer dimension after every extract.
WITH
{warehouse}
SELECT * FROM dim_customer
