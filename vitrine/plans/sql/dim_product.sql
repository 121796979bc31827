-- The product dimension after every extract.
WITH
{warehouse}
SELECT * FROM dim_product
