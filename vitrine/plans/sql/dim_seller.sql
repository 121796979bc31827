-- The seller dimension after every extract.
WITH
{warehouse}
SELECT * FROM dim_seller
