-- The sparse calendar dimension.
WITH
{warehouse}
SELECT * FROM dim_date
