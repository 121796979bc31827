-- Every distinct calendar date used by orders, items and reviews.
WITH
{warehouse}
SELECT date_id AS d FROM dim_date
