-- The payment fact after every extract.
WITH
{warehouse}
SELECT * FROM fact_payment
