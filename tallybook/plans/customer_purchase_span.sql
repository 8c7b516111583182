SELECT cus_id, MIN(inv_date) AS first_date, MAX(inv_date) AS last_date, COUNT(*) AS invoices, COUNT(DISTINCT inv_date) AS days
FROM pub_invoice GROUP BY cus_id
