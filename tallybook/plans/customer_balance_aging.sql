SELECT c.cus_id, c.balance, l.last_invoice_date,
       CAST((SELECT MAX(inv_date) FROM pub_invoice) - l.last_invoice_date AS INTEGER) AS days_since_invoice,
       CASE
         WHEN l.last_invoice_date IS NULL THEN 'never'
         WHEN (SELECT MAX(inv_date) FROM pub_invoice) - l.last_invoice_date <= 30 THEN '0-30'
         WHEN (SELECT MAX(inv_date) FROM pub_invoice) - l.last_invoice_date <= 90 THEN '31-90'
         WHEN (SELECT MAX(inv_date) FROM pub_invoice) - l.last_invoice_date <= 365 THEN '91-365'
         ELSE 'over-365'
       END AS age_band
FROM pub_buyer c LEFT JOIN (SELECT cus_id, MAX(inv_date) AS last_invoice_date FROM pub_invoice GROUP BY cus_id) l
  ON l.cus_id = c.cus_id
WHERE c.balance <> 0
