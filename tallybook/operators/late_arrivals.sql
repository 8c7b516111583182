SELECT CAST(CAST(timezone('UTC', f.first_arrival) AS DATE) - p.inv_date AS INTEGER) AS lateness_days, COUNT(*) AS invoices
FROM pub_invoice p JOIN (SELECT inv_number, MIN(batch_ts) AS first_arrival FROM invoice GROUP BY inv_number) f
  ON f.inv_number = p.inv_number
GROUP BY 1
