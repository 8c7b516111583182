SELECT CAST(n AS INTEGER) AS lines_per_invoice, COUNT(*) AS invoices FROM (
  SELECT i.inv_number, COUNT(l.line_number) AS n
  FROM pub_invoice i LEFT JOIN pub_inv_line l ON l.inv_number = i.inv_number
  GROUP BY i.inv_number
) GROUP BY n
