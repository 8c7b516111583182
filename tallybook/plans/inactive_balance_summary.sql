SELECT CAST(SUM(balance) AS DECIMAL(20,2)) AS total_balance,
       MIN(balance) AS min_balance, MAX(balance) AS max_balance,
       CASE WHEN COUNT(*) > 0 THEN
         CAST(CAST(sign(SUM(balance)) * ((2 * abs(CAST(SUM(balance) * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS avg_balance
FROM (
  SELECT c.* FROM pub_buyer c LEFT JOIN pub_invoice i ON i.cus_id = c.cus_id WHERE i.inv_number IS NULL
)
