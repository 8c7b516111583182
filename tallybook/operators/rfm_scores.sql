WITH m AS (
  SELECT i.cus_id,
         CAST((SELECT MAX(inv_date) FROM pub_invoice) - MAX(i.inv_date) AS INTEGER) AS recency_days,
         COUNT(DISTINCT i.inv_number) AS frequency,
         CAST(SUM(l.num_units * l.unit_price) AS DECIMAL(31,2)) AS monetary
  FROM pub_inv_line l JOIN pub_invoice i ON i.inv_number = l.inv_number
  GROUP BY i.cus_id
), n AS (SELECT COUNT(*) AS n FROM m)
SELECT cus_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (SELECT COUNT(*) FROM m m2 WHERE m2.recency_days > m.recency_days)) // (SELECT n FROM n) AS INTEGER) AS r_score,
       CAST(1 + (5 * (SELECT COUNT(*) FROM m m2 WHERE m2.frequency < m.frequency)) // (SELECT n FROM n) AS INTEGER) AS f_score,
       CAST(1 + (5 * (SELECT COUNT(*) FROM m m2 WHERE m2.monetary < m.monetary)) // (SELECT n FROM n) AS INTEGER) AS m_score
FROM m
