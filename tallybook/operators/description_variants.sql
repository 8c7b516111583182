SELECT MIN(descript) AS sample, COUNT(DISTINCT descript) AS forms, COUNT(*) AS products
FROM product WHERE descript IS NOT NULL
GROUP BY lower(strip_accents(descript))
HAVING COUNT(DISTINCT descript) >= 2
