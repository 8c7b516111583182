WITH b AS (SELECT DISTINCT inv_number, prod_code FROM pub_inv_line),
n AS (SELECT COUNT(DISTINCT inv_number) AS n FROM b),
single AS (SELECT prod_code, COUNT(*) AS c FROM b GROUP BY prod_code),
pair AS (
  SELECT x.prod_code AS prod_a, y.prod_code AS prod_b, COUNT(*) AS baskets
  FROM b x JOIN b y ON x.inv_number = y.inv_number AND x.prod_code < y.prod_code
  GROUP BY 1, 2
)
SELECT p.prod_a, p.prod_b, p.baskets, p.baskets / n.n AS support, p.baskets / sa.c AS conf_ab, p.baskets / sb.c AS conf_ba
FROM pair p CROSS JOIN n JOIN single sa ON sa.prod_code = p.prod_a JOIN single sb ON sb.prod_code = p.prod_b
WHERE p.baskets >= 0.001 * n.n
